"""Property tests: the parallel stock fold equals the sequential rule on random inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from storeline.operators.fold import ordered_stock_fold

START = dt.datetime(2026, 12, 1)

requests = st.lists(
    st.tuples(st.integers(1, 3),                 # product
              st.integers(0, 72 * 60),           # minutes after START
              st.integers(-4, 12)),              # amount (negative adds stock)
    min_size=1, max_size=40)
stocks = st.dictionaries(st.integers(1, 3), st.integers(-3, 15), min_size=1, max_size=3)


def sequential(rows, stock):
    remaining = dict(stock)
    out = {}
    for rid, (product, _, amount) in sorted(enumerate(rows), key=lambda r: (r[1][1], r[0])):
        if product not in remaining:
            continue
        if amount <= remaining[product]:
            remaining[product] -= amount
            out[rid] = (True, remaining[product])
        else:
            out[rid] = (False, None)
    return out


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=requests, stock=stocks, chunk_minutes=st.sampled_from([1, 30, 600, 100000]),
       few_events=st.sampled_from([0, 0, 0, 8, 10_000]))
def test_fold_equals_sequential_rule(spark, rows, stock, chunk_minutes, few_events):
    events = spark.createDataFrame(
        [(rid, START + dt.timedelta(minutes=m), p, a) for rid, (p, m, a) in enumerate(rows)],
        "request_id long, request_ts timestamp_ntz, product_id long, amount int")
    stock_df = spark.createDataFrame(list(stock.items()), "product_id long, stock int")
    got = {r.request_id: (r.accepted, r.stock_after)
           for r in ordered_stock_fold(events, stock_df, key="product_id", amount="amount",
                                       chunk_seconds=chunk_minutes * 60, few_events=few_events).collect()}
    want = sequential(rows, stock)
    assert got == want
    assert all(after >= 0 for ok, after in got.values() if ok)
