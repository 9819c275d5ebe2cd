"""The daily stock ledger against a loop over all placements and settings in time order."""

import pyarrow.parquet as pq
import pytest

from storeline import jobs
from storeline.operators.allocation import LARGEST_TOTAL
from tests.util import sf_dir


def daily_ledger(folder):
    rows = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    products = {p["product_id"]: p for p in rows("products")}
    customers = {c["customer_id"] for c in rows("customers")} - {None}
    stock = {key: p["stock_qty"] for key, p in products.items()}
    events = {(r["request_ts"], 0, r["request_id"]): r for r in rows("stock_changes")}
    events |= {(r["request_ts"], 1, r["request_id"]): r for r in rows("order_requests")}
    ledger = {}
    for (at, placement, _), r in sorted(events.items(), key=lambda e: e[0]):
        key = r["product_id"]
        product, before = products.get(key), stock.get(key)
        if key is None or product is None:
            continue
        if placement:
            units, price = r["quantity"], product["price"]
            if not product["is_active"] or price is None or units is None or units <= 0 or price * units > LARGEST_TOTAL:
                continue
            if r["customer_id"] not in customers or before is None or units > before:
                continue
            stock[key] = before - units
        elif r["value"] is None or r["value"] < 0:
            continue
        else:
            units, stock[key] = 0, r["value"]
        day = ledger.setdefault((key, at.date()), [before, 0, 0, None])
        day[1] += units
        day[2] += not placement
        day[3] = stock[key]
    return ledger


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ledger_equals_a_loop(spark, folder):
    want = daily_ledger(sf_dir(folder))
    got = jobs.stock_ledger_by_day(spark, sf_dir(folder)).collect()
    assert len(got) == len(want)
    for r in got:
        assert [r.opening_stock, r.units_placed, r.settings, r.closing_stock] == want[r.product_id, r.day], r
        assert r.adjustment == (None if r.opening_stock is None else r.closing_stock - r.opening_stock + r.units_placed)
