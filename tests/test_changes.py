"""Change jobs: outcomes against SQL run by DuckDB or a plain-Python loop, and the written tables."""

import os

import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.operators import accounts, allocation, changes, feeds, ingest
from storeline.plans import store_changes
from storeline.session import work_dir
from storeline.sources.tables import read_store, read_table, write_store
from tests import bruteforce
from tests.util import assert_same, duck, sf_dir

SQL_CASES = [
    (jobs.update_order_status, changes.UPDATE_ORDER_STATUS_SQL),
    (jobs.set_stock_levels, changes.SET_STOCK_LEVELS_SQL),
    (jobs.low_stock_alerts, changes.LOW_STOCK_ALERTS_SQL),
    (jobs.delete_customers, changes.DELETE_CUSTOMERS_SQL),
    (jobs.deactivate_rows, changes.DEACTIVATE_ROWS_SQL),
    (jobs.recompute_order_totals, changes.RECOMPUTE_ORDER_TOTALS_SQL),
    (jobs.ingest_order_items, ingest.INGEST_ORDER_ITEMS_SQL),
    (jobs.order_total_drift, changes.ORDER_TOTAL_DRIFT_SQL),
    (jobs.late_arrivals, feeds.LATE_ARRIVALS_SQL),
    (jobs.order_status_durations, feeds.ORDER_STATUS_DURATIONS_SQL),
    (jobs.merge_duplicate_customers, accounts.MERGE_DUPLICATE_CUSTOMERS_SQL),
    (jobs.insert_rows, ingest.INSERT_ROWS_SQL),
    (jobs.export_monthly_order_details, store_changes.EXPORT_MONTHLY_ORDER_DETAILS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("chunk_seconds", [600, 3600, 86400 * 40])
def test_place_orders_equals_sequential_loop(spark, folder, chunk_seconds):
    d = sf_dir(folder)
    t = lambda n: read_table(spark, d, n)
    got = allocation.placement_outcomes(allocation.place_orders(
        t("order_requests"), t("products"), t("customers"), t("shop_orders"), t("order_items"),
        chunk_seconds=chunk_seconds)).collect()
    want = bruteforce.place_orders(d)
    assert len(got) == len(want)
    for r in got:
        assert (r.outcome, r.new_order_id, r.total_amount, r.stock_after) == want[r.request_id], r


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("chunk_seconds", [900, 86400 * 40])
def test_deduct_stock_equals_sequential_loop(spark, folder, chunk_seconds):
    d = sf_dir(folder)
    decisions = changes.decide_stock_deductions(read_table(spark, d, "stock_changes"),
                                                read_table(spark, d, "products"), chunk_seconds)
    got = decisions.select("request_id", "outcome", "stock_after").collect()
    want = bruteforce.deduct_stock(d)
    assert len(got) == len(want)
    for r in got:
        assert (r.outcome, r.stock_after) == want[r.request_id], r


def test_place_orders_writes_orders_lines_stock_and_alerts(spark):
    d = sf_dir("sf0.01")
    out = work_dir(spark, "test-place")
    outcomes = store_changes.place_orders(spark, d, out)
    placed = outcomes.where("outcome = 'placed'")
    orders = spark.read.parquet(f"{out}/shop_orders_added")
    lines = spark.read.parquet(f"{out}/order_items_added")
    alerts = spark.read.parquet(f"{out}/stock_alerts")
    assert orders.count() == placed.count() == lines.count()
    assert orders.where("status <> 'Pending' OR ship_address IS NOT NULL").count() == 0
    assert alerts.count() == placed.where("stock_after < 5").count()
    ids = [r.alert_id for r in alerts.orderBy("alert_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    # Stock is conserved: the written stock equals the start less the placed units.
    before = read_table(spark, d, "products").select("product_id", F.col("stock_qty").alias("s0"))
    after = spark.read.parquet(f"{out}/products").select("product_id", "stock_qty")
    used = lines.groupBy("product_id").agg(F.sum("quantity").alias("u"))
    bad = (before.join(after, "product_id").join(used, "product_id", "left")
           .where(F.col("s0") - F.coalesce("u", F.lit(0)) != F.col("stock_qty")))
    assert bad.count() == 0


def test_status_updates_keep_latest_valid_request(spark):
    d = sf_dir("sf0.01")
    out = work_dir(spark, "test-status")
    store_changes.update_order_status(spark, d, out)
    got = spark.read.parquet(f"{out}/shop_orders")
    con = duck(d)
    want = dict(con.execute("""
        WITH u AS (SELECT DISTINCT * FROM status_updates
                   WHERE lower(rtrim(new_status)) IN ('pending','processing','shipped','delivered','cancelled')
                     AND order_id IN (SELECT order_id FROM shop_orders))
        SELECT o.order_id, coalesce(arg_max(u.new_status, (u.request_ts, u.request_id)), any_value(o.status))
        FROM shop_orders o LEFT JOIN u ON u.order_id = o.order_id GROUP BY o.order_id""").fetchall())
    rows = dict((r.order_id, r.status) for r in got.collect())
    assert rows == want


def test_ingest_rerun_writes_same_lines(spark):
    d = sf_dir("odd")
    out = work_dir(spark, "test-ingest")
    store_changes.ingest_order_items(spark, d, out)
    first = sorted(spark.read.parquet(f"{out}/order_items_added").collect())
    store_changes.ingest_order_items(spark, d, out)
    second = sorted(spark.read.parquet(f"{out}/order_items_added").collect())
    assert first == second and len(first) > 0
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.where(F.size("violations") == 0).count() == 0


def test_load_store_snapshot_copies_and_rejects_bad_columns(spark, tmp_path):
    d = sf_dir("sf0.01")
    rows = {r.table_name: r for r in jobs.load_store_snapshot(spark, d).collect()}
    assert set(rows) == {"categories", "customers", "products", "shop_orders", "order_items",
                         "reviews", "stock_alerts"}
    assert all(r.rows_read == r.rows_written for r in rows.values())
    assert rows["order_items"].rows_read == duck(d).execute(
        "SELECT count(*) FROM order_items").fetchall()[0][0]
    # A table missing a declared column fails the job (made-up input for the test).
    bad = tmp_path / "bad"
    os.makedirs(bad)
    for name in ["categories", "customers", "products", "shop_orders", "reviews"]:
        os.symlink(os.path.join(d, f"{name}.parquet"), bad / f"{name}.parquet")
    read_table(spark, d, "order_items").drop("discount").write.parquet(str(bad / "order_items.parquet"))
    with pytest.raises(ValueError):
        store_changes.load_store_snapshot(spark, str(bad), work_dir(spark, "test-bad"))


def test_request_outcome_summary_equals_loop(spark):
    import collections
    d = sf_dir("odd")
    got = {(r.request_day, r.outcome): (r.requests, r.units, r.revenue)
           for r in jobs.request_outcome_summary(spark, d).collect()}
    want = bruteforce.place_orders(d)
    con = duck(d)
    reqs = {r[0]: (r[1].date(), r[2]) for r in con.execute(
        "SELECT DISTINCT request_id, request_ts, quantity FROM order_requests").fetchall()}
    agg = collections.defaultdict(lambda: [0, 0, 0])
    for rid, (outcome, _, total, _) in want.items():
        day, qty = reqs[rid]
        cell = agg[(day, outcome)]
        cell[0] += 1
        if outcome == "placed":
            cell[1] += qty
            cell[2] += total
    assert got == {k: (v[0], v[1], v[2]) for k, v in agg.items()}


def test_snapshot_round_trip_is_exact(spark):
    d = sf_dir("odd")
    out = work_dir(spark, "test-snapshot")
    store_changes.load_store_snapshot(spark, d, out)
    for name in ["categories", "customers", "products", "shop_orders", "order_items", "reviews"]:
        before = read_table(spark, d, name)
        after = spark.read.parquet(f"{out}/{name}")
        assert after.schema == before.schema
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert spark.read.parquet(f"{out}/stock_alerts").count() == 0


def test_place_orders_independent_of_session_time_zone(spark):
    d = sf_dir("odd")
    t = lambda n: read_table(spark, d, n)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = allocation.placement_outcomes(allocation.place_orders(
            t("order_requests"), t("products"), t("customers"), t("shop_orders"),
            t("order_items"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = bruteforce.place_orders(d)
    assert {r.request_id: (r.outcome, r.new_order_id, r.total_amount, r.stock_after) for r in got} == want


def test_orders_exist_only_from_their_creation_time(spark):
    """Made-up rows: order 2 is created at 10:00, order 1 always existed."""
    import datetime as dt
    from storeline.operators.quality import item_violations
    t = lambda h: dt.datetime(2026, 12, 5, h)
    orders = spark.createDataFrame([(1, None), (2, t(10))], "order_id long, _created timestamp_ntz")
    updates = spark.createDataFrame([(1, t(9), 2, "Shipped"), (2, t(11), 2, "Shipped"), (3, t(9), 1, "Shipped")],
                                    "request_id long, request_ts timestamp_ntz, order_id long, new_status string")
    got = {r.request_id: r.outcome for r in changes.decide_status_updates(updates, orders, "_created").collect()}
    assert got == {1: "order_not_found", 2: "updated", 3: "updated"}
    products = spark.createDataFrame([(7,)], "product_id long")
    lines = spark.createDataFrame([(1, t(9), 2, 7, 1, None, None), (2, t(12), 2, 7, 1, None, None)],
                                  "request_id long, request_ts timestamp_ntz, order_id long, product_id long, "
                                  "quantity int, unit_price decimal(10,2), discount decimal(5,2)")
    checked = {r.request_id: r.violations for r in item_violations(lines, orders, products, "_created").collect()}
    assert "fk:order_id" in checked[1] and "fk:order_id" not in checked[2]


def test_merged_accounts_keep_every_order_and_merge_once(spark, tmp_path):
    base, out, again = sf_dir("sf0.01"), str(tmp_path / "merged"), str(tmp_path / "again")
    merged = store_changes.merge_duplicate_customers(spark, base, out).count()
    before, after = read_store(spark, base), read_store(spark, base, out)
    assert merged > 0 and after.customers.count() == before.customers.count() - merged
    assert after.shop_orders.count() == before.shop_orders.count()
    assert after.reviews.count() == before.reviews.count()
    write_store(after, again)
    assert store_changes.merge_duplicate_customers(spark, again, str(tmp_path / "second")).count() == 0


def test_inserted_statements_are_in_the_store_and_refused_ones_in_quarantine(spark, tmp_path):
    base, out = sf_dir("sf0.01"), str(tmp_path / "inserted")
    statements = store_changes.insert_rows(spark, base, out)
    lines = {r.outcome: r.n for r in statements.groupBy("outcome").agg(F.sum("lines").alias("n")).collect()}
    before, after = read_store(spark, base), read_store(spark, base, out)
    assert after.order_items.count() == before.order_items.count() + lines["inserted"]
    assert spark.read.parquet(f"{out}/quarantine").count() == lines["refused"]
    wrong = (statements.where("outcome = 'inserted'").join(after.shop_orders, "order_id")
             .where("not order_total <=> total_amount"))
    assert wrong.count() == 0
