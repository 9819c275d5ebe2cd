"""Whole-store jobs: interleaved stock timeline, reconciliation, and the SQL surface."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from storeline import jobs
from storeline.operators import changes
from storeline.plans import apply_all
from storeline.plans.sql_interface import SQL_CUSTOMER_ORDERS_SQL, register_sql_interface
from storeline.schema import ALL_SCHEMAS
from storeline.sources.tables import read_store, read_table
from tests import bruteforce
from tests.util import assert_same, duck, sf_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("chunk_seconds", [1800, 86400 * 40])
def test_stock_timeline_equals_sequential_loop(spark, folder, chunk_seconds):
    """Settings and placements on one product interleave in time order.

    The loop takes a setting before a placement stamped at the same instant;
    distinct request feeds never share a timestamp in these tables.
    """
    d = sf_dir(folder)
    t = lambda n: read_table(spark, d, n)
    placements, _ = apply_all.stock_timeline(t("order_requests"), t("stock_changes"), t("products"),
                                             t("customers"), chunk_seconds)
    got = {r.request_id: (r.outcome, r.stock_after)
           for r in placements.select("request_id", "outcome", "stock_after").collect()}
    assert got == bruteforce.stock_timeline(d)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stock_ledger_equals_sequential_loop(spark, folder):
    ledger = jobs.stock_reconciliation(spark, sf_dir(folder)).collect()
    got = {r.product_id: (r.units_placed, r.restocked, r.deductions, r.closing_stock) for r in ledger}
    assert got == bruteforce.stock_ledger(sf_dir(folder))
    assert all(r.matches for r in ledger) and any(r.deductions for r in ledger)


def test_sql_functions_equal_dataframe_jobs(spark):
    d = sf_dir("sf0.01")
    register_sql_interface(spark, read_store(spark, d))
    read_table(spark, d, "price_quotes").createOrReplaceTempView("price_quotes")
    sql_price = spark.sql("SELECT quote_id, discounted_price(product_id, discount_pct) AS p FROM price_quotes")
    df_price = jobs.discounted_price(spark, d)
    assert sql_price.join(df_price, "quote_id").where("NOT (p <=> discounted_price)").count() == 0
    sql_rev = spark.sql("SELECT category_id, category_revenue(category_id) AS r FROM categories")
    assert sql_rev.join(jobs.category_revenue(spark, d), "category_id").where(
        "NOT (r <=> revenue)").count() == 0
    tiers = jobs.sql_interface(spark, d)
    assert tiers.join(jobs.customer_tier(spark, d).withColumnRenamed("tier", "t2"), "customer_id").where(
        "tier <> t2").count() == 0
    plan = sql_rev._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert {"customer_order_summary", "product_sales_performance", "order_detail_report"} <= views


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_order_lookup_in_sql(spark, folder):
    """For every customer named for removal in one statement, and for one customer as the history job gives it."""
    d = sf_dir(folder)
    found = jobs.sql_customer_orders(spark, d)
    assert_same(found, duck(d), SQL_CUSTOMER_ORDERS_SQL)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for customer in (3, -1):
        lookup = spark.sql(f"SELECT {customer}L AS customer_id, * FROM customer_orders({customer})")
        history = jobs.customer_order_history(spark, d).where(f"customer_id = {customer}")
        assert lookup.collect() == history.select(*lookup.columns).collect()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stock_timeline_with_deactivations_equals_loop(spark, folder):
    d = sf_dir(folder)
    t = lambda n: read_table(spark, d, n)
    placements, _ = apply_all.stock_timeline(t("order_requests"), t("stock_changes"), t("products"),
                                             t("customers"), removal_requests=t("removal_requests"))
    got = {r.request_id: (r.outcome, r.stock_after)
           for r in placements.select("request_id", "outcome", "stock_after").collect()}
    want = bruteforce.stock_timeline(d, with_deactivations=True)
    assert got == want
    plain = bruteforce.stock_timeline(d)
    assert any(want[k] != plain[k] for k in want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_all_requests_equal_one_pass_in_time_order(spark, folder, tmp_path):
    """Every table that is written, against a loop over all feeds; line ids are free, so lines are compared without them."""
    loop = bruteforce.StoreLoop(sf_dir(folder))
    loop.run("stock_changes", "order_requests", "status_updates", "incoming_items", "removal_requests")
    apply_all.apply_all_requests(spark, sf_dir(folder), str(tmp_path)).collect()
    written = lambda name: spark.read.parquet(f"{tmp_path}/{name}")

    deletes = {r.request_id: r.outcome for r in written("decisions/deletes").collect()}
    assert deletes == {request: outcome for (kind, request), outcome in loop.outcomes.items() if kind == "delete"}
    orders = {r.request_id: r.outcome for r in written("decisions/order_requests").collect()}
    assert orders == {request: outcome for (kind, request), outcome in loop.outcomes.items() if kind == "order"}
    assert {r.customer_id: r.is_active for r in written("customers").collect()} == loop.customers
    assert {r.product_id: (r.stock_qty, r.is_active) for r in written("products").collect()} == {
        p: (row["stock_qty"], row["is_active"]) for p, row in loop.products.items()}
    assert {r.order_id: (r.customer_id, r.status, r.total_amount) for r in written("shop_orders").collect()} == {
        o: (row["customer_id"], row["status"], row["total_amount"]) for o, row in loop.orders.items()}
    line = lambda order, r: (order, r["product_id"], r["quantity"], r["unit_price"], r["discount"])
    assert Counter(line(r.order_id, r.asDict()) for r in written("order_items").distinct().collect()) == Counter(
        line(order, r) for order, lines in loop.lines.items() for r in lines)
    log = written("stock_alerts").orderBy("alert_id").collect()
    assert sorted((r.alert_time, r.product_id, r.stock_qty) for r in log) == sorted((at, p, n) for p, n, at in loop.alerts)


def test_deletes_and_orders_that_decide_each_other(spark, tmp_path):
    """Customers 1 to 6 want the last item one after another, and each is to be deleted before the next one orders.

    Customer 1 gets it, so the others are deleted. Customer 7 is deleted first and leaves an item to customer 8.
    """
    t0 = dt.datetime(2026, 12, 1)
    at = lambda minute: t0 + dt.timedelta(minutes=minute)
    orders = [(c, at(10 * c), c, 1, 1) for c in range(1, 7)] + [(7, at(5), 7, 2, 1), (8, at(6), 8, 2, 1)]
    deletes = [(c, at(10 * c + 5), "delete_customer", c, None) for c in range(1, 7)] + [
        (7, at(4), "delete_customer", 7, None), (8, at(7), "Delete_Customer ", 8, None), (9, at(90), "delete_customer", 1, None)]
    rows = {"products": [(p, "p", None, Decimal(1), 1, "s", None, True, t0) for p in (1, 2)],
            "customers": [(c, "a", "b", "e", None, None, None, None, None, t0, True) for c in range(1, 9)],
            "order_requests": orders, "removal_requests": deletes}
    t = {name: spark.createDataFrame(rows.get(name, []), ALL_SCHEMAS[name]) for name in [
        "products", "customers", "order_requests", "removal_requests", "stock_changes", "shop_orders", "reviews"]}
    stored = changes.decide_customer_deletes(t["removal_requests"], t["customers"], t["shop_orders"], t["reviews"])
    placements, _, deleted = apply_all.decide_with_deletes(t, stored, str(tmp_path))
    placed = placements.where("outcome = 'placed'")
    assert {r.customer_id for r in placed.collect()} == {1, 8}
    outcomes = {r.request_id: r.outcome for r in apply_all.deletes_in_time(stored, placed, deleted).collect()}
    assert outcomes == {r: "has_orders" if r in (1, 8, 9) else "deleted" for r in range(1, 10)}
