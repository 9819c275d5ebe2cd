"""Change jobs: decide a batch of requests, write the changed tables, return the outcomes.

Each function reads the store from ``data_dir`` and writes into ``out_dir``:
``decisions`` (one row per request, written once), the changed tables, and
``stock_alerts`` where the change may raise alerts. The returned DataFrame
scans the written decisions. A job that can follow others takes the tables
that it changes from ``store_dir``, the folder of a store that another job left,
and writes those that it changes as a whole into ``next_dir``, the folder of the
store that it leaves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from storeline.operators import accounts, allocation, changes, erasure, ingest, reports
from storeline.operators.dedupe import first_copies
from storeline.operators.ids import next_id
from storeline.operators.inserts import apply_defaults
from storeline.operators.quality import item_violations
from storeline.plans.writes import materialize, write_table
from storeline.schema import ENTITY_TABLES, STOCK_ALERTS_SCHEMA
from storeline.sources.tables import check_columns, read_table, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _changed(out_dir: str, next_dir: str | None, name: str) -> str:
    return table_path(next_dir, name) if next_dir else f"{out_dir}/{name}"


def update_order_status(spark: SparkSession, data_dir: str, out_dir: str,
                        store_dir: str | None = None, next_dir: str | None = None) -> DataFrame:
    """Apply status change requests; write shop_orders with each order's latest valid status."""
    store_dir = store_dir or data_dir
    orders = _t(spark, store_dir, "shop_orders")
    decisions = materialize(changes.decide_status_updates(_t(spark, data_dir, "status_updates"), orders),
                            f"{out_dir}/decisions")
    write_table(changes.apply_status_updates(decisions, orders), _changed(out_dir, next_dir, "shop_orders"))
    return decisions.select("request_id", "success", "outcome")


def set_stock_levels(spark: SparkSession, data_dir: str, out_dir: str,
                     store_dir: str | None = None, next_dir: str | None = None) -> DataFrame:
    """Apply stock settings; write products' final stock and an alert per setting below five."""
    store_dir = store_dir or data_dir
    products = _t(spark, store_dir, "products")
    decisions = materialize(changes.decide_stock_settings(_t(spark, data_dir, "stock_changes"), products),
                            f"{out_dir}/decisions")
    write_table(changes.apply_stock_levels(decisions, products, "set"), _changed(out_dir, next_dir, "products"))
    write_table(changes.low_stock_alerts(decisions, "set"), f"{out_dir}/stock_alerts")
    return decisions.select("request_id", "outcome", "stock_after")


def low_stock_alerts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The alert log that stock settings produce, appended to the stock_alerts table."""
    set_stock_levels(spark, data_dir, out_dir)
    return spark.read.schema(STOCK_ALERTS_SCHEMA).parquet(f"{out_dir}/stock_alerts")


def deduct_stock(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Take amounts off stock per product in time order; write final stock and low-stock alerts."""
    products = _t(spark, data_dir, "products")
    decisions = materialize(
        changes.decide_stock_deductions(_t(spark, data_dir, "stock_changes"), products),
        f"{out_dir}/decisions")
    write_table(changes.apply_stock_levels(decisions, products, "deducted"), f"{out_dir}/products")
    write_table(changes.low_stock_alerts(decisions, "deducted"), f"{out_dir}/stock_alerts")
    return decisions.select("request_id", "outcome", "stock_after")


def delete_customers(spark: SparkSession, data_dir: str, out_dir: str,
                     store_dir: str | None = None, next_dir: str | None = None) -> DataFrame:
    """Delete customers without orders or reviews on request; write customers without them."""
    store_dir = store_dir or data_dir
    customers = _t(spark, store_dir, "customers")
    decisions = materialize(changes.decide_customer_deletes(
        _t(spark, data_dir, "removal_requests"), customers, _t(spark, store_dir, "shop_orders"),
        _t(spark, store_dir, "reviews")), f"{out_dir}/decisions")
    write_table(changes.apply_customer_deletes(decisions, customers), _changed(out_dir, next_dir, "customers"))
    return decisions.select("request_id", "customer_id", "outcome")


def deactivate_rows(spark: SparkSession, data_dir: str, out_dir: str,
                    store_dir: str | None = None, next_dir: str | None = None) -> DataFrame:
    """Clear the active flag of requested customers and products; alert on low-stock products."""
    store_dir = store_dir or data_dir
    customers, products = _t(spark, store_dir, "customers"), _t(spark, store_dir, "products")
    decisions = materialize(changes.decide_deactivations(
        _t(spark, data_dir, "removal_requests"), customers, products), f"{out_dir}/decisions")
    write_table(changes.apply_deactivations(decisions, customers, "customer", "customer_id"),
                _changed(out_dir, next_dir, "customers"))
    write_table(changes.apply_deactivations(decisions, products, "product", "product_id"),
                _changed(out_dir, next_dir, "products"))
    write_table(changes.deactivation_alerts(decisions), f"{out_dir}/stock_alerts")
    return decisions.select("request_id", "target", "target_id", "outcome")


def recompute_order_totals(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Recompute totals of the orders that valid incoming lines touch; write shop_orders."""
    orders = _t(spark, data_dir, "shop_orders")
    totals = materialize(changes.recompute_order_totals(
        _t(spark, data_dir, "incoming_items"), _t(spark, data_dir, "order_items"), orders,
        _t(spark, data_dir, "products")), f"{out_dir}/totals")
    write_table(changes.with_new_totals(orders, totals), f"{out_dir}/shop_orders")
    return totals


def ingest_order_items(spark: SparkSession, data_dir: str, out_dir: str,
                       store_dir: str | None = None, next_dir: str | None = None) -> DataFrame:
    """Validate, quarantine, number and append incoming lines; refresh touched order totals.

    Line ids are fixed by max(order_item_id) and arrival order, and every
    output is overwritten at its path, so a rerun after a stop writes the same
    lines once.
    """
    store_dir = store_dir or data_dir
    items, orders = _t(spark, store_dir, "order_items"), _t(spark, store_dir, "shop_orders")
    checked = materialize(item_violations(first_copies(_t(spark, data_dir, "incoming_items")), orders,
                                          _t(spark, store_dir, "products")), f"{out_dir}/checked")
    decisions = materialize(ingest.number_valid_lines(checked, next_id(items, "order_item_id")), f"{out_dir}/decisions")
    write_table(ingest.quarantine(decisions), f"{out_dir}/quarantine")
    added = materialize(ingest.new_lines(decisions), f"{out_dir}/order_items_added")
    totals = materialize(changes.refreshed_totals(added, items), f"{out_dir}/totals")
    write_table(changes.with_new_totals(orders, totals), _changed(out_dir, next_dir, "shop_orders"))
    return ingest.ingest_outcomes(decisions, totals)


def place_orders_decisions(spark: SparkSession, data_dir: str, out_dir: str,
                           store_dir: str | None = None) -> DataFrame:
    """Decide and number the order requests once, written to ``out_dir/decisions``.

    The decisions are written before numbering, because numbering reads them
    twice (bucket counts, then the numbered rows) and the fold should run once.
    """
    store_dir = store_dir or data_dir
    decided = materialize(allocation.decide_order_requests(
        _t(spark, data_dir, "order_requests"), _t(spark, store_dir, "products"),
        _t(spark, store_dir, "customers")), f"{out_dir}/decided")
    return materialize(allocation.number_placed_orders(
        decided, next_id(_t(spark, store_dir, "shop_orders"), "order_id"),
        next_id(_t(spark, store_dir, "order_items"), "order_item_id")), f"{out_dir}/decisions")


def place_orders(spark: SparkSession, data_dir: str, out_dir: str,
                 store_dir: str | None = None, next_dir: str | None = None) -> DataFrame:
    """Decide order requests against limited stock; write new orders, lines, stock and alerts."""
    store_dir = store_dir or data_dir
    decisions = place_orders_decisions(spark, data_dir, out_dir, store_dir)
    write_table(allocation.placed_orders(decisions), f"{out_dir}/shop_orders_added")
    write_table(allocation.placed_lines(decisions), f"{out_dir}/order_items_added")
    write_table(changes.apply_stock_levels(decisions, _t(spark, store_dir, "products"), "placed"),
                _changed(out_dir, next_dir, "products"))
    write_table(changes.low_stock_alerts(decisions, "placed"), f"{out_dir}/stock_alerts")
    return allocation.placement_outcomes(decisions)


def request_outcome_summary(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Requests, units and value per request day and placement outcome."""
    return allocation.request_outcome_summary(place_orders_decisions(spark, data_dir, out_dir))


def refresh_customer_summary(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert the customers who placed orders into a stored customer order summary.

    The stored summary is written first; the placed orders are aggregated
    per customer, and only those customers' rows are written again. Readers
    take a changed row in place of the stored one.
    """
    customers, orders = _t(spark, data_dir, "customers"), _t(spark, data_dir, "shop_orders")
    stored = materialize(reports.customer_order_summary(customers, orders), f"{out_dir}/summary_base")
    placed = allocation.placed_orders(place_orders_decisions(spark, data_dir, out_dir))
    delta = (placed.groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_spent"),
                  F.max("order_date").alias("_last")))
    changed = (stored.join(delta, "customer_id")
               .select("customer_id", "customer_name", "email",
                       (F.col("total_orders") + F.col("_n")).alias("total_orders"),
                       (F.coalesce(F.col("total_spent"), F.lit(0)) + F.col("_spent"))
                       .cast("decimal(38,2)").alias("total_spent"),
                       F.greatest("last_order_date", "_last").alias("last_order_date")))
    changed = materialize(changed, f"{out_dir}/summary_changes")
    return stored.join(changed.select("customer_id"), "customer_id", "left_anti").unionByName(changed)


def load_store_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Check and copy the six entity tables with their declared types, plus an empty alert log."""
    rows = []
    for name in ENTITY_TABLES:
        path = table_path(data_dir, name)
        check_columns(spark, path, name)
        df = read_table(spark, data_dir, name)
        written = materialize(df, f"{out_dir}/{name}")
        rows.append((name, df.count(), written.count()))
    write_table(spark.createDataFrame([], STOCK_ALERTS_SCHEMA), f"{out_dir}/stock_alerts")
    rows.append(("stock_alerts", 0, spark.read.schema(STOCK_ALERTS_SCHEMA)
                 .parquet(f"{out_dir}/stock_alerts").count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def export_monthly_order_details(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the order detail report partitioned by order month; report each partition.

    Dynamic partition overwrite replaces only the months written, so a rerun
    rewrites the same partitions with the same rows. Rows are brought together
    by month before writing, so a month has few files; a large month is split
    over several tasks.
    """
    report = reports.order_detail_report(
        _t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "customers"),
        _t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))
    monthly = report.withColumn("order_month", F.trunc(F.to_date("order_date"), "month"))
    path = f"{out_dir}/order_details"
    (monthly.hint("rebalance", "order_month").sortWithinPartitions("order_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(path))
    written = spark.read.schema(monthly.schema).parquet(path)
    return (written.groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(38,6)").alias("line_total")))


EXPORT_MONTHLY_ORDER_DETAILS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT date_trunc('month', o.order_date)::DATE AS order_month, count(*)::BIGINT AS rows,
       coalesce(sum(l.quantity * l.unit_price * (1 - l.discount * 0.01)), 0)::DECIMAL(38,6) AS line_total
FROM lines l JOIN shop_orders o ON o.order_id = l.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
GROUP BY 1
"""


def validate_store(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run every integrity check and write one violation table."""
    from storeline.operators.quality import validate_store as violations
    from storeline.sources.tables import read_store
    return materialize(violations(read_store(spark, data_dir)), f"{out_dir}/violations")


def insert_rows(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Insert the incoming lines of each order as one statement, which a single bad line refuses.

    Columns that the feed leaves out take their declared defaults. Writes the
    new lines, the orders with their new totals, and a quarantine of refused
    statements with what each line breaks.
    """
    items, orders = _t(spark, data_dir, "order_items"), _t(spark, data_dir, "shop_orders")
    rows = apply_defaults(first_copies(_t(spark, data_dir, "incoming_items")), "order_items", dt.datetime.now())
    checked = materialize(item_violations(rows, orders, _t(spark, data_dir, "products")), f"{out_dir}/checked")
    statements = materialize(ingest.judge_statements(checked, items), f"{out_dir}/statements")
    added = materialize(ingest.statement_lines(checked, statements, next_id(items, "order_item_id")),
                        f"{out_dir}/order_items_added")
    inserted = statements.where("outcome = 'inserted'")
    write_table(changes.with_new_totals(orders, inserted.withColumnRenamed("order_total", "total_amount")),
                f"{out_dir}/shop_orders")
    refused = statements.where("outcome = 'refused'").select(F.col("order_id").alias("_refused"))
    write_table(checked.join(refused, F.col("order_id").eqNullSafe(F.col("_refused")), "left_semi")
                .drop("valid", "order_item_id"), f"{out_dir}/quarantine")
    first = added.groupBy("order_id").agg(F.min("order_item_id").alias("first_item_id"))
    return (statements.join(first, "order_id", "left")
            .select("order_id", "lines", "invalid_lines", "outcome", "first_item_id", "order_total"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge accounts that share an email; write customers, orders and reviews with the kept accounts only."""
    customers = _t(spark, data_dir, "customers")
    merges = materialize(accounts.accounts_to_merge(customers), f"{out_dir}/merges")
    write_table(customers.join(merges, "customer_id", "left_anti").select(*customers.columns), f"{out_dir}/customers")
    moved = {name: _t(spark, data_dir, name) for name in ("shop_orders", "reviews")}
    for name, table in moved.items():
        write_table(accounts.with_kept_customers(table, merges), f"{out_dir}/{name}")
    return accounts.merge_counts(merges, moved["shop_orders"], moved["reviews"])


def erase_customer_data(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Erase the personal data of customers who asked to be deleted but must stay; write the three tables that held it."""
    tables = {name: _t(spark, data_dir, name) for name in erasure.PERSONAL}
    deletes = changes.decide_customer_deletes(_t(spark, data_dir, "removal_requests"), *tables.values())
    erased = materialize(erasure.customers_to_erase(deletes), f"{out_dir}/erased")
    for name, table in tables.items():
        write_table(erasure.without_personal_data(table, name, erased), f"{out_dir}/{name}")
    orders, reviews = (erasure.cleared_rows(tables[name], name, erased) for name in ("shop_orders", "reviews"))
    return (erased.join(orders, "customer_id", "left").join(reviews, "customer_id", "left")
            .select("customer_id", F.coalesce("shop_orders", F.lit(0)).cast("long").alias("orders_cleared"),
                    F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews_cleared")))
