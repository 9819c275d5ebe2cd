"""The store's continuous jobs as Structured Streaming queries.

Each function streams one feed from ``feed_dir``, reads the static store from
``data_dir``, keeps its checkpoint and sinks under ``out_dir``, runs until
the available input is processed, and returns the final result read from its
sink. Calling it again with the same ``out_dir`` resumes from the checkpoint,
so a restart neither loses nor repeats a request. Repeated request ids are
dropped with streaming deduplication on request_id, without a watermark,
because a copy may arrive arbitrarily late; that state lives in the state
store (RocksDB is recommended for its size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from storeline.functions.money import line_amount, to_cents
from storeline.functions.status import is_valid_status
from storeline.functions.timefmt import hour_start
from storeline.operators import allocation
from storeline.operators.changes import decide_stock_deductions
from storeline.operators.dedupe import distinct_lines
from storeline.operators.id_sets import id_bitmaps
from storeline.operators.ids import id_bucket, number_consecutively
from storeline.operators.quality import item_violations
from storeline.plans.writes import materialize
from storeline.schema import FEED_SCHEMAS, MONEY, STOCK_ALERTS_SCHEMA
from storeline.sources.tables import read_table
from storeline.streaming.core import BucketTable, EpochTable, read_feed_stream, run_available, upsert


def _feed(spark, feed_dir, name, max_files):
    return read_feed_stream(spark, feed_dir, name, max_files).dropDuplicates(["request_id"])


def _next_id(table: DataFrame, column: str) -> int:
    """max(column) + 1, computed once when a stream starts (one number to the driver)."""
    top = table.agg(F.max(column)).first()[0]
    return int(top or 0) + 1


_LINE_SUMS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("line_sum", T.DecimalType(38, 6))])
_TOTALS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("total_amount", MONEY)])


def _exact_sums(lines: DataFrame, name: str) -> DataFrame:
    amount = line_amount(F.col("quantity"), F.col("unit_price"), F.col("discount"))
    return (lines.where("order_id is not null").groupBy("order_id")
            .agg(F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,6)").alias(name)))


class _RunningTotals:
    """Exact, unrounded line sums per order, kept up to date line by line.

    The stored lines are summed once, when a stream first starts. A micro-batch
    reads and rewrites only the ranges of order ids that it names, never a line.
    """

    def __init__(self, items: DataFrame, path: str):
        self.sums = BucketTable(items.sparkSession, path, _LINE_SUMS, "order_id")
        self.sums.start(_exact_sums(distinct_lines(items, cluster_by="order_id"), "line_sum"))

    def add(self, lines: DataFrame, epoch: int) -> DataFrame:
        """New totals, rounded once, of the orders that ``lines`` join."""
        new = _exact_sums(lines, "_new")
        total = F.coalesce("line_sum", F.lit(0)) + F.coalesce("_new", F.lit(0))
        after = (self.sums.named(new, epoch).join(new, "order_id", "full")
                 .select("order_id", total.cast("decimal(38,6)").alias("line_sum")))
        return (self.sums.write(after, epoch).join(new.select("order_id"), "order_id", "left_semi")
                .select("order_id", to_cents(F.col("line_sum")).try_cast(MONEY).alias("total_amount")))


def _order_bitmaps(orders: DataFrame, path: str) -> DataFrame:
    """The ids of all stored orders, written as bitmaps when a stream starts."""
    return materialize(id_bitmaps(orders, "order_id"), path)


def stream_dedupe_order_requests(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each order request on once, at its first arrival, to an append-only file sink."""
    stream = _feed(spark, feed_dir, "order_requests", max_files_per_trigger)
    run_available(stream.writeStream.format("parquet").option("path", f"{out_dir}/requests")
                  .outputMode("append"), f"{out_dir}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{out_dir}/requests")


def stream_low_stock_alerts(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                            max_files_per_trigger: int | None = None,
                            threshold: int = 5) -> DataFrame:
    """An alert for every incoming stock setting of a known product to 0..threshold-1.

    Stateless apart from deduplication: a stream-static join to products and
    a filter, appended to a file sink whose commit log makes it exactly-once.
    """
    products = read_table(spark, data_dir, "products").select("product_id", "product_name")
    alerts = (_feed(spark, feed_dir, "stock_changes", max_files_per_trigger)
              .where((F.col("value") >= 0) & (F.col("value") < threshold))
              .join(products, "product_id")
              .select("request_id", "product_id", "product_name",
                      F.col("value").alias("stock_qty"), F.col("request_ts").alias("alert_time")))
    run_available(alerts.writeStream.format("parquet").option("path", f"{out_dir}/alerts")
                  .outputMode("append"), f"{out_dir}/checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{out_dir}/alerts")


def _run_upserting(aggregated: DataFrame, keys: list[str], out_dir: str) -> DataFrame:
    """Run an update-mode aggregation; each micro-batch appends the groups it changed.

    Update mode emits a changed group's new absolute value, so the result is
    the newest row per key, and a replayed batch rewrites the same rows.
    """
    spark = aggregated.sparkSession
    table = EpochTable(spark, f"{out_dir}/result", aggregated.schema, "parts")
    run_available(aggregated.writeStream.outputMode("update")
                  .foreachBatch(lambda batch, epoch: table.write(batch, epoch)),
                  f"{out_dir}/checkpoint")
    return table.latest(keys)


def stream_hourly_demand(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests and units per product and hour of request_ts, late rows in their own hour.

    No watermark: a late row still counts in the hour it is stamped with, so
    every (product, hour) group stays in state.
    """
    counts = (_feed(spark, feed_dir, "order_requests", max_files_per_trigger)
              .groupBy("product_id", hour_start(F.col("request_ts")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")))
    return _run_upserting(counts, ["product_id", "hour_start"], out_dir)


def stream_category_sales(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running line count and exact discounted amount per category of valid incoming lines."""
    products, orders = read_table(spark, data_dir, "products"), read_table(spark, data_dir, "shop_orders")
    valid = item_violations(_feed(spark, feed_dir, "incoming_items", max_files_per_trigger), orders, products,
                            order_ids=_order_bitmaps(orders, f"{out_dir}/order_ids")).where("valid")
    sums = (valid.join(products.select("product_id", "category_id"), "product_id")
            .groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(line_amount(F.col("quantity"), F.col("unit_price"), F.col("discount"))),
                            F.lit(0)).cast("decimal(38,6)").alias("amount")))
    return _run_upserting(sums, ["category_id"], out_dir)


def stream_status_updates(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each order's current status: its valid request with the greatest (request_ts, request_id)."""
    known = read_table(spark, data_dir, "shop_orders").select("order_id")
    latest = (_feed(spark, feed_dir, "status_updates", max_files_per_trigger)
              .where(F.col("new_status").isNotNull() & is_valid_status(F.col("new_status")))
              .join(known, "order_id")
              .groupBy("order_id")
              .agg(F.max(F.struct("request_ts", "request_id", "new_status")).alias("_last"))
              .select("order_id", F.col("_last.new_status").alias("status"),
                      F.col("_last.request_id").alias("last_request_id")))
    return _run_upserting(latest, ["order_id"], out_dir)


def stream_order_totals(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Order totals kept current as valid new lines stream in, stored lines included.

    Each micro-batch adds its lines to the exact sums of their orders and
    rounds once; no line is read again, and none expires.
    """
    products, orders = read_table(spark, data_dir, "products"), read_table(spark, data_dir, "shop_orders")
    order_ids = _order_bitmaps(orders, f"{out_dir}/order_ids")
    running = _RunningTotals(read_table(spark, data_dir, "order_items"), f"{out_dir}/line_sums")
    totals = EpochTable(spark, f"{out_dir}/result", _TOTALS, "parts")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        valid = materialize(item_violations(batch, orders, products, order_ids=order_ids).where("valid"),
                            f"{out_dir}/valid_lines/epoch={epoch}")
        totals.write(running.add(valid, epoch), epoch)

    stream = _feed(spark, feed_dir, "incoming_items", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write_batch), f"{out_dir}/checkpoint")
    return totals.latest(["order_id"])


_COUNTERS = T.StructType([T.StructField("placed", T.LongType()), T.StructField("alerts", T.LongType()),
                          T.StructField("lines", T.LongType())])
_REMAINING = T.StructType([T.StructField("product_id", T.LongType()),
                           T.StructField("remaining", T.IntegerType())])


def _counters(table: EpochTable, epoch: int) -> DataFrame:
    """Running counters as left by earlier epochs (zeros before the first)."""
    spark = table.spark
    zero = spark.createDataFrame([(0, 0, 0)], _COUNTERS)
    return table.before(epoch).unionByName(zero).agg(
        *[F.max(c).alias(c) for c in _COUNTERS.fieldNames()])


def _named_products(products: DataFrame, batch: DataFrame, left: DataFrame) -> DataFrame:
    """The products that a micro-batch names, with the stock that earlier ones left."""
    named = batch.select("product_id").where("product_id is not null").distinct()
    return (products.join(named, "product_id", "left_semi").join(left, "product_id", "left")
            .withColumn("stock_qty", F.coalesce("remaining", "stock_qty")).select(*products.columns))


def stream_place_orders(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None,
                        threshold: int = 5) -> DataFrame:
    """Decide order requests as they arrive, carrying remaining stock across micro-batches.

    Each micro-batch is decided in request_id order with the batch fold,
    against the remaining stock the earlier batches left, which is read and
    rewritten only for the id ranges of the batch's products; placed requests get consecutive order and line ids after those
    already given, and the batch appends its orders, lines and alerts.
    """
    products = read_table(spark, data_dir, "products")
    customers = read_table(spark, data_dir, "customers")
    first_order = F.lit(_next_id(read_table(spark, data_dir, "shop_orders"), "order_id"))
    first_item = F.lit(_next_id(read_table(spark, data_dir, "order_items"), "order_item_id"))
    remaining = BucketTable(spark, f"{out_dir}/remaining_stock", _REMAINING, "product_id", 1 << 16)
    counters = EpochTable(spark, f"{out_dir}/counters", _COUNTERS, "versions")
    outcome_schema = T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("outcome", T.StringType()),
        T.StructField("new_order_id", T.LongType()), T.StructField("total_amount", MONEY),
        T.StructField("stock_after", T.IntegerType())])
    outcomes = EpochTable(spark, f"{out_dir}/outcomes", outcome_schema, "parts")
    decisions_path = f"{out_dir}/decisions"

    def write_batch(batch: DataFrame, epoch: int) -> None:
        left = remaining.named(batch, epoch)
        done = _counters(counters, epoch).first()
        # Written before they are numbered, so that the stock is gone through once.
        decided = materialize(allocation.decide_order_requests(batch, _named_products(products, batch, left), customers,
                                                               by_arrival=True), f"{out_dir}/decided/epoch={epoch}")
        numbered = allocation.number_placed_orders(decided, first_order + F.lit(done.placed),
                                                   first_item + F.lit(done.placed), by_arrival=True)
        numbered.write.mode("overwrite").parquet(f"{decisions_path}/epoch={epoch}")
        d = spark.read.schema(numbered.schema).parquet(f"{decisions_path}/epoch={epoch}")
        outcomes.write(allocation.placement_outcomes(d), epoch)
        allocation.placed_orders(d).write.mode("overwrite").parquet(f"{out_dir}/shop_orders_added/epoch={epoch}")
        allocation.placed_lines(d).write.mode("overwrite").parquet(f"{out_dir}/order_items_added/epoch={epoch}")
        placed = d.where(F.col("outcome") == "placed")
        alerts = stock_alerts_by_arrival(placed, threshold, done.alerts + 1)
        alerts.write.mode("overwrite").parquet(f"{out_dir}/stock_alerts/epoch={epoch}")
        touched = (placed.groupBy("product_id")
                   .agg(F.max_by("stock_after", "request_id").alias("remaining")))
        remaining.write(upsert(left, touched, ["product_id"]), epoch)
        stats = placed.agg(F.count(F.lit(1)).alias("n")).first()
        n_alerts = spark.read.schema(STOCK_ALERTS_SCHEMA).parquet(
            f"{out_dir}/stock_alerts/epoch={epoch}").count()
        counters.write(spark.createDataFrame(
            [(done.placed + stats.n, done.alerts + n_alerts, done.lines + stats.n)], _COUNTERS), epoch)

    stream = _feed(spark, feed_dir, "order_requests", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write_batch), f"{out_dir}/checkpoint")
    return outcomes.current()


def stock_alerts_by_arrival(placed: DataFrame, threshold: int, first_alert_id) -> DataFrame:
    """Alerts for placements leaving stock below ``threshold``, numbered in arrival order."""
    low = placed.where(F.col("stock_after") < threshold)
    start = first_alert_id if hasattr(first_alert_id, "alias") else F.lit(first_alert_id)
    return (number_consecutively(low, "alert_id", [F.col("request_id")],
                                 id_bucket(F.col("request_id")), start)
            .select("alert_id", "product_id", "product_name",
                    F.col("stock_after").alias("stock_qty"), F.col("request_ts").alias("alert_time")))


def stream_deduct_stock(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None, threshold: int = 5) -> DataFrame:
    """Take amounts off stock as they arrive, carrying remaining stock per product across micro-batches.

    Requests are decided in request_id order against what all earlier ones
    left. Each micro-batch appends its decisions and alerts; the products with
    their current stock are written when the available input is processed.
    """
    products = read_table(spark, data_dir, "products")
    remaining = BucketTable(spark, f"{out_dir}/remaining_stock", _REMAINING, "product_id", 1 << 16)
    counters = EpochTable(spark, f"{out_dir}/counters", _COUNTERS, "versions")
    decisions = EpochTable(spark, f"{out_dir}/decisions", T.StructType([
        *FEED_SCHEMAS["stock_changes"].fields, T.StructField("product_name", T.StringType()),
        T.StructField("outcome", T.StringType()), T.StructField("stock_after", T.IntegerType())]), "parts")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        left, done = remaining.named(batch, epoch), _counters(counters, epoch).first()
        decided = decisions.write(decide_stock_deductions(batch, _named_products(products, batch, left), by_arrival=True),
                                  epoch)
        deducted = decided.where("outcome = 'deducted'")
        path = f"{out_dir}/stock_alerts/epoch={epoch}"
        stock_alerts_by_arrival(deducted, threshold, done.alerts + 1).write.mode("overwrite").parquet(path)
        touched = deducted.groupBy("product_id").agg(F.max_by("stock_after", "request_id").alias("remaining"))
        remaining.write(upsert(left, touched, ["product_id"]), epoch)
        alerts = done.alerts + spark.read.schema(STOCK_ALERTS_SCHEMA).parquet(path).count()
        counters.write(spark.createDataFrame([(0, alerts, 0)], _COUNTERS), epoch)

    stream = _feed(spark, feed_dir, "stock_changes", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write_batch), f"{out_dir}/checkpoint")
    _named_products(products, products, remaining.current()).write.mode("overwrite").parquet(f"{out_dir}/products")
    return decisions.current().select("request_id", "outcome", "stock_after")


def stream_ingest_order_items(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Insert incoming lines continuously: validate, quarantine, number, append, refresh totals.

    Accepted lines are numbered after the ids already given (a versioned
    counter), rejected ones go to a quarantine with their violations, and
    each batch adds its lines to the running sums of their orders. The result joins each request
    to its order's latest total.
    """
    items = read_table(spark, data_dir, "order_items")
    orders = read_table(spark, data_dir, "shop_orders")
    products = read_table(spark, data_dir, "products")
    first_item = F.lit(_next_id(items, "order_item_id"))
    order_ids = _order_bitmaps(orders, f"{out_dir}/order_ids")
    running = _RunningTotals(items, f"{out_dir}/line_sums")
    counters = EpochTable(spark, f"{out_dir}/counters", _COUNTERS, "versions")
    line_schema = read_table(spark, data_dir, "order_items").schema
    added = EpochTable(spark, f"{out_dir}/order_items_added", line_schema, "parts")
    decision_schema = T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("order_id", T.LongType()),
        T.StructField("outcome", T.StringType()), T.StructField("order_item_id", T.LongType())])
    decisions = EpochTable(spark, f"{out_dir}/decisions", decision_schema, "parts")
    totals = EpochTable(spark, f"{out_dir}/totals", _TOTALS, "parts")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        done = _counters(counters, epoch).first()
        checked = materialize(item_violations(batch, orders, products, order_ids=order_ids),
                              f"{out_dir}/checked/epoch={epoch}")
        ok = number_consecutively(checked.where("valid"), "order_item_id", [F.col("request_id")],
                                  id_bucket(F.col("request_id")), first_item + F.lit(done.lines))
        rejected = checked.where("NOT valid")
        rejected.drop("valid").write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch}")
        new = added.write(ok.select(*line_schema.fieldNames()), epoch)
        decided = (ok.select("request_id", "order_id", F.lit("added").alias("outcome"), "order_item_id")
                   .unionByName(rejected.select("request_id", "order_id", F.lit("rejected").alias("outcome"),
                                                F.lit(None).cast("long").alias("order_item_id"))))
        decisions.write(decided, epoch)
        totals.write(running.add(new, epoch), epoch)
        counters.write(spark.createDataFrame(
            [(0, 0, done.lines + new.count())], _COUNTERS), epoch)

    stream = _feed(spark, feed_dir, "incoming_items", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write_batch), f"{out_dir}/checkpoint")
    return (decisions.current()
            .join(totals.latest(["order_id"]).withColumnRenamed("total_amount", "_total"), "order_id", "left")
            .select("request_id", "outcome", "order_item_id",
                    F.when(F.col("outcome") == "added", F.col("_total")).alias("order_total")))


STREAM_DEDUPE_ORDER_REQUESTS_SQL = "SELECT DISTINCT * FROM order_requests"

STREAM_LOW_STOCK_ALERTS_SQL = """
SELECT c.request_id, c.product_id, p.product_name, c.value AS stock_qty, c.request_ts AS alert_time
FROM (SELECT DISTINCT * FROM stock_changes) c JOIN products p ON p.product_id = c.product_id
WHERE c.value BETWEEN 0 AND 4
"""

STREAM_HOURLY_DEMAND_SQL = """
SELECT product_id, date_trunc('hour', request_ts) AS hour_start, count(*)::BIGINT AS requests,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM order_requests) GROUP BY 1, 2
"""

STREAM_CATEGORY_SALES_SQL = """
WITH i AS (SELECT DISTINCT * FROM incoming_items),
v AS (SELECT * FROM i WHERE order_id IN (SELECT order_id FROM shop_orders)
        AND product_id IN (SELECT product_id FROM products)
        AND quantity > 0 AND unit_price >= 0 AND (discount IS NULL OR discount BETWEEN 0 AND 100))
SELECT p.category_id, count(*)::BIGINT AS lines,
       coalesce(sum(v.quantity * v.unit_price * (1 - v.discount * 0.01)), 0)::DECIMAL(38,6) AS amount
FROM v JOIN products p ON p.product_id = v.product_id GROUP BY p.category_id
"""

STREAM_STATUS_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM status_updates
           WHERE lower(rtrim(new_status)) IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
             AND order_id IN (SELECT order_id FROM shop_orders))
SELECT order_id, arg_max(new_status, (request_ts, request_id)) AS status,
       arg_max(request_id, (request_ts, request_id)) AS last_request_id
FROM u GROUP BY order_id
"""
