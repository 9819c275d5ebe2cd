"""Applying every request feed to one store, and reconciling the stock it leaves.

Order placements and stock settings both change a product's stock, so they
are merged into one timeline per product in (request_ts, request_id) order;
a product deactivated in the batch refuses the requests stamped after it.
A setting resets the stock, which cuts the timeline into independent
segments: each placement is decided against the stock of its segment (the
latest earlier setting, or the product's starting stock), with the ordered
fold. Finding the latest earlier setting is an as-of lookup, done per
(product, hour) chunk and carried across chunks over a table of one row per
chunk, so a hot product never sits in one task.

Then status updates apply to the orders, and incoming lines are inserted
and the totals of the orders they touch refreshed; an order placed in this
batch exists only from its placement time, so an earlier-stamped update or
line does not find it.

A customer can be deleted until their first order is placed, and their later
requests are refused. Whether an order is placed depends on the stock, hence
on other customers, who may be deleted too. The deletes are therefore found by
iteration (``decide_with_deletes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from storeline.operators import allocation, changes, ingest
from storeline.operators.fold import ordered_stock_fold
from storeline.operators.ids import next_id, time_bucket
from storeline.plans.writes import materialize, write_table
from storeline.session import cut_lineage
from storeline.sources.tables import read_table

_ORDER = ("request_ts", "request_id")


def _latest_setting_before(events: DataFrame, settings: DataFrame, chunk_seconds: int) -> DataFrame:
    """For each event, the request_id and value of the latest setting of its product before it.

    ``events`` and ``settings`` carry product_id, request_ts and request_id;
    settings also ``value``. Adds ``seg_rid`` and ``seg_value`` (NULL when no
    setting precedes the event). The lookup runs per (product, chunk): the
    latest setting inside the chunk before the event, else the latest one of
    all earlier chunks, carried over a table of one row per active chunk.
    """
    tagged = (events.select("product_id", "request_ts", "request_id",
                            F.lit(None).cast("long").alias("_srid"),
                            F.lit(None).cast("int").alias("_sval"), F.lit(False).alias("_is_setting"))
              .unionByName(settings.select("product_id", "request_ts", "request_id",
                                           F.col("request_id").alias("_srid"),
                                           F.col("value").cast("int").alias("_sval"),
                                           F.lit(True).alias("_is_setting")))
              .withColumn("_chunk", time_bucket(F.col("request_ts"), chunk_seconds)))
    setting = F.when(F.col("_is_setting"),
                     F.struct(F.col("request_ts"), F.col("request_id"), F.col("_srid"), F.col("_sval")))
    chunks = (tagged.groupBy("product_id", "_chunk").agg(F.max(setting).alias("_last"))
              .withColumn("_carry", F.max("_last").over(
                  Window.partitionBy("product_id").orderBy("_chunk")
                  .rowsBetween(Window.unboundedPreceding, -1)))
              .select("product_id", "_chunk", "_carry"))
    within = F.max(setting).over(Window.partitionBy("product_id", "_chunk").orderBy(*_ORDER)
                                 .rowsBetween(Window.unboundedPreceding, -1))
    resolved = (tagged.withColumn("_within", within).where(~F.col("_is_setting"))
                .join(chunks, ["product_id", "_chunk"]))
    last = F.coalesce(F.col("_within"), F.col("_carry"))
    return events.join(resolved.select("request_id", last.getField("_srid").alias("seg_rid"),
                                       last.getField("_sval").alias("seg_value")), "request_id")


def stock_timeline(order_requests: DataFrame, stock_changes: DataFrame, products: DataFrame,
                   customers: DataFrame, chunk_seconds: int = 3600,
                   removal_requests: DataFrame | None = None,
                   deleted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide placements and stock settings together, per product in time order.

    With ``removal_requests``, a product deactivated in the batch refuses
    (product_unavailable) every request stamped after its first deactivation.
    Customers in ``deleted`` (customer_id, gone_at as the time and id of the
    request) are unknown afterwards.
    Returns (placement decisions as ``allocation.decide_order_requests`` gives
    them, setting decisions as ``changes.decide_stock_settings`` gives them).
    """
    settings = changes.decide_stock_settings(stock_changes, products)
    accepted = settings.where(F.col("outcome") == "set")
    pre = allocation.classify_order_requests(order_requests, products, customers).drop("stock_qty")
    if deleted is not None:
        unknown = F.col("outcome").isNull() & (F.struct(*_ORDER) > F.col("gone_at"))
        pre = (pre.join(deleted, "customer_id", "left")
               .withColumn("outcome", F.when(unknown, "unknown_customer").otherwise(F.col("outcome"))).drop("gone_at"))
    if removal_requests is not None:
        off = (changes.decide_deactivations(removal_requests, customers, products)
               .where((F.col("outcome") == "deactivated") & (F.col("target") == "product"))
               .groupBy(F.col("target_id").alias("product_id"))
               .agg(F.min(F.struct("request_ts", "request_id")).alias("_off")))
        pre = (pre.join(off, "product_id", "left")
               .withColumn("outcome", F.when(
                   F.col("_off").isNotNull() & (F.struct("request_ts", "request_id") > F.col("_off")),
                   "product_unavailable").otherwise(F.col("outcome")))
               .drop("_off"))
    # Stored, because the lookup of settings and the fold each read their input several times.
    pre = cut_lineage(pre)
    settled = pre.where(F.col("outcome").isNotNull()).withColumn("stock_after", F.lit(None).cast("int"))
    candidates = pre.where(F.col("outcome").isNull()).drop("outcome")
    located = _latest_setting_before(candidates, accepted, chunk_seconds)
    start = products.select("product_id", F.col("stock_qty").alias("_start"))
    located = (located.join(start, "product_id", "left")
               .withColumn("_seg_key", F.when(F.col("seg_rid").isNull(), -(F.col("product_id") + 1))
                           .otherwise(F.col("seg_rid")))
               .withColumn("_seg_stock", F.coalesce(F.col("seg_value"), F.col("_start"))))
    located = cut_lineage(located)
    no_stock = (located.where(F.col("_seg_stock").isNull())
                .withColumn("outcome", F.lit("insufficient_stock"))
                .withColumn("stock_after", F.lit(None).cast("int")))
    stocks = (located.where(F.col("_seg_stock").isNotNull())
              .select(F.col("_seg_key").alias("product_id"), F.col("_seg_stock").alias("stock")).distinct())
    folded = ordered_stock_fold(
        located.where(F.col("_seg_stock").isNotNull()).withColumnRenamed("product_id", "_pid")
        .withColumnRenamed("_seg_key", "product_id"),
        stocks, key="product_id", amount="quantity", chunk_seconds=chunk_seconds)
    folded = (folded.withColumnRenamed("product_id", "_seg_key").withColumnRenamed("_pid", "product_id")
              .withColumn("outcome", F.when(F.col("accepted"), "placed").otherwise("insufficient_stock"))
              .drop("accepted"))
    decided = folded.unionByName(no_stock).drop("seg_rid", "seg_value", "_start", "_seg_key", "_seg_stock")
    return allocation.with_order_total(decided.unionByName(settled.select(*decided.columns))), settings


def final_stock(products: DataFrame, placements: DataFrame, settings: DataFrame) -> DataFrame:
    """Products with the stock left by their last accepted stock event in time order."""
    events = (placements.where(F.col("outcome") == "placed")
              .select("product_id", "request_ts", "request_id", F.col("stock_after").alias("_s"))
              .unionByName(settings.where(F.col("outcome") == "set")
                           .select("product_id", "request_ts", "request_id", F.col("stock_after").alias("_s"))))
    last = events.groupBy("product_id").agg(
        F.max_by("_s", F.struct(*_ORDER)).alias("_final"))
    return (products.join(last, "product_id", "left")
            .withColumn("stock_qty", F.when(F.col("_final").isNotNull(), F.col("_final"))
                        .otherwise(F.col("stock_qty")).cast("int"))
            .select(*products.columns))


def deactivated_stock(deactivations: DataFrame, products: DataFrame, updates: DataFrame) -> DataFrame:
    """Product deactivations with the stock at that moment: after the latest earlier update, else the opening stock."""
    off = (deactivations.where((F.col("outcome") == "deactivated") & (F.col("target") == "product"))
           .select("request_id", "request_ts", F.col("target_id").alias("product_id"), "product_name"))
    past = updates.select("product_id", F.struct(*_ORDER).alias("_at"), "stock_after")
    before = F.col("_at") < F.struct(*_ORDER)
    latest = (off.join(past, "product_id", "left").groupBy(*off.columns)
              .agg(F.max_by(F.when(before, F.col("stock_after")), F.when(before, F.col("_at"))).alias("_latest")))
    return (latest.join(products.select("product_id", "stock_qty"), "product_id")
            .select(*off.columns, F.coalesce("_latest", "stock_qty").alias("stock_after")))


def decide_with_deletes(t: dict[str, DataFrame], deletes: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Placements, stock settings and the customers deleted among them, as one pass in time order would decide.

    Only customers without stored orders or reviews can be deleted, and only by
    the first request that names them, so ``deletes`` were decided on the
    stored tables. At first all of them are taken as
    deleted then. Each round places the orders under that assumption and drops
    the customers who turn out to have ordered before. What happens at one
    moment depends on earlier ones alone, so every round settles at least the
    next open delete; the rounds end when none changes.
    """
    possible = materialize(deletes.where("outcome = 'deleted'").select("customer_id", F.struct(*_ORDER).alias("gone_at")),
                           f"{out_dir}/deletes/possible")
    deleted, number = possible, 0
    while True:
        folder = f"{out_dir}/deletes/round-{number}"
        placements, settings = stock_timeline(t["order_requests"], t["stock_changes"], t["products"], t["customers"],
                                              removal_requests=t["removal_requests"], deleted=deleted)
        placements = materialize(placements, f"{folder}/order_requests")
        ordered = (placements.where("outcome = 'placed'").groupBy("customer_id")
                   .agg(F.min(F.struct(*_ORDER)).alias("_first")))
        before = F.col("_first").isNotNull() & (F.col("_first") < F.col("gone_at"))
        now = materialize(possible.join(ordered, "customer_id", "left").where(~before).select("customer_id", "gone_at"),
                          f"{folder}/deleted")
        if now.exceptAll(deleted).isEmpty() and deleted.exceptAll(now).isEmpty():
            return placements, settings, now
        deleted, number = now, number + 1


def deletes_in_time(deletes: DataFrame, placed: DataFrame, deleted: DataFrame) -> DataFrame:
    """``deletes`` with the outcome at their own time, given the orders ``placed`` and the customers ``deleted``."""
    now, first = F.struct(*_ORDER), F.min(F.struct(*_ORDER)).alias("_first")
    ordered = placed.groupBy("customer_id").agg(first)
    outcome = (F.when(F.col("gone_at") == now, "deleted").when(F.col("gone_at") < now, "not_found")
               .when(F.col("_first") < now, "has_orders").otherwise(F.col("outcome")))
    return (deletes.join(deleted, "customer_id", "left").join(ordered, "customer_id", "left")
            .withColumn("outcome", outcome).select(*deletes.columns))


def apply_all_requests(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Apply every request feed and write the new store; return request counts per feed and outcome."""
    t = {n: read_table(spark, data_dir, n) for n in [
        "customers", "products", "shop_orders", "order_items", "reviews", "order_requests",
        "status_updates", "stock_changes", "incoming_items", "removal_requests"]}
    deletes = materialize(changes.decide_customer_deletes(t["removal_requests"], t["customers"], t["shop_orders"],
                                                          t["reviews"]), f"{out_dir}/deletes/stored")
    placements, settings, deleted = decide_with_deletes(t, deletes, out_dir)
    placements = materialize(
        allocation.number_placed_orders(placements, next_id(t["shop_orders"], "order_id"),
                                        next_id(t["order_items"], "order_item_id")),
        f"{out_dir}/decisions/order_requests")
    settings = materialize(settings, f"{out_dir}/decisions/stock_changes")
    products = materialize(final_stock(t["products"], placements, settings), f"{out_dir}/products_stock")

    # Orders placed in this batch exist from their placement time on.
    placed = allocation.placed_orders(placements)
    orders = (t["shop_orders"].withColumn("_created", F.lit(None).cast("timestamp_ntz"))
              .unionByName(placed.withColumn("_created", F.col("order_date"))))
    lines = t["order_items"].unionByName(allocation.placed_lines(placements))
    statuses = materialize(changes.decide_status_updates(t["status_updates"], orders, "_created"),
                           f"{out_dir}/decisions/status_updates")
    orders = materialize(changes.apply_status_updates(statuses, orders), f"{out_dir}/orders_with_status")

    incoming = materialize(ingest.decide_incoming_lines(t["incoming_items"], orders, products,
                                                        next_id(lines, "order_item_id"), "_created"),
                           f"{out_dir}/decisions/incoming_items")
    write_table(ingest.quarantine(incoming), f"{out_dir}/quarantine")
    added = ingest.new_lines(incoming)
    totals = changes.refreshed_totals(added, lines)
    lines = lines.unionByName(added)
    orders = materialize(changes.with_new_totals(orders, totals).drop("_created"), f"{out_dir}/shop_orders")

    deletes = materialize(deletes_in_time(deletes, placements.where("outcome = 'placed'"), deleted),
                          f"{out_dir}/decisions/deletes")
    gone = deleted.select(F.lit("customer").alias("target"), F.col("customer_id").alias("target_id"), "gone_at")
    outcome = F.when(F.struct(*_ORDER) > F.col("gone_at"), "not_found").otherwise(F.col("outcome"))
    deactivations = materialize(
        changes.decide_deactivations(t["removal_requests"], t["customers"], products)
        .join(gone, ["target", "target_id"], "left").withColumn("outcome", outcome).drop("gone_at"),
        f"{out_dir}/decisions/deactivations")
    customers = changes.apply_deactivations(deactivations,
                                            changes.apply_customer_deletes(deletes, t["customers"]),
                                            "customer", "customer_id")
    write_table(customers, f"{out_dir}/customers")
    write_table(changes.apply_deactivations(deactivations, products, "product", "product_id"),
                f"{out_dir}/products")
    write_table(lines, f"{out_dir}/order_items")
    write_table(t["reviews"], f"{out_dir}/reviews")
    write_table(read_table(spark, data_dir, "categories"), f"{out_dir}/categories")

    alert_rows = (placements.where(F.col("outcome") == "placed")
                  .select("request_id", "request_ts", "product_id", "product_name", "stock_after")
                  .unionByName(settings.where(F.col("outcome") == "set")
                               .select("request_id", "request_ts", "product_id", "product_name",
                                       "stock_after")))
    alert_rows = alert_rows.unionByName(deactivated_stock(deactivations, t["products"], alert_rows))
    alerts = changes.stock_alerts(alert_rows, "stock_after")
    write_table(alerts, f"{out_dir}/stock_alerts")

    def counts(df: DataFrame, feed: str) -> DataFrame:
        return df.groupBy(F.lit(feed).alias("feed"), "outcome").agg(F.count(F.lit(1)).alias("requests"))
    return (counts(placements, "order_requests").unionByName(counts(settings, "stock_changes"))
            .unionByName(counts(statuses, "status_updates")).unionByName(counts(incoming, "incoming_items"))
            .unionByName(counts(deletes, "removal_requests")).unionByName(counts(deactivations, "removal_requests")))


def with_stock_before(updates: DataFrame, products: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Add ``stock_before``: what the product's previous update left, or its opening stock.

    ``updates`` carry product_id, request_ts, request_id and stock_after. Looked
    up within (product, chunk) and carried over a table of one row per chunk.
    """
    tagged = updates.withColumn("_chunk", time_bucket(F.col("request_ts"), chunk_seconds))
    carried = (tagged.groupBy("product_id", "_chunk").agg(F.max_by("stock_after", F.struct(*_ORDER)).alias("_last"))
               .select("product_id", "_chunk",
                       F.lag("_last").over(Window.partitionBy("product_id").orderBy("_chunk")).alias("_carry")))
    within = F.lag("stock_after").over(Window.partitionBy("product_id", "_chunk").orderBy(*_ORDER))
    return (tagged.withColumn("_within", within).join(carried, ["product_id", "_chunk"])
            .join(products.select("product_id", F.col("stock_qty").alias("_opening")), "product_id")
            .withColumn("stock_before", F.coalesce("_within", "_carry", "_opening", F.lit(0)))
            .drop("_chunk", "_within", "_carry", "_opening"))


def stock_reconciliation(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Per product, the ledger from opening to closing stock, checked against the stock the requests leave.

    A setting replaces the stock. Units it adds count as ``restocked``, units
    it takes off as ``deductions``, so that opening stock + restocked -
    deductions - units placed = closing stock. ``matches`` compares this sum
    with the stored stock, which comes from the last update alone. An unknown
    opening stock counts as 0 once a setting has replaced it.
    """
    t = {n: read_table(spark, data_dir, n) for n in
         ["products", "customers", "order_requests", "stock_changes", "removal_requests"]}
    placements, settings = stock_timeline(t["order_requests"], t["stock_changes"], t["products"],
                                          t["customers"], removal_requests=t["removal_requests"])
    placements = materialize(placements, f"{out_dir}/decisions/order_requests")
    settings = materialize(settings, f"{out_dir}/decisions/stock_changes")
    stored = materialize(final_stock(t["products"], placements, settings), f"{out_dir}/products_stock")

    event = ["product_id", "request_ts", "request_id", "stock_after"]
    updates = (placements.where("outcome = 'placed'").select(*event, F.col("quantity").alias("placed"))
               .unionByName(settings.where("outcome = 'set'").select(*event, F.lit(None).cast("int").alias("placed"))))
    change = F.when(F.col("placed").isNull(), F.col("stock_after").cast("long") - F.col("stock_before"))
    sums = (with_stock_before(updates, t["products"]).withColumn("_change", change).groupBy("product_id")
            .agg(F.count("placed").alias("placements"), F.sum("placed").alias("units_placed"),
                 F.count("_change").alias("settings"), F.sum(F.greatest("_change", F.lit(0))).alias("restocked"),
                 F.sum(F.greatest(-F.col("_change"), F.lit(0))).alias("deductions")))
    counts = ["placements", "units_placed", "settings", "restocked", "deductions"]
    closing = (F.coalesce("opening_stock", F.when(F.col("settings") > 0, 0))
               + F.col("restocked") - F.col("deductions") - F.col("units_placed"))
    return (t["products"].select("product_id", F.col("stock_qty").alias("opening_stock"))
            .join(sums, "product_id", "left").fillna(0, counts)
            .withColumn("closing_stock", closing.cast("int"))
            .join(stored.select("product_id", F.col("stock_qty").alias("stored_stock")), "product_id")
            .withColumn("matches", F.col("closing_stock").eqNullSafe(F.col("stored_stock"))))


# Taken off the ids of stock settings, so that they come before all placements of the same moment.
_SETTINGS_FIRST = 1 << 62


def stock_ledger_by_day(order_requests: DataFrame, stock_changes: DataFrame, products: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Opening and closing stock per product and day with an accepted placement or setting.

    Both feeds are decided together in time order, settings first at equal
    times. ``adjustment`` is what the day's settings changed, NULL where the
    opening stock is unknown.
    """
    earlier = stock_changes.withColumn("request_id", F.col("request_id") - F.lit(_SETTINGS_FIRST))
    placements, settings = stock_timeline(order_requests, earlier, products, customers)
    event = ["product_id", "request_ts", "request_id", "stock_after"]
    updates = (placements.where("outcome = 'placed'").select(*event, F.col("quantity").alias("_placed"))
               .unionByName(settings.where("outcome = 'set'").select(*event, F.lit(None).cast("int").alias("_placed"))))
    days = (updates.groupBy("product_id", F.to_date("request_ts").alias("day"))
            .agg(F.max_by("stock_after", F.struct(*_ORDER)).alias("closing_stock"),
                 F.coalesce(F.sum("_placed"), F.lit(0)).alias("units_placed"),
                 F.count_if(F.col("_placed").isNull()).alias("settings")))
    by_day = Window.partitionBy("product_id").orderBy("day")
    opening = F.when(F.row_number().over(by_day) == 1, F.col("stock_qty")).otherwise(F.lag("closing_stock").over(by_day))
    return (days.join(products.select("product_id", "stock_qty"), "product_id").withColumn("opening_stock", opening)
            .select("product_id", "day", "opening_stock", "units_placed", "settings",
                    (F.col("closing_stock").cast("long") - F.col("opening_stock") + F.col("units_placed"))
                    .alias("adjustment"), "closing_stock"))
