"""Changes to the store: status updates, stock settings and deductions, deletes,
deactivations and order-total upkeep.

Each change is split in two: ``decide_*`` returns one row per request with its
outcome and everything needed to apply it, and ``apply_*`` turns those
decisions into the changed tables. A job writes the decisions once and derives
every changed table from the written copy, so no decision is computed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from storeline.functions.money import line_amount, to_cents
from storeline.functions.status import is_valid_status
from storeline.functions.text import fold_key
from storeline.operators.dedupe import distinct_lines, first_copies
from storeline.operators.fold import ordered_stock_fold
from storeline.operators.ids import id_bucket, number_consecutively, time_bucket
from storeline.operators.quality import item_violations
from storeline.schema import LOW_STOCK_THRESHOLD, MONEY


def _order() -> list[Column]:
    """Decision order: request_ts, then request_id."""
    return [F.col("request_ts"), F.col("request_id")]


def _latest(value: str) -> Column:
    """The value of the request with the greatest (request_ts, request_id)."""
    return F.max_by(F.col(value), F.struct("request_ts", "request_id"))


def stock_alerts(rows: DataFrame, stock_col: str, threshold: int = LOW_STOCK_THRESHOLD,
                 first_alert_id: Column | int = 1) -> DataFrame:
    """Alert log rows for product updates leaving stock below ``threshold``.

    ``rows`` needs request_id, request_ts, product_id, product_name and the new
    stock in ``stock_col``. Alert ids run consecutively in (request_ts,
    request_id) order.
    """
    low = rows.where(F.col(stock_col) < threshold)
    numbered = number_consecutively(low, "alert_id", _order(), time_bucket(F.col("request_ts")),
                                    first_alert_id)
    return numbered.select("alert_id", "product_id", "product_name",
                           F.col(stock_col).cast("int").alias("stock_qty"),
                           F.col("request_ts").alias("alert_time"))


# Order totals -----------------------------------------------------------------

def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order: the rounded sum of its lines' discounted amounts (NULL amounts skipped, 0 if none)."""
    return (lines.groupBy("order_id")
            .agg(F.coalesce(F.sum(line_amount(F.col("quantity"), F.col("unit_price"),
                                              F.col("discount"))), F.lit(0)).alias("_sum"))
            .select("order_id", to_cents(F.col("_sum")).alias("computed_total")))


def order_total_drift(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the rounded sum of their discounted lines."""
    computed = order_line_totals(distinct_lines(order_items, cluster_by="order_id"))
    return (shop_orders.select("order_id", F.col("total_amount").alias("stored_total"))
            .join(computed, "order_id", "left")
            .withColumn("computed_total", F.coalesce("computed_total", F.lit(0).cast("decimal(38,2)")))
            .where(~F.col("stored_total").eqNullSafe(F.col("computed_total")))
            .select("order_id", "stored_total", "computed_total",
                    (F.col("stored_total") - F.col("computed_total")).cast("decimal(38,2)")
                    .alias("difference")))


ORDER_TOTAL_DRIFT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT order_id, round(coalesce(sum(quantity * unit_price * (1 - discount * 0.01)), 0), 2) AS computed
      FROM lines GROUP BY order_id),
j AS (SELECT o.order_id, o.total_amount AS stored_total,
             coalesce(c.computed, 0)::DECIMAL(38,2) AS computed_total
      FROM shop_orders o LEFT JOIN c ON c.order_id = o.order_id)
SELECT order_id, stored_total, computed_total, (stored_total - computed_total)::DECIMAL(38,2) AS difference
FROM j WHERE stored_total IS DISTINCT FROM computed_total
"""


def valid_incoming_lines(incoming_items: DataFrame, shop_orders: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Incoming lines, a repeated request once, that break no line rule."""
    return (item_violations(first_copies(incoming_items), shop_orders, products)
            .where(F.col("valid")).drop("violations", "valid"))


def refreshed_totals(new_lines: DataFrame, order_items: DataFrame) -> DataFrame:
    """New totals for the orders that received ``new_lines``: all their old and new lines, rounded once.

    Only the old lines of touched orders are summed. They are found by an
    inner join with distinct ids: Spark would move a semi join in front of the
    step that deals lines to tasks by their count. A sum beyond what an order
    total can hold gives NULL.
    """
    cols = ["order_id", "quantity", "unit_price", "discount"]
    touched = new_lines.select("order_id").distinct()
    old = distinct_lines(order_items, cluster_by="order_id").join(touched, "order_id")
    return (order_line_totals(old.select(*cols).unionByName(new_lines.select(*cols)))
            .select("order_id", F.col("computed_total").try_cast(MONEY).alias("total_amount")))


def recompute_order_totals(incoming_items: DataFrame, order_items: DataFrame,
                           shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """New stored totals for the orders touched by valid incoming lines."""
    return refreshed_totals(valid_incoming_lines(incoming_items, shop_orders, products), order_items)


def with_new_totals(shop_orders: DataFrame, totals: DataFrame) -> DataFrame:
    """shop_orders with total_amount replaced for the orders in ``totals``."""
    new = totals.select("order_id", F.col("total_amount").alias("_new_total"))
    return (shop_orders.join(new, "order_id", "left")
            .withColumn("total_amount", F.coalesce("_new_total", "total_amount"))
            .select(*shop_orders.columns))


_VALID_INCOMING_SQL = """
i AS (SELECT DISTINCT * FROM incoming_items),
v AS (SELECT * FROM i WHERE order_id IN (SELECT order_id FROM shop_orders)
        AND product_id IN (SELECT product_id FROM products)
        AND quantity > 0 AND unit_price >= 0 AND (discount IS NULL OR discount BETWEEN 0 AND 100))"""

RECOMPUTE_ORDER_TOTALS_SQL = f"""
WITH {_VALID_INCOMING_SQL},
lines AS (SELECT order_id, quantity, unit_price, discount FROM (SELECT DISTINCT * FROM order_items)
          WHERE order_id IN (SELECT order_id FROM v)
          UNION ALL SELECT order_id, quantity, unit_price, discount FROM v)
SELECT order_id, round(coalesce(sum(quantity * unit_price * (1 - discount * 0.01)), 0), 2)::DECIMAL(10,2)
         AS total_amount
FROM lines GROUP BY order_id
"""


# Order status -------------------------------------------------------------------

def decide_status_updates(status_updates: DataFrame, shop_orders: DataFrame,
                          known_from: str | None = None) -> DataFrame:
    """Outcome per distinct request: invalid_status, order_not_found or updated.

    With ``known_from``, a column of shop_orders holding the time an order
    came into being (NULL for orders that always existed), an update stamped
    before that time does not find the order.
    """
    since = F.col(known_from) if known_from else F.lit(None).cast("timestamp_ntz")
    updates = first_copies(status_updates)
    wanted = updates.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    known = (shop_orders.join(wanted, "order_id", "left_semi")
             .select("order_id", F.lit(True).alias("_known"), since.alias("_since")))
    d = updates.join(known, "order_id", "left")
    found = F.col("_known").isNotNull() & (F.col("_since").isNull() | (F.col("_since") <= F.col("request_ts")))
    outcome = (F.when(F.col("new_status").isNull() | ~is_valid_status(F.col("new_status")),
                      "invalid_status")
               .when(F.col("order_id").isNull() | ~found, "order_not_found")
               .otherwise("updated"))
    return (d.withColumn("outcome", outcome).withColumn("success", F.col("outcome") == "updated")
            .drop("_known", "_since"))


def apply_status_updates(decisions: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Orders with the status of their latest updated request (by request_ts, request_id)."""
    latest = (decisions.where(F.col("outcome") == "updated").groupBy("order_id")
              .agg(_latest("new_status").alias("_new_status")))
    return (shop_orders.join(latest, "order_id", "left")
            .withColumn("status", F.coalesce("_new_status", "status"))
            .select(*shop_orders.columns))


UPDATE_ORDER_STATUS_SQL = """
SELECT u.request_id,
       CASE WHEN u.new_status IS NULL OR lower(rtrim(u.new_status)) NOT IN
                 ('pending', 'processing', 'shipped', 'delivered', 'cancelled') THEN false
            WHEN u.order_id IS NULL OR o.order_id IS NULL THEN false ELSE true END AS success,
       CASE WHEN u.new_status IS NULL OR lower(rtrim(u.new_status)) NOT IN
                 ('pending', 'processing', 'shipped', 'delivered', 'cancelled') THEN 'invalid_status'
            WHEN u.order_id IS NULL OR o.order_id IS NULL THEN 'order_not_found' ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT * FROM status_updates) u LEFT JOIN shop_orders o ON o.order_id = u.order_id
"""


# Stock --------------------------------------------------------------------------

def _with_product(requests: DataFrame, products: DataFrame) -> DataFrame:
    known = products.select("product_id", "product_name", "stock_qty",
                            F.lit(True).alias("_known"))
    return first_copies(requests).join(known, "product_id", "left")


def decide_stock_settings(stock_changes: DataFrame, products: DataFrame) -> DataFrame:
    """Each request as 'set stock to value': unknown_product, invalid_value, negative_stock or set."""
    d = _with_product(stock_changes, products)
    outcome = (F.when(F.col("product_id").isNull() | F.col("_known").isNull(), "unknown_product")
               .when(F.col("value").isNull(), "invalid_value")
               .when(F.col("value") < 0, "negative_stock")
               .otherwise("set"))
    return (d.withColumn("outcome", outcome)
            .withColumn("stock_after", F.when(F.col("outcome") == "set", F.col("value")).cast("int"))
            .drop("_known"))


def apply_stock_levels(decisions: DataFrame, products: DataFrame, accepted: str) -> DataFrame:
    """Products with the stock left by their latest accepted request."""
    final = (decisions.where(F.col("outcome") == accepted).groupBy("product_id")
             .agg(_latest("stock_after").alias("_final")))
    return (products.join(final, "product_id", "left")
            .withColumn("stock_qty", F.when(F.col("_final").isNotNull(), F.col("_final"))
                        .otherwise(F.col("stock_qty")).cast("int"))
            .select(*products.columns))


def low_stock_alerts(decisions: DataFrame, accepted: str, threshold: int = LOW_STOCK_THRESHOLD,
                     first_alert_id: Column | int = 1) -> DataFrame:
    """One alert per accepted stock request leaving stock below ``threshold``."""
    return stock_alerts(decisions.where(F.col("outcome") == accepted), "stock_after", threshold,
                        first_alert_id)


SET_STOCK_LEVELS_SQL = """
SELECT c.request_id,
       CASE WHEN c.product_id IS NULL OR p.product_id IS NULL THEN 'unknown_product'
            WHEN c.value IS NULL THEN 'invalid_value' WHEN c.value < 0 THEN 'negative_stock'
            ELSE 'set' END AS outcome,
       CASE WHEN p.product_id IS NOT NULL AND c.value >= 0 THEN c.value END::INT AS stock_after
FROM (SELECT DISTINCT * FROM stock_changes) c LEFT JOIN products p ON p.product_id = c.product_id
"""

LOW_STOCK_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY c.request_ts, c.request_id)::BIGINT AS alert_id, c.product_id,
       p.product_name, c.value::INT AS stock_qty, c.request_ts AS alert_time
FROM (SELECT DISTINCT * FROM stock_changes) c JOIN products p ON p.product_id = c.product_id
WHERE c.value >= 0 AND c.value < 5
"""


def decide_stock_deductions(stock_changes: DataFrame, products: DataFrame,
                            chunk_seconds: int = 3600, by_arrival: bool = False) -> DataFrame:
    """Each request as 'take value off stock', per product in (request_ts, request_id) order.

    ``by_arrival`` decides in request_id order instead, as a stream does.

    unknown_product, invalid_value (NULL value or NULL stock), negative_stock
    (refused, stock unchanged) or deducted; a negative value adds stock.
    """
    d = _with_product(stock_changes, products)
    pre = (F.when(F.col("product_id").isNull() | F.col("_known").isNull(), "unknown_product")
           .when(F.col("value").isNull() | F.col("stock_qty").isNull(), "invalid_value"))
    d = d.withColumn("outcome", pre).drop("_known")
    refused = d.where(F.col("outcome").isNotNull()).withColumn("stock_after", F.lit(None).cast("int"))
    stocks = products.where(F.col("stock_qty").isNotNull()) \
        .select("product_id", F.col("stock_qty").alias("stock"))
    order = {"ts": "request_id", "chunk": id_bucket(F.col("request_id"), 4096)} if by_arrival else {}
    folded = ordered_stock_fold(d.where(F.col("outcome").isNull()), stocks, key="product_id",
                                amount="value", chunk_seconds=chunk_seconds, **order)
    folded = (folded.withColumn("outcome", F.when(F.col("accepted"), "deducted")
                                .otherwise("negative_stock")).drop("accepted"))
    return refused.unionByName(folded)


# Customers and products -----------------------------------------------------

def decide_customer_deletes(removal_requests: DataFrame, customers: DataFrame,
                            shop_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delete requests in (request_ts, request_id) order, one customer each.

    not_found (NULL, unknown or already deleted), has_orders, has_reviews or
    deleted. Blocked customers stay blocked, so only the first request for a
    deletable customer deletes it and later ones find nothing.
    """
    r = removal_requests.where(fold_key(F.col("action")) == "delete_customer")
    ids = r.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = customers.select("customer_id").join(ids, "customer_id", "left_semi") \
        .distinct().withColumn("_known", F.lit(True))
    with_orders = shop_orders.select("customer_id").join(ids, "customer_id", "left_semi") \
        .distinct().withColumn("_orders", F.lit(True))
    with_reviews = reviews.select("customer_id").join(ids, "customer_id", "left_semi") \
        .distinct().withColumn("_reviews", F.lit(True))
    d = (r.join(known, "customer_id", "left").join(with_orders, "customer_id", "left")
         .join(with_reviews, "customer_id", "left"))
    base = (F.when(F.col("customer_id").isNull() | F.col("_known").isNull(), "not_found")
            .when(F.col("_orders"), "has_orders").when(F.col("_reviews"), "has_reviews")
            .otherwise("deleted"))
    first = F.row_number().over(Window.partitionBy("customer_id", "_base").orderBy(*_order()))
    return (d.withColumn("_base", base)
            .withColumn("outcome", F.when((F.col("_base") == "deleted") & (first > 1), "not_found")
                        .otherwise(F.col("_base")))
            .select("request_id", "request_ts", "customer_id", "outcome"))


def apply_customer_deletes(decisions: DataFrame, customers: DataFrame) -> DataFrame:
    gone = decisions.where(F.col("outcome") == "deleted").select("customer_id")
    return customers.join(gone, "customer_id", "left_anti").select(*customers.columns)


DELETE_CUSTOMERS_SQL = """
WITH r AS (SELECT * FROM removal_requests WHERE lower(rtrim(action)) = 'delete_customer'),
b AS (SELECT r.request_id, r.request_ts, r.customer_id,
             CASE WHEN r.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
                    THEN 'not_found'
                  WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = r.customer_id) THEN 'has_orders'
                  WHEN EXISTS (SELECT 1 FROM reviews v WHERE v.customer_id = r.customer_id) THEN 'has_reviews'
                  ELSE 'deleted' END AS base FROM r)
SELECT request_id, customer_id,
       CASE WHEN base = 'deleted' AND row_number() OVER (PARTITION BY customer_id, base
                                                          ORDER BY request_ts, request_id) > 1
            THEN 'not_found' ELSE base END AS outcome
FROM b
"""


def decide_deactivations(removal_requests: DataFrame, customers: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Deactivation requests: target, target_id and not_found or deactivated."""
    action = fold_key(F.col("action"))
    r = (removal_requests.withColumn("_action", action)
         .where(F.col("_action").isin("deactivate_customer", "deactivate_product"))
         .withColumn("target", F.when(F.col("_action") == "deactivate_customer", "customer")
                     .otherwise("product"))
         .withColumn("target_id", F.when(F.col("target") == "customer", F.col("customer_id"))
                     .otherwise(F.col("product_id"))))
    cust = customers.select(F.col("customer_id").alias("target_id"), F.lit("customer").alias("target"),
                            F.lit(True).alias("_known"), F.lit(None).cast("string").alias("product_name"),
                            F.lit(None).cast("int").alias("stock_qty"))
    prod = products.select(F.col("product_id").alias("target_id"), F.lit("product").alias("target"),
                           F.lit(True).alias("_known"), "product_name", "stock_qty")
    d = r.join(cust.unionByName(prod), ["target", "target_id"], "left")
    return (d.withColumn("outcome", F.when(F.col("target_id").isNull() | F.col("_known").isNull(),
                                           "not_found").otherwise("deactivated"))
            .select("request_id", "request_ts", "target", "target_id", "outcome",
                    "product_name", "stock_qty"))


def apply_deactivations(decisions: DataFrame, table: DataFrame, target: str, key: str) -> DataFrame:
    off = (decisions.where((F.col("outcome") == "deactivated") & (F.col("target") == target))
           .select(F.col("target_id").alias(key)).distinct().withColumn("_off", F.lit(True)))
    return (table.join(off, key, "left")
            .withColumn("is_active", F.when(F.col("_off"), F.lit(False)).otherwise(F.col("is_active")))
            .select(*table.columns))


def deactivation_alerts(decisions: DataFrame, threshold: int = LOW_STOCK_THRESHOLD,
                        first_alert_id: Column | int = 1) -> DataFrame:
    rows = (decisions.where((F.col("outcome") == "deactivated") & (F.col("target") == "product"))
            .withColumnRenamed("target_id", "product_id"))
    return stock_alerts(rows, "stock_qty", threshold, first_alert_id)


DEACTIVATE_ROWS_SQL = """
WITH r AS (SELECT *, lower(rtrim(action)) AS a FROM removal_requests
           WHERE lower(rtrim(action)) IN ('deactivate_customer', 'deactivate_product')),
t AS (SELECT request_id, CASE WHEN a = 'deactivate_customer' THEN 'customer' ELSE 'product' END AS target,
             CASE WHEN a = 'deactivate_customer' THEN customer_id ELSE product_id END AS target_id FROM r)
SELECT request_id, target, target_id,
       CASE WHEN target = 'customer' AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.target_id)
              THEN 'deactivated'
            WHEN target = 'product' AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = t.target_id)
              THEN 'deactivated'
            ELSE 'not_found' END AS outcome
FROM t
"""
