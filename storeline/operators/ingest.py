"""Inserting new order lines: validate, quarantine, number, append and refresh totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from storeline.operators.allocation import LARGEST_TOTAL
from storeline.operators.changes import order_line_totals, refreshed_totals
from storeline.operators.dedupe import distinct_lines, first_copies
from storeline.operators.ids import id_bucket, next_id, number_consecutively
from storeline.operators.quality import item_violations
from storeline.schema import MONEY
from storeline.session import cut_lineage

LINE_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount"]


def decide_incoming_lines(incoming_items: DataFrame, shop_orders: DataFrame, products: DataFrame,
                          first_item_id: Column | int, known_from: str | None = None) -> DataFrame:
    """Each distinct incoming request checked, and accepted ones numbered in arrival order.

    Adds ``violations``, ``valid``, ``outcome`` (added or rejected) and
    ``order_item_id`` (consecutive from ``first_item_id`` in request_id order,
    NULL when rejected). Numbering is bucketed by request id range.
    ``known_from`` is passed on to ``item_violations``.
    """
    return number_valid_lines(item_violations(first_copies(incoming_items), shop_orders, products, known_from),
                              first_item_id)


def number_valid_lines(checked: DataFrame, first_item_id: Column | int) -> DataFrame:
    """``checked`` lines with their outcome and, where valid, their new id. Reads ``checked`` three times."""
    added = number_consecutively(checked.where(F.col("valid")), "order_item_id",
                                 [F.col("request_id")], id_bucket(F.col("request_id")),
                                 first_item_id).withColumn("outcome", F.lit("added"))
    rejected = (checked.where(~F.col("valid"))
                .withColumn("order_item_id", F.lit(None).cast("long"))
                .withColumn("outcome", F.lit("rejected")))
    return added.unionByName(rejected)


def new_lines(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("outcome") == "added").select(*LINE_COLUMNS)


def quarantine(decisions: DataFrame) -> DataFrame:
    """Rejected incoming rows with the rules they break."""
    return decisions.where(F.col("outcome") == "rejected").drop("valid", "outcome", "order_item_id")


def ingest_outcomes(decisions: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per request: outcome, its line id and its order's total after the batch."""
    t = totals.select("order_id", F.col("total_amount").alias("_total"))
    return (decisions.join(t, "order_id", "left")
            .select("request_id", "outcome", "order_item_id",
                    F.when(F.col("outcome") == "added", F.col("_total")).alias("order_total")))


def ingest_order_items(incoming_items: DataFrame, order_items: DataFrame, shop_orders: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Outcome rows of inserting the incoming lines (see ``ingest_outcomes``)."""
    decisions = decide_incoming_lines(incoming_items, shop_orders, products,
                                      next_id(order_items, "order_item_id"))
    return ingest_outcomes(decisions, refreshed_totals(new_lines(decisions), order_items))


INGEST_ORDER_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT * FROM incoming_items),
v AS (SELECT * FROM i WHERE order_id IN (SELECT order_id FROM shop_orders)
        AND product_id IN (SELECT product_id FROM products)
        AND quantity > 0 AND unit_price >= 0 AND (discount IS NULL OR discount BETWEEN 0 AND 100)),
a AS (SELECT *, (SELECT coalesce(max(order_item_id), 0) FROM order_items)
                + row_number() OVER (ORDER BY request_id) AS order_item_id FROM v),
lines AS (SELECT order_id, quantity, unit_price, discount FROM (SELECT DISTINCT * FROM order_items)
          WHERE order_id IN (SELECT order_id FROM a)
          UNION ALL SELECT order_id, quantity, unit_price, discount FROM a),
t AS (SELECT order_id, round(coalesce(sum(quantity * unit_price * (1 - discount * 0.01)), 0), 2)::DECIMAL(10,2)
             AS total FROM lines GROUP BY order_id)
SELECT i.request_id, CASE WHEN a.request_id IS NULL THEN 'rejected' ELSE 'added' END AS outcome,
       a.order_item_id::BIGINT AS order_item_id, CASE WHEN a.request_id IS NOT NULL THEN t.total END AS order_total
FROM i LEFT JOIN a ON a.request_id = i.request_id LEFT JOIN t ON t.order_id = a.order_id
"""


def insert_lines_by_order(incoming_items: DataFrame, order_items: DataFrame, shop_orders: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Insert the incoming lines of each order as one statement, which a single bad line refuses.

    One row per distinct request: ``added`` with its line id (consecutive in
    request_id order), ``rejected`` for a line that breaks a rule, or
    ``refused_with_order`` for a good line whose order has a bad one. A line
    without an order breaks a rule itself.
    """
    # Read five times below.
    checked = cut_lineage(item_violations(first_copies(incoming_items), shop_orders, products)
                          .select("request_id", "order_id", "valid"))
    refused = (checked.where(~F.col("valid")).select(F.col("order_id").alias("_refused")).distinct())
    judged = (checked.join(refused, F.col("order_id") == F.col("_refused"), "left")
              .select("request_id", F.when(~F.col("valid"), "rejected")
                      .when(F.col("_refused").isNotNull(), "refused_with_order").otherwise("added").alias("outcome")))
    added = number_consecutively(judged.where("outcome = 'added'"), "order_item_id", [F.col("request_id")],
                                 id_bucket(F.col("request_id")), next_id(order_items, "order_item_id"))
    return added.unionByName(judged.where("outcome != 'added'")
                             .withColumn("order_item_id", F.lit(None).cast("long")))


INSERT_LINES_BY_ORDER_SQL = """
WITH i AS (SELECT DISTINCT * FROM incoming_items),
v AS (SELECT *, coalesce(order_id IN (SELECT order_id FROM shop_orders)
        AND product_id IN (SELECT product_id FROM products)
        AND quantity > 0 AND unit_price >= 0 AND (discount IS NULL OR discount BETWEEN 0 AND 100), false) AS valid
      FROM i),
j AS (SELECT request_id, CASE WHEN NOT valid THEN 'rejected'
                              WHEN NOT bool_and(valid) OVER (PARTITION BY order_id) THEN 'refused_with_order'
                              ELSE 'added' END AS outcome FROM v)
SELECT request_id, outcome,
       CASE WHEN outcome = 'added' THEN (SELECT coalesce(max(order_item_id), 0) FROM order_items)
            + row_number() OVER (PARTITION BY outcome ORDER BY request_id) END::BIGINT AS order_item_id
FROM j
"""


def judge_statements(checked: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per order of ``checked`` lines: whether all its lines can be added, and its total with them.

    A single line that breaks a rule refuses the order's lines, and so does a
    total that an order cannot hold. Lines without an order are one statement.
    """
    amounts = ["order_id", "quantity", "unit_price", "discount"]
    counted = checked.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.count_if(~F.col("valid")).alias("invalid_lines"))
    sound = counted.where("invalid_lines = 0").select("order_id")
    stored = distinct_lines(order_items, cluster_by="order_id").join(sound, "order_id", "left_semi")
    totals = order_line_totals(stored.select(*amounts).unionByName(
        checked.join(sound, "order_id", "left_semi").select(*amounts)))
    inserted = F.coalesce(F.col("computed_total").between(0, LARGEST_TOTAL), F.lit(False))
    return (counted.join(totals, "order_id", "left")
            .withColumn("outcome", F.when(inserted, "inserted").otherwise("refused"))
            .withColumn("order_total", F.when(inserted, F.col("computed_total")).cast(MONEY)).drop("computed_total"))


def statement_lines(checked: DataFrame, statements: DataFrame, first_item_id: Column | int) -> DataFrame:
    """New order lines of the inserted statements, numbered in (order_id, request_id) order."""
    added = checked.join(statements.where("outcome = 'inserted'").select("order_id"), "order_id", "left_semi")
    return number_consecutively(added.drop("order_item_id"), "order_item_id",
                                [F.col("order_id"), F.col("request_id")],
                                id_bucket(F.col("order_id"), 4096), first_item_id).select(*LINE_COLUMNS)


INSERT_ROWS_SQL = """
WITH i AS (SELECT DISTINCT * FROM incoming_items),
v AS (SELECT *, coalesce(order_id IN (SELECT order_id FROM shop_orders)
        AND product_id IN (SELECT product_id FROM products)
        AND quantity > 0 AND unit_price >= 0 AND (discount IS NULL OR discount BETWEEN 0 AND 100), false) AS valid
      FROM i),
s AS (SELECT order_id, count(*) AS lines, count(*) FILTER (NOT valid) AS invalid_lines FROM v GROUP BY order_id),
l AS (SELECT order_id, quantity, unit_price, discount FROM (SELECT DISTINCT * FROM order_items)
      UNION ALL SELECT order_id, quantity, unit_price, discount FROM v),
t AS (SELECT order_id, round(coalesce(sum(quantity * unit_price * (1 - discount * 0.01)), 0), 2) AS total
      FROM l WHERE order_id IN (SELECT order_id FROM s WHERE invalid_lines = 0) GROUP BY order_id),
d AS (SELECT s.*, t.total, coalesce(t.total BETWEEN 0 AND 99999999.99, false) AS ok
      FROM s LEFT JOIN t ON t.order_id = s.order_id),
n AS (SELECT v.order_id, row_number() OVER (ORDER BY v.order_id, v.request_id) AS place
      FROM v JOIN d ON d.order_id = v.order_id WHERE d.ok)
SELECT order_id, lines::BIGINT AS lines, invalid_lines::BIGINT AS invalid_lines,
       CASE WHEN ok THEN 'inserted' ELSE 'refused' END AS outcome,
       ((SELECT coalesce(max(order_item_id), 0) FROM order_items)
        + (SELECT min(place) FROM n WHERE n.order_id = d.order_id))::BIGINT AS first_item_id,
       CASE WHEN ok THEN total END::DECIMAL(10,2) AS order_total
FROM d
"""
