"""The store's SQL surface: reports as views, pricing and loyalty as SQL functions.

After ``register_sql_interface`` a session can run, for example::

    SELECT customer_id, customer_tier(customer_id) AS tier FROM customers
    SELECT discounted_price(product_id, 10) FROM products
    SELECT * FROM product_sales_performance
    SELECT * FROM customer_orders(1)
    SELECT r.customer_id, o.* FROM requests r LEFT JOIN LATERAL customer_orders(r.customer_id) o

The functions are SQL UDFs whose bodies are aggregate subqueries; Catalyst
inlines them and decorrelates the subquery into an aggregate and a join, so
calling one for every row of a large table is a set operation, not a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.operators import reports
from storeline.sources.tables import Store

_BOOKED = "o.status IS NOT NULL AND lower(rtrim(o.status)) <> 'cancelled'"

FUNCTIONS = {
    "discounted_price": """
CREATE OR REPLACE TEMPORARY FUNCTION discounted_price(pid BIGINT, pct DECIMAL(5,2))
RETURNS DECIMAL(10,2)
RETURN CAST(round((SELECT max(p.price) FROM products p WHERE p.product_id = pid)
                  * (1 - pct * 0.01BD), 2) AS DECIMAL(10,2))""",
    "category_revenue": f"""
CREATE OR REPLACE TEMPORARY FUNCTION category_revenue(cid BIGINT)
RETURNS DECIMAL(38,2)
RETURN (SELECT CAST(coalesce(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price), 0) AS DECIMAL(38,2))
        FROM distinct_order_items l JOIN shop_orders o ON o.order_id = l.order_id
        JOIN products p ON p.product_id = l.product_id
        WHERE p.category_id = cid AND {_BOOKED})""",
    "customer_tier": f"""
CREATE OR REPLACE TEMPORARY FUNCTION customer_tier(cid BIGINT)
RETURNS STRING
RETURN (SELECT CASE WHEN s >= 2000 THEN 'Platinum' WHEN s >= 1000 THEN 'Gold'
                    WHEN s >= 500 THEN 'Silver' ELSE 'Bronze' END
        FROM (SELECT coalesce(sum(o.total_amount), 0) AS s FROM shop_orders o
              WHERE o.customer_id = cid AND {_BOOKED}))""",
    "customer_orders": """
CREATE OR REPLACE TEMPORARY FUNCTION customer_orders(cid BIGINT)
RETURNS TABLE (order_id BIGINT, order_date TIMESTAMP_NTZ, status STRING, total_amount DECIMAL(10,2),
               product_name STRING, order_item_id BIGINT, quantity INT, unit_price DECIMAL(10,2))
RETURN SELECT o.order_id, o.order_date, o.status, o.total_amount, p.product_name, l.order_item_id, l.quantity, l.unit_price
       FROM shop_orders o JOIN distinct_order_items l ON l.order_id = o.order_id
       JOIN products p ON p.product_id = l.product_id
       WHERE o.customer_id = cid
       ORDER BY o.order_date DESC NULLS LAST, o.order_id DESC, l.order_item_id""",
    "customer_order_totals": """
CREATE OR REPLACE TEMPORARY FUNCTION customer_order_totals(cid BIGINT)
RETURNS TABLE (order_count BIGINT, total_spent DECIMAL(38,2))
RETURN SELECT count(*), CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(38,2))
       FROM shop_orders o WHERE o.customer_id = cid""",
}

# The same lookups in one statement for every customer that a removal request names.
_NAMED_CUSTOMERS = """
SELECT r.customer_id, t.order_count, t.total_spent, o.order_id, o.order_date, o.status, o.total_amount,
       o.product_name, o.order_item_id, o.quantity, o.unit_price
FROM (SELECT DISTINCT customer_id FROM removal_requests WHERE customer_id IS NOT NULL) r
JOIN LATERAL customer_order_totals(r.customer_id) t
LEFT JOIN LATERAL customer_orders(r.customer_id) o"""


def register_sql_interface(spark: SparkSession, store: Store) -> None:
    """Register the store's tables, its three report views and its SQL functions."""
    for name in ["categories", "customers", "products", "shop_orders", "order_items", "reviews"]:
        store.table(name).createOrReplaceTempView(name)
    store.order_items.dropDuplicates(["order_item_id"]).createOrReplaceTempView("distinct_order_items")
    reports.customer_order_summary(store.customers, store.shop_orders) \
        .createOrReplaceTempView("customer_order_summary")
    reports.product_sales_performance(store.products, store.categories, store.order_items,
                                      store.reviews).createOrReplaceTempView("product_sales_performance")
    reports.order_detail_report(store.shop_orders, store.customers, store.order_items,
                                store.products).createOrReplaceTempView("order_detail_report")
    for ddl in FUNCTIONS.values():
        spark.sql(ddl)


def sql_interface(spark: SparkSession, store: Store) -> DataFrame:
    """Register the interface and query it: each customer's summary with its tier from SQL."""
    register_sql_interface(spark, store)
    return spark.sql("""
        SELECT s.customer_id, s.customer_name, s.total_orders, s.total_spent,
               customer_tier(s.customer_id) AS tier
        FROM customer_order_summary s""")


def sql_customer_orders(spark: SparkSession, store: Store, removal_requests: DataFrame) -> DataFrame:
    """Orders and spend behind each customer named for removal, looked up by SQL functions in one statement."""
    register_sql_interface(spark, store)
    removal_requests.createOrReplaceTempView("removal_requests")
    return spark.sql(_NAMED_CUSTOMERS)


SQL_CUSTOMER_ORDERS_SQL = """
WITH ids AS (SELECT DISTINCT customer_id FROM removal_requests WHERE customer_id IS NOT NULL),
t AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS spent FROM shop_orders GROUP BY customer_id),
l AS (SELECT o.customer_id, o.order_id, o.order_date, o.status, o.total_amount, p.product_name, i.order_item_id,
             i.quantity, i.unit_price
      FROM shop_orders o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
      JOIN products p ON p.product_id = i.product_id)
SELECT ids.customer_id, coalesce(t.n, 0)::BIGINT AS order_count, coalesce(t.spent, 0)::DECIMAL(38,2) AS total_spent,
       l.order_id, l.order_date, l.status, l.total_amount, l.product_name, l.order_item_id, l.quantity, l.unit_price
FROM ids LEFT JOIN t ON t.customer_id = ids.customer_id LEFT JOIN l ON l.customer_id = ids.customer_id
"""
