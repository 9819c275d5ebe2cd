"""Customer analytics: recency-frequency-monetary, cohorts and unverified reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from storeline.functions.money import zero_money
from storeline.functions.timefmt import month_index, month_start
from storeline.operators.dedupe import distinct_lines
from storeline.operators.pricing import booked_orders
from storeline.schema import WIDE_MONEY


def customer_rfm(shop_orders: DataFrame, as_of: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """Recency (days since the last booked order), frequency and monetary value per buyer."""
    return (booked_orders(shop_orders)
            .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_date"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("total_amount").alias("monetary"))
            .select("customer_id", "last_order_date",
                    F.datediff(F.lit(as_of), F.to_date("last_order_date")).cast("int")
                    .alias("recency_days"),
                    "frequency",
                    F.coalesce(F.col("monetary").cast(WIDE_MONEY), zero_money()).alias("monetary")))


CUSTOMER_RFM_SQL = """
SELECT customer_id, max(order_date) AS last_order_date,
       date_diff('day', max(order_date)::DATE, DATE '2026-12-01')::INT AS recency_days,
       count(*)::BIGINT AS frequency, coalesce(sum(total_amount), 0)::DECIMAL(38,2) AS monetary
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  AND status IS NOT NULL AND lower(rtrim(status)) <> 'cancelled'
GROUP BY customer_id
"""


def cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Customers of each first-order month active in each later month.

    Orders collapse to distinct (customer, month) pairs first; the hot
    customer becomes a few dozen rows before any shuffle by customer.
    """
    active = (shop_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", month_start(F.col("order_date")).alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    per_cell = (active.join(cohorts, "customer_id")
                .withColumn("month_offset",
                            (month_index(F.col("month")) - month_index(F.col("cohort_month"))).cast("int"))
                .groupBy("cohort_month", "month_offset")
                .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (per_cell.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers"))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
           FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       ((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)))::INT
         AS month_offset,
       s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_customers
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
"""


def unverified_reviews(reviews: DataFrame, shop_orders: DataFrame,
                       order_items: DataFrame) -> DataFrame:
    """Reviews whose author never ordered the reviewed product (any status, any date)."""
    bought = (distinct_lines(order_items, cluster_by="order_id").select("order_id", "product_id")
              .join(shop_orders.select("order_id", "customer_id"), "order_id")
              .select("customer_id", "product_id").distinct())
    return (reviews.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
            .join(bought, ["customer_id", "product_id"], "left_anti")
            .select("review_id", "product_id", "customer_id", "rating"))


UNVERIFIED_REVIEWS_SQL = """
SELECT r.review_id, r.product_id, r.customer_id, r.rating FROM reviews r
WHERE r.product_id IS NOT NULL AND r.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_items l JOIN shop_orders o ON o.order_id = l.order_id
                  WHERE l.product_id = r.product_id AND o.customer_id = r.customer_id)
"""
