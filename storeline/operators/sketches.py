"""Approximate analytics with bounded memory per group.

Distinct counts use HyperLogLog sketches: only sketches are shuffled, so a hot
product or day costs one sketch, not its rows, and duplicates need no
de-duplicating shuffle first. Days are few and keep sketches of a fixed size
(``approx_count_distinct``); products are many, most with few buyers, and keep
sketches that start small and grow with their buyers (``hll_sketch_agg``). Quantiles use Greenwald-Khanna summaries
(``percentile_approx``), whose rank error is 1/accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from storeline.operators.dedupe import deal_lines

# Relative standard deviation of the distinct-count sketches; 2.5 standard
# deviations stay inside the promised 5 % error.
DISTINCT_RSD = 0.015


def approx_buyers_per_product(order_items: DataFrame, shop_orders: DataFrame,
                              rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per product (existing orders, any status)."""
    lines = order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    buyers = (deal_lines(lines, "order_id")
              .join(shop_orders.where(F.col("customer_id").isNotNull())
                    .select("order_id", "customer_id"), "order_id"))
    # A sketch of 2^b registers has a relative standard deviation of 1.04 / sqrt(2^b).
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return (buyers.groupBy("product_id").agg(F.hll_sketch_agg("customer_id", registers).alias("_sketch"))
            .select("product_id", F.hll_sketch_estimate("_sketch").cast("double").alias("buyers_estimate")))


def approx_order_value_quantiles(shop_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact order count and approximate median, 90th and 99th percentile of totals per month."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (shop_orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
            .groupBy(F.trunc(F.to_date("order_date"), "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("order_month", "orders",
                    *[F.col("_q")[i].cast("decimal(10,2)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_heavy_hitter_products(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Pass 1 finds candidates with the frequent-items summary (Karp, Schenker
    and Papadimitriou), which keeps at most 1/support counters per task and
    misses no item above the support. Pass 2 counts only those candidates,
    joined as a broadcast whose size that bound fixes, and keeps the ones
    whose exact share reaches ``share``.
    """
    candidates = (order_items.stat.freqItems(["product_id"], share * 0.9)
                  .select(F.explode("product_id_freqItems").alias("product_id"))
                  .where(F.col("product_id").isNotNull()))
    total = order_items.select(F.count(F.lit(1))).scalar()
    counts = (order_items.join(F.broadcast(candidates), "product_id")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("line_estimate")))
    return counts.where(F.col("line_estimate") >= F.lit(share) * total)


APPROX_HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, count(*)::BIGINT AS line_estimate FROM order_items
WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items)
"""


def approx_daily_distinct_customers(shop_orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact orders and estimated distinct customers per calendar day."""
    return (shop_orders.where(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")))
