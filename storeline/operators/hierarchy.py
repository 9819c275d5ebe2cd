"""Category tree: ancestors at every depth and revenue rolled up over subtrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storeline.functions.money import zero_money
from storeline.schema import WIDE_MONEY
from storeline.session import cut_lineage


def parent_links(categories: DataFrame) -> DataFrame:
    """(category_id, parent_id) for parents that exist."""
    ids = categories.select(F.col("category_id").alias("parent_id")).distinct()
    return (categories.where(F.col("parent_category_id").isNotNull())
            .select("category_id", F.col("parent_category_id").alias("parent_id"))
            .join(ids, "parent_id", "left_semi").distinct())


def category_ancestry(categories: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every (category, ancestor) pair reachable through existing parents, at its smallest depth.

    A breadth-first walk: each round extends the newest pairs by one parent
    link and keeps only pairs not seen before, so it ends on cycles (where
    each member reaches itself) and after at most as many rounds as the
    longest chain. Each round's result is checkpointed to the shared folder,
    so the plan never grows with the depth.
    """
    links = cut_lineage(parent_links(categories))
    found = links.select("category_id", F.col("parent_id").alias("ancestor_id"),
                         F.lit(1).alias("depth"))
    found = cut_lineage(found)
    frontier = found
    depth = 1
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (frontier.select("category_id", F.col("ancestor_id").alias("via"))
                .join(links.withColumnRenamed("category_id", "via"), "via")
                .select("category_id", F.col("parent_id").alias("ancestor_id"))
                .distinct()
                .join(found, ["category_id", "ancestor_id"], "left_anti")
                .withColumn("depth", F.lit(depth)))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        found = cut_lineage(found.unionByName(step))
        frontier = step
    return found.select("category_id", "ancestor_id", F.col("depth").cast("int"))


CATEGORY_ANCESTRY_SQL = """
WITH RECURSIVE links AS (
  SELECT c.category_id, c.parent_category_id AS parent_id FROM categories c
  WHERE c.parent_category_id IN (SELECT category_id FROM categories)),
walk(category_id, ancestor_id, depth) AS (
  SELECT category_id, parent_id, 1 FROM links
  UNION
  SELECT w.category_id, l.parent_id, w.depth + 1 FROM walk w JOIN links l ON l.category_id = w.ancestor_id
  WHERE w.depth < (SELECT count(*) FROM categories))
SELECT category_id, ancestor_id, min(depth)::INT AS depth FROM walk GROUP BY 1, 2
"""


def category_revenue_rollup(own_revenue: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Own revenue beside the revenue of the whole subtree (each member counted once)."""
    members = (ancestry.select(F.col("category_id").alias("member_id"), F.col("ancestor_id").alias("category_id"))
               .unionByName(own_revenue.select(F.col("category_id").alias("member_id"), "category_id"))
               .distinct())
    subtree = (members.join(own_revenue.select(F.col("category_id").alias("member_id"),
                                               F.col("revenue").alias("member_revenue")), "member_id")
               .groupBy("category_id").agg(F.sum("member_revenue").alias("subtree_revenue")))
    return (own_revenue.join(subtree, "category_id", "left")
            .select("category_id", F.col("revenue").cast(WIDE_MONEY).alias("own_revenue"),
                    F.coalesce(F.col("subtree_revenue").cast(WIDE_MONEY), zero_money())
                    .alias("subtree_revenue")))


CATEGORY_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE links AS (
  SELECT c.category_id, c.parent_category_id AS parent_id FROM categories c
  WHERE c.parent_category_id IN (SELECT category_id FROM categories)),
walk(category_id, ancestor_id, depth) AS (
  SELECT category_id, parent_id, 1 FROM links
  UNION
  SELECT w.category_id, l.parent_id, w.depth + 1 FROM walk w JOIN links l ON l.category_id = w.ancestor_id
  WHERE w.depth < (SELECT count(*) FROM categories)),
lines AS (SELECT DISTINCT * FROM order_items),
rev AS (SELECT p.category_id, sum(l.quantity * l.unit_price) AS revenue
        FROM lines l JOIN shop_orders o ON o.order_id = l.order_id
        JOIN products p ON p.product_id = l.product_id
        WHERE o.status IS NOT NULL AND lower(rtrim(o.status)) <> 'cancelled'
        GROUP BY p.category_id),
own AS (SELECT c.category_id, coalesce(r.revenue, 0) AS revenue
        FROM categories c LEFT JOIN rev r ON r.category_id = c.category_id),
members AS (SELECT DISTINCT ancestor_id AS category_id, category_id AS member_id FROM walk
            UNION SELECT category_id, category_id FROM categories)
SELECT o.category_id, o.revenue::DECIMAL(38,2) AS own_revenue,
       coalesce(sum(m_own.revenue), 0)::DECIMAL(38,2) AS subtree_revenue
FROM own o LEFT JOIN members m ON m.category_id = o.category_id
LEFT JOIN own m_own ON m_own.category_id = m.member_id
GROUP BY o.category_id, o.revenue
"""
