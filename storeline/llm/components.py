"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.session import cut_lineage


def star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them and the node itself.

    With ``larger`` only neighbours above the node move, else only those below
    it and the node. Alternating both shortens every path to the smallest node.
    """
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).withColumnRenamed("a", "node")
    moved = near.join(lowest, F.col("a") == F.col("node"))
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """From links (a, b) to (node, component): the smallest node each linked node can reach.

    Nodes without links are not listed; a link of a node to itself counts as
    none. Every round is written to the shared checkpoint folder.
    """
    pairs = cut_lineage(pairs.select("a", "b").where("a != b").distinct())
    before = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        pairs = cut_lineage(star(star(pairs, larger=True), larger=False))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
