"""Running sums over an order too long for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.session import cut_lineage


def running_sums(rows: DataFrame, group: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with the sum of each of ``sums`` over the rows up to this one of its ``group``.

    Rows are cut into ranges of (group, order). A range sums its own rows and
    adds what earlier ranges hold of the same group, so a group may hold most
    rows. At most one group of a range began before it, which bounds the table
    of those sums by the number of ranges. Rows that tie in ``order`` count one
    after another.
    """
    names = list(sums)
    placed = cut_lineage(rows.withColumns(sums).repartitionByRange(*group, *order)
                         .withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("_range", *group).agg(*(F.sum(name).alias(name) for name in names))
              .select(F.col("_range").alias("_at"), *(F.col(name).alias(f"_at_{name}") for name in group),
                      *(F.sum(name).over(earlier).alias(f"_before_{name}") for name in names),
                      F.lag("_range").over(Window.partitionBy(*group).orderBy("_range")).alias("_began"))
              .where("_began is not null"))
    same = reduce(lambda a, b: a & b, (F.col(name).eqNullSafe(F.col(f"_at_{name}")) for name in group),
                  F.col("_range") == F.col("_at"))
    summed = placed.withColumns({name: F.sum(name).over(within) for name in names}).join(F.broadcast(before), same, "left")
    return summed.select(*rows.columns, *((F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name)
                                          for name in names))
