"""Consecutive ids without a single-task global sort.

A global ``row_number()`` runs in one task. Instead the rows are cut into
buckets by a column that never decreases along the wanted order (a time slot
or an id range), each bucket is counted, the counts are turned into running
offsets over the small bucket table, and rows are numbered inside their
bucket in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def time_bucket(ts: Column, seconds: int = 3600) -> Column:
    """Bucket number of a timestamp: whole periods of ``seconds`` since 1970-01-01.

    Counted on the timestamp's own wall clock, so the buckets of a timestamp
    without zone do not move with the session time zone or its DST changes.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, ts) / seconds)


def id_bucket(id_col: Column, width: int = 1 << 16) -> Column:
    return F.floor(id_col / width)


def number_consecutively(df: DataFrame, id_col: str, order: list[Column], bucket: Column,
                         start: Column | int) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... in ``order``.

    ``bucket`` must be non-decreasing along ``order``. Bucket sizes are bounded by
    its width, so no task numbers more than one bucket. Rows without a bucket come first.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_bucket").alias("_of_bucket"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(offsets, F.col("_bucket").eqNullSafe(F.col("_of_bucket")))
            .withColumn(id_col, (start_col + F.col("_offset")
                                 + F.row_number().over(within) - 1).cast("long"))
            .drop("_bucket", "_of_bucket", "_offset"))


def next_id(table: DataFrame, column: str) -> Column:
    """max(column) + 1 of a table (1 when empty), as a lazy scalar subquery."""
    return F.coalesce(table.select(F.max(column)).scalar(), F.lit(0)) + 1
