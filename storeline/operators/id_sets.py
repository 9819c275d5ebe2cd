"""Exact sets of ids as bitmaps: one bit per possible id, 32,768 ids a row.

A table of a billion orders becomes about 130 MB of bitmaps, so asking whether
orders exist takes a join with their bitmaps instead of the order table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def id_bitmaps(table: DataFrame, column: str) -> DataFrame:
    """(id_range, ids): the ids in ``column`` as bitmaps."""
    return (table.where(F.col(column).isNotNull())
            .groupBy(F.bitmap_bucket_number(column).alias("id_range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("ids")))


def mark_known(rows: DataFrame, bitmaps: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: true where ``column`` is one of the ids, else NULL."""
    place = F.bitmap_bit_position(column)
    byte = F.conv(F.hex(F.substring("ids", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(1) == 1
    return (rows.join(bitmaps, F.bitmap_bucket_number(column) == F.col("id_range"), "left")
            .withColumn(flag, F.when(held, F.lit(True))).drop("id_range", "ids"))
