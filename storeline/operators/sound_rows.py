"""Finding the rows that can stand together under the store's rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from storeline.functions.text import fold_key
from storeline.operators.quality import length_flags, not_null_flags, row_rules
from storeline.schema import PRIMARY_KEYS, UNIQUE_TEXT_KEYS
from storeline.session import cut_lineage


def judged_rows(table: str, rows: DataFrame) -> DataFrame:
    """``rows``, exact repeats once, with ``reason``: invalid, duplicate or NULL.

    Invalid rows break a rule by themselves. Of the others, those are
    duplicates whose email, name or SKU a row with a smaller id has.
    """
    flags = not_null_flags(table) + length_flags(table) + row_rules().get(table, [])
    broken = reduce(Column.__or__, [F.coalesce(flag, F.lit(False)) for _, flag in flags])
    judged = rows.distinct().withColumn("reason", F.when(broken, "invalid"))
    pk = F.col(PRIMARY_KEYS[table])
    repeated = F.lit(False)
    for n, column in enumerate(UNIQUE_TEXT_KEYS.get(table, [])):
        key, first = fold_key(F.col(column)), F.col(f"_first{n}")
        shared = (judged.where("reason is null").groupBy(key.alias(f"_key{n}"))
                  .agg(F.min(pk).alias(f"_first{n}"), F.max(pk).alias("_last")).where(first < F.col("_last")).drop("_last"))
        judged = judged.join(shared, key == F.col(f"_key{n}"), "left")
        repeated = repeated | F.coalesce(pk > first, F.lit(False))
    return judged.withColumn("reason", F.coalesce("reason", F.when(repeated, "duplicate"))).select(*rows.columns, "reason")


def with_orphans(judged: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """``judged`` with reason orphan where ``column`` names none of ``parent_ids`` (one column)."""
    known = parent_ids.toDF("_parent").distinct()
    lost = F.col(column).isNotNull() & F.col("_parent").isNull()
    return (judged.join(known, F.col(column) == F.col("_parent"), "left")
            .withColumn("reason", F.coalesce("reason", F.when(lost, "orphan"))).drop("_parent"))


def with_orphans_at_any_depth(judged: DataFrame, column: str, key: str) -> DataFrame:
    """``with_orphans`` for a table that links to itself, repeated until no more rows are lost.

    Takes one pass per level of the tree. Rows that only name each other stay.
    """
    kept = -1
    while True:
        judged = cut_lineage(judged)
        ids = judged.where("reason is null").select(key)
        left = ids.count()
        if left == kept:
            return judged
        kept = left
        judged = with_orphans(judged, column, ids)
