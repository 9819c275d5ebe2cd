"""Building a store that keeps all of its declared rules at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from storeline.operators.sound_rows import judged_rows, with_orphans, with_orphans_at_any_depth
from storeline.plans.writes import materialize, write_table
from storeline.schema import ENTITY_TABLES, FOREIGN_KEYS, PRIMARY_KEYS
from storeline.sources.tables import read_table


def build_valid_store(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the six tables without rows that break a rule or depend on such a row; return the refused rows.

    Parents come before children in the list of tables, so each table is
    checked against the parents that stay. Refused rows go whole, with their
    reason, to ``quarantine``. Ids are expected to be unique apart from exact
    repeats of a row.
    """
    refused = []
    for table in ENTITY_TABLES:
        key = PRIMARY_KEYS[table]
        judged = judged_rows(table, read_table(spark, data_dir, table))
        for child, column, parent in FOREIGN_KEYS:
            if child == table == parent:
                judged = with_orphans_at_any_depth(judged, column, key)
            elif child == table:
                parents = spark.read.parquet(f"{out_dir}/{parent}").select(PRIMARY_KEYS[parent])
                judged = with_orphans(judged, column, parents)
        judged = materialize(judged, f"{out_dir}/judged/{table}")
        write_table(judged.where("reason is null").drop("reason"), f"{out_dir}/{table}")
        lost = materialize(judged.where("reason is not null"), f"{out_dir}/quarantine/{table}")
        refused.append(lost.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "reason"))
    return reduce(DataFrame.unionByName, refused)
