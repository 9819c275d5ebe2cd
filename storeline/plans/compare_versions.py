"""What changed between two versions of the store, row by row.

Two versions are mostly alike. Each table is first summed up by ranges of ids,
a count and a sum of row hashes each, and only rows of ranges whose sums differ
are matched and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storeline.operators.ids import id_bucket
from storeline.plans.change_batches import apply_change_batches
from storeline.plans.writes import materialize
from storeline.schema import ENTITY_TABLES
from storeline.session import cut_lineage
from storeline.sources.tables import Store, read_store

# Ids in a range.
RANGE = 4_096


def differing_ranges(old: DataFrame, new: DataFrame, key: str, width: int = RANGE) -> DataFrame:
    """(id_range): ranges whose rows differ in number or content. A repeat that came or went counts as a difference."""
    def sums(table: DataFrame, sign: int) -> DataFrame:
        return table.select(id_bucket(F.col(key), width).alias("id_range"), F.lit(sign).alias("rows"),
                            (F.xxhash64(*table.columns).cast("decimal(20,0)") * sign).alias("hashes"))
    return (sums(old, 1).unionByName(sums(new, -1)).groupBy("id_range")
            .agg(F.sum("rows").alias("rows"), F.sum("hashes").alias("hashes"))
            .where("rows != 0 or hashes != 0").select("id_range"))


def table_changes(old: DataFrame, new: DataFrame, width: int = RANGE) -> DataFrame:
    """(row_id, change, changed_columns, row): rows matched by the first column.

    ``change`` is inserted, deleted or updated; ``changed_columns`` are the
    sorted names of an updated row's columns whose values are not exactly
    equal, two NULLs being equal. ``row`` is the whole new row, NULL for a
    deleted one. Exact repeats count as one row.
    """
    columns, key = old.columns, old.columns[0]
    ranges = cut_lineage(differing_ranges(old, new, key, width))

    def touched(table: DataFrame, side: str) -> DataFrame:
        # Dealt by key, whole rows travel once for both dropping repeats and matching.
        rows = (table.join(ranges, id_bucket(F.col(key), width).eqNullSafe(F.col("id_range")), "left_semi")
                .repartition(key).distinct())
        return rows.select(F.col(key).alias(f"{side}_id"), F.struct(*columns).alias(side))

    was, now = (lambda name: F.col("was").getField(name)), (lambda name: F.col("now").getField(name))
    differ = F.array_sort(F.filter(F.array(*[F.when(~was(name).eqNullSafe(now(name)), F.lit(name)) for name in columns]),
                                   lambda name: name.isNotNull()))
    change = F.when(F.col("was").isNull(), "inserted").when(F.col("now").isNull(), "deleted").otherwise("updated")
    return (touched(old, "was").join(touched(new, "now"), F.col("was_id") == F.col("now_id"), "full")
            .select(F.coalesce(was(key), now(key)).alias("row_id"), change.alias("change"),
                    F.when(change == "updated", differ).alias("changed_columns"), F.col("now").alias("row"))
            .where("change != 'updated' or size(changed_columns) > 0"))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version of a table from the old one and its changes."""
    kept = old.join(changes.select(F.col("row_id").alias(old.columns[0])), old.columns[0], "left_anti").select(*old.columns)
    return kept.unionByName(changes.where("row is not null").select("row.*"))


def compare_stores(old: Store, new: Store, out_dir: str) -> DataFrame:
    """Changes of all six tables as (table_name, row_id, change, changed_columns); whole rows are written per table."""
    found = None
    for name in ENTITY_TABLES:
        changes = materialize(table_changes(old.table(name), new.table(name)), f"{out_dir}/changes/{name}")
        listed = changes.select(F.lit(name).alias("table_name"), "row_id", "change", "changed_columns")
        found = listed if found is None else found.unionByName(listed)
    return found


def compare_store_versions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Every row that status updates, stock settings, new lines and customer deletes insert, delete or update."""
    jobs = ["update_order_status", "set_stock_levels", "ingest_order_items", "delete_customers"]
    changed = apply_change_batches(spark, data_dir, f"{out_dir}/changed", jobs=jobs)
    return compare_stores(read_store(spark, data_dir), read_store(spark, changed), out_dir)
