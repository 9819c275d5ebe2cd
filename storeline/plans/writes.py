"""Writing store tables and reading them back.

Parquet files cannot be updated in place, so a change writes the changed
tables into a new folder and never over the files it reads. Inserts are
written as separate ``*_added`` parts that ``read_store`` unions with the base
table, so a batch costs in proportion to its size, not to the table's.
Every write uses overwrite mode on a path fixed by the caller, so running a
job again after a failure rewrites the same files instead of adding rows
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return a scan of the written files.

    Used for decisions that several tables derive from: they are computed
    once, survive the loss of an executor, and the plans built on them stay
    short.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
