"""What the text operators share: reading the tables, words, and joins whose small side is measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.session import cut_lineage

# A word is a run of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Most rows that are sent whole to every executor.
BROADCAST_ROWS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def measured_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Store ``df`` once, count it, and mark it for broadcasting when it has ``most`` rows at the most.

    A larger table is returned as it is, so the join shuffles both sides and
    adaptive execution splits its hot keys.
    """
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.count() <= most else stored


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def word_count(text: Column) -> Column:
    """Number of words in a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
