"""From a crawl's documents to a mixed, sharded training corpus.

``STAGES`` lists the stages in order. Each takes the documents that the one
before has kept and returns what it keeps; between stages they are written as
Parquet and read again, so a lost executor never costs more than one stage.

Documents need ``doc_id``, ``text``, ``lang`` and ``source``. All further
columns pass through every stage unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import read_corpus_table
from storeline.llm.decontamination import contaminated, find_contamination
from storeline.llm.mixing import mix_sources, repeat_documents
from storeline.llm.near_duplicates import keep_one_per_group
from storeline.llm.quality_rules import fit_quality_rules, keep_good
from storeline.llm.sharding import shard_documents
from storeline.session import work_dir


# What the stages read. They may use any other name for columns of their own.
READ = ["doc_id", "text", "lang", "source"]


def keep_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()) -> DataFrame:
    """The rows that ``stage`` returns for ``docs``, with their own columns and those of the stage that are ``added``.

    The stage gets the columns it reads and all others packed in one. Where an
    input column has the name of an added one, the added one ends in ``_``.
    """
    others = [name for name in docs.columns if name not in READ]
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    packed = F.struct(F.lit(0).alias("_"), *(quoted(name).alias(f"c{k}") for k, name in enumerate(others)))
    done = stage(docs.select(*READ, packed.alias("_others")))
    own = [F.col(f"_others.c{others.index(name)}").alias(name) if name in others else F.col(name) for name in docs.columns]
    taken = {name.lower() for name in docs.columns}
    for name in added:
        free = name
        while free in taken:
            free += "_"
        own.append(F.col(name).alias(free))
    return done.select(*own)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no learned rule and no base rule rejects."""
    rules = fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return keep_columns(docs, lambda packed: keep_good(packed, rules))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_columns(docs, keep_one_per_group)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold little or nothing of the benchmark."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return keep_columns(docs, lambda packed: find_contamination(packed, benchmark).where(~contaminated()))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target shares."""
    return keep_columns(docs, lambda packed: repeat_documents(mix_sources(packed)))


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard along the Hilbert curve and their slot in it, partitioned and sorted by both.

    Each file so written covers a short stretch of the curve, and readers skip
    it by the statistics of any of the columns that the curve goes by.
    """
    def laid_out(packed: DataFrame) -> DataFrame:
        return shard_documents(packed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")

    return keep_columns(docs, laid_out, added=("shard", "slot"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, written to the shared work folder one by one."""
    docs, folder = read_corpus_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
