"""Mixing sources to target weights by capped water-filling.

Every source asks for a share of the word budget in proportion to its weight.
A source may be repeated only so often; what it cannot supply is shared among
the others by weight, and so on until no source is above its limit. Sorting
the sources by the level at which each reaches its limit gives the end of that
process at once, with running sums over one row per source.

A source whose target is 2.3 times its size gives every document twice and a
seeded 30 % of its words once more. The extra documents are those whose seeded
draw lies below a threshold per source, found in a histogram of the draws, so
the taken words meet the target up to one histogram bin or one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.common import measured_side, read_corpus_table, word_count

# Weights dealt to the sources in the order of their names, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
DRAWS = 4096


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight), one row per source.

    The targets add up to the sum of the sizes, follow the weights, and stay
    at ``max_epochs`` times a source's size.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(max_epochs))
    full = (sources.withColumn("_cap", cap)
            .withColumn("_level", F.col("_cap") / F.col("weight"))
            .withColumn("_total", F.sum("source_size").over(everything))
            .withColumn("_below", F.coalesce(
                F.sum("_cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("_from", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_full", F.col("_below") + F.col("_level") * F.col("_from") <= F.col("_total")))
    rest = (F.col("_total") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(everything), F.lit(0.0)))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(everything)
    return (full.withColumn("target", F.when(F.col("_full"), F.col("_cap"))
                            .otherwise(F.col("weight") * rest / open_weight))
            .drop("_cap", "_level", "_total", "_below", "_from", "_full"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = 17, id_col: str = "doc_id") -> DataFrame:
    """Every document with how often the mix takes it.

    ``docs`` needs ``source``, ``text`` and the id column. Added (or replaced,
    where a column has the name already): ``size`` (words), ``source_size``,
    ``target`` (the source's), ``copies`` and ``taken`` (words, repeats
    counted). Null is a source of its own, sorted last. A null or empty text
    has size 0. Equal rows have equal draws, so they are taken equally often.
    Nothing but the seed, the id and the text decides a draw: reruns agree.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col("text")), F.lit(DRAWS))
    histogram = (docs.select("source", draw.alias("draw"), word_count(F.col("text")).alias("size"))
                 .groupBy("source", "draw").agg(F.sum("size").alias("size")))
    sources = histogram.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    targets = water_fill(
        sources.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights))))), max_epochs)
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9))).otherwise(F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size"))

    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    reached = histogram.withColumn("middle", upto - F.col("size") / 2)
    t, h = targets.alias("t"), reached.alias("h")
    plan = (t.join(h, F.col("t.source").eqNullSafe(F.col("h.source")))
            .groupBy(F.col("t.source").alias("_mix_source"))
            .agg(F.struct(F.first("t.source_size").alias("source_size"), F.first("t.target").alias("target"),
                          F.first("t.whole").alias("whole"),
                          F.coalesce(F.max(F.when(F.col("h.middle") <= F.col("t.extra"), F.col("h.draw"))),
                                     F.lit(-1)).alias("last_draw")).alias("_mix")))

    joined = docs.join(measured_side(plan), F.col("source").eqNullSafe(F.col("_mix_source")))
    copies = (F.col("_mix.whole") + F.when(draw <= F.col("_mix.last_draw"), 1).otherwise(0)).cast("int")
    size = word_count(F.col("text"))
    return (joined.withColumns({"size": size, "source_size": F.col("_mix.source_size"),
                                "target": F.col("_mix.target"), "copies": copies})
            .withColumn("taken", F.col("size") * F.col("copies"))
            .drop("_mix", "_mix_source"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes; documents with no copy go."""
    repeats = F.sequence(F.lit(1), F.col("copies"))
    return mixed.where(F.col("copies") > 0).withColumn("_copy", F.explode(repeats)).drop("_copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
