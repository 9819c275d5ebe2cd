"""Laying documents out in shards along a Hilbert curve.

Several metadata dimensions are quantised into levels of equal depth. The
levels are a cell of a cube, and the cube's cells are visited along a Hilbert
curve, which never jumps: neighbours on the curve differ in one dimension by
one level. Rows sorted by curve position and cut into runs therefore give
shards with a narrow range in every dimension at once, which a reader prunes
by file statistics whichever dimension it filters on.

Only a profile of the metadata (one row per combination of values and salt) is
sorted as a whole; it gives each group of rows its offset. Within the groups
rows are numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.common import measured_side, read_corpus_table, text_bytes
from storeline.session import cut_lineage

SHARDS = 16
LEVEL_BITS = 3
# Groups that the rows of one metadata combination are dealt to, so that a hot one is numbered by many tasks.
SALTS = 256


def hilbert_positions(dimensions: int, bits: int) -> list[int]:
    """Curve position of every cell of a cube with ``2 ** bits`` levels a side.

    Cells are listed with the last dimension changing fastest. The position is
    found by undoing, from the coarsest level to the finest, the reflections
    and exchanges of axes that the curve makes in each half of the cube.
    """
    positions = []
    for cell in range(1 << (dimensions * bits)):
        axes = [(cell >> (bits * (dimensions - 1 - d))) & ((1 << bits) - 1) for d in range(dimensions)]
        half = 1 << (bits - 1)
        while half > 1:
            lower = half - 1
            for d in range(dimensions):
                if axes[d] & half:
                    axes[0] ^= lower
                else:
                    swap = (axes[0] ^ axes[d]) & lower
                    axes[0] ^= swap
                    axes[d] ^= swap
            half >>= 1
        for d in range(1, dimensions):
            axes[d] ^= axes[d - 1]
        parity, half = 0, 1 << (bits - 1)
        while half > 1:
            if axes[-1] & half:
                parity ^= half - 1
            half >>= 1
        axes = [a ^ parity for a in axes]
        position = 0
        for bit in range(bits - 1, -1, -1):
            for a in axes:
                position = position << 1 | (a >> bit & 1)
        positions.append(position)
    return positions


def size_class(size: Column) -> Column:
    """Quarter steps of the binary logarithm: few values however large the sizes."""
    return F.floor(F.log2(size) * 4).cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS, dimensions: dict[str, Column] | None = None,
                    bits: int = LEVEL_BITS, salts: int = SALTS, id_col: str = "doc_id") -> DataFrame:
    """Every document with its ``shard`` and its ``slot`` there, counted from 0.

    ``dimensions`` are metadata expressions with few distinct values; by
    default the source, the language and the size class. Null is a value of
    its own and sorts first. Shards differ by one row at the most. ``size``
    (bytes of the text plus 1), ``shard`` and ``slot`` are added, or replaced
    where ``docs`` has them. Equal rows take neighbouring slots in any order.
    An empty table gives an empty table.
    """
    size = text_bytes(F.col("text")) + 1
    dims = dimensions or {"source": F.col("source"), "lang": F.col("lang"), "size": size_class(size)}
    keys = [f"_dim{i}" for i in range(len(dims))]
    salt = F.pmod(F.xxhash64(F.col("text"), F.col(id_col)), F.lit(salts)).cast("int")
    keyed = docs.withColumns({**dict(zip(keys, dims.values())), "_salt": salt, "_bytes": size})
    profile = cut_lineage(keyed.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_rows")))
    total = profile.agg(F.sum("_rows")).first()[0] or 1

    # Levels of equal depth: a value's level is the share of all rows that lie before its middle.
    placed = profile
    for key in keys:
        values = profile.groupBy(key).agg(F.sum("_rows").alias("_n"))
        middle = F.sum("_n").over(Window.orderBy(F.col(key).asc_nulls_first())) - F.col("_n") / 2
        levels = values.select(F.col(key).alias("_value"),
                               F.floor(middle * (1 << bits) / total).alias(f"_level{key}"))
        placed = placed.join(levels, F.col(key).eqNullSafe(F.col("_value"))).drop("_value")
    cell = F.lit(0)
    for key in keys:
        cell = cell * (1 << bits) + F.col(f"_level{key}")
    curve = F.expr("array(" + ",".join(map(str, hilbert_positions(len(keys), bits))) + ")")
    placed = placed.withColumn("_curve", F.get(curve, cell.cast("int")))

    # Offsets in two steps: whole curve positions first, then the groups within each.
    before = F.sum("_n").over(Window.orderBy("_curve")) - F.col("_n")
    positions = placed.groupBy("_curve").agg(F.sum("_rows").alias("_n")).select("_curve", before.alias("_start"))
    within = F.sum("_rows").over(Window.partitionBy("_curve").orderBy(*keys, "_salt")) - F.col("_rows")
    offsets = (placed.withColumn("_within", within).join(positions, "_curve")
               .select(*[F.col(k).alias(f"_of{k}") for k in keys], F.col("_salt").alias("_of_salt"),
                       (F.col("_start") + F.col("_within")).alias("_offset")))

    same = F.col("_salt") == F.col("_of_salt")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of{key}"))
    number = F.row_number().over(Window.partitionBy(*keys, "_salt", "_offset").orderBy(id_col))
    place = F.col("_place")
    shard = F.floor((place * shards + (shards - 1)) / F.lit(total))
    return (keyed.join(measured_side(offsets), same)
            .withColumn("_place", F.col("_offset") + number - 1)
            .withColumns({"size": F.col("_bytes"), "shard": shard.cast("int")})
            .withColumn("slot", place - F.floor(F.col("shard") * F.lit(total) / shards))
            .drop(*keys, "_salt", "_bytes", "_place", "_offset", "_of_salt", *[f"_of{k}" for k in keys]))


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with equal row counts per shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    narrow = docs.select("doc_id", "source", "lang", "text", crc.alias("text_crc32"))
    return shard_documents(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
