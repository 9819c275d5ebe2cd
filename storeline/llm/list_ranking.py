"""Position of every element of a linked list that is spread over many machines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.session import cut_lineage

# Most segments that one task puts in order.
RANKED = 1_000_000


def positions_of(elements: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number is in the sorted ``elements``, -1 if it is not there."""
    at = np.minimum(np.searchsorted(elements, wanted), len(elements) - 1)
    return np.where(elements[at] == wanted, at, -1)


def join_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments of a task's elements that follow one another: each element's first one, and the steps from there.

    The last element of a segment keeps its ``next``, which another task holds.
    Every pass doubles the distance that is known.
    """
    held = pd.concat(list(batches) or [pd.DataFrame({"element": [], "next": []})]).sort_values("element")
    if not len(held):
        return
    elements, following = held["element"].to_numpy("int64"), held["next"].fillna(-1).to_numpy("int64")
    after = positions_of(elements, following)
    first, steps = np.arange(len(elements)), np.zeros(len(elements), np.int64)
    linked = np.flatnonzero(after >= 0)
    first[after[linked]], steps[after[linked]] = linked, 1
    while (first[first] != first).any():
        steps, first = steps + steps[first], first[first]
    yield pd.DataFrame({"element": elements, "segment": elements[first], "steps": steps, "last": after < 0,
                        "next": pd.array(following, "Int64")}).assign(next=lambda df: df["next"].mask(following < 0))


def order_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Start of every segment, from the lengths of all that come after it."""
    held = pd.concat(list(batches) or [pd.DataFrame({"segment": [], "next": [], "length": []})]).sort_values("segment")
    if not len(held):
        return
    segments, rest = held["segment"].to_numpy("int64"), held["length"].to_numpy("int64")
    total, after = rest.sum(), positions_of(segments, held["next"].fillna(-1).to_numpy("int64"))
    while (after >= 0).any():
        going = after >= 0
        rest = rest + np.where(going, rest[after], 0)
        after = np.where(going, after[after], -1)
    yield pd.DataFrame({"segment": segments, "start": total - rest + 1})


def splice(segments: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Append about a quarter of the segments to the ones before them; returns what is left and what was appended.

    A hash decides which segments may be appended and which may grow, so no
    segment does both in one round.
    """
    may_grow = lambda name: F.pmod(F.xxhash64(name, F.lit(turn)), F.lit(2)) == 0
    after = segments.where(~may_grow("segment")).select(
        F.col("segment").alias("_segment"), F.col("next").alias("_next"), F.col("length").alias("_length"))
    joined = cut_lineage(segments.join(after, (F.col("next") == F.col("_segment")) & may_grow("segment"), "left"))
    appended = joined.where("_segment is not null").select(F.col("_segment").alias("appended"), "segment",
                                                           F.col("length").alias("offset"))
    grown = F.col("_segment").isNotNull()
    left = (joined.join(appended.select(F.col("appended").alias("_gone")), F.col("segment") == F.col("_gone"), "anti")
            .select("segment", F.when(grown, F.col("_next")).otherwise(F.col("next")).alias("next"),
                    (F.col("length") + F.coalesce("_length", F.lit(0))).alias("length")))
    return cut_lineage(left), appended


def rank_list(links: DataFrame, most: int = RANKED) -> DataFrame:
    """(element, position) from 1 for a list given as ``links`` (element, next), whose last element has no next.

    Elements are numbers from 0. Those that are near in number go to one task,
    which joins what follows one another there to segments; lists in which
    most elements have a close number shrink most. While more than ``most``
    segments are left, each round appends a quarter of them to their
    predecessors. One task orders the rest, and the starts travel back.
    """
    held = cut_lineage(links.repartitionByRange("element").mapInPandas(
        join_neighbours, "element long, segment long, steps long, last boolean, next long"))
    segments = held.where("last").select("segment", "next", (F.col("steps") + 1).alias("length"))
    rounds = []
    while segments.count() > most:
        segments, appended = splice(segments, len(rounds))
        rounds.append(appended)
    starts = segments.coalesce(1).mapInPandas(order_segments, "segment long, start long")
    for appended in reversed(rounds):
        into = starts.withColumnsRenamed({"segment": "_into", "start": "_start"})
        starts = cut_lineage(starts.unionByName(appended.join(into, F.col("segment") == F.col("_into")).select(
            F.col("appended").alias("segment"), (F.col("_start") + F.col("offset")).alias("start"))))
    starts = starts.withColumnRenamed("segment", "_segment")
    return (held.join(starts, F.col("segment") == F.col("_segment"))
            .select("element", (F.col("start") + F.col("steps")).alias("position")))
