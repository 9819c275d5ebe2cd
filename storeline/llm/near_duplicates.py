"""Documents that share most of their five-word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets is
0.8 or more. All links count; none is estimated.

* Equal sets are one class, found by a hash of the set. Copies, however many,
  cost one class.
* Classes that could be linked are brought together by shared rare shingles. A
  class lists a little more than the fifth of its shingles that any partner
  must touch, and may then leave out the most frequent ones, so a passage that
  thousands of documents quote brings nothing together (``spare_shingles``).
* Each group so formed is searched for T-occurrences with DivideSkip: of the
  inverted lists of a document's shingles the short ones are merged in a heap,
  the long ones are only probed for what the short ones leave possible.
* Groups report a spanning tree of their links, not every pair, and connected
  components join the trees.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.common import WORD, measured_side, read_corpus_table
from storeline.llm.components import connected_components
from storeline.session import cut_lineage

SHINGLE = 5
# Similarity in hundredths, so that the test is exact.
SIMILAR = 80
# Classes that are searched together; larger groups are searched block by block.
GROUP = 1_000
# Short lists that are merged at a time.
MERGED = 16

LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
PIECE = 1 << 20
MIX, STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[32] = 0


# Words are polynomials of their bytes in this number, modulo 2**64.
BASE = 0x5851F42D4C957F2D


def running_products(factor: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, factor, np.uint64)) * np.uint64(pow(factor, -1, 1 << 64))


POWERS, INVERSES = running_products(BASE, PIECE), running_products(pow(BASE, -1, 1 << 64), PIECE)


def word_hashes(text: str, size: int = PIECE) -> np.ndarray:
    """A hash for every word: a polynomial of its bytes, for all words of a piece of the text at once.

    A word that goes on in the next piece is carried over with its length, so
    pieces may end anywhere.
    """
    data = text.encode("utf-8", "surrogatepass").translate(LOWER)
    found, carried, length = [], 0, 0
    for start in range(0, len(data), size):
        piece = np.frombuffer(data, np.uint8, min(size, len(data) - start), start)
        edges = np.diff(np.concatenate(([0], (piece != 32).view(np.int8), [0])))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[piece] * POWERS[:len(piece)])))
        hashes = (sums[last] - sums[first]) * INVERSES[first]
        if length and piece[0] == 32:
            found.append(np.array([carried], np.uint64))
            length = 0
        elif length:
            hashes[0] = (carried + pow(BASE, length, 1 << 64) * int(hashes[0])) % (1 << 64)
        if len(last) and last[-1] == len(piece):
            length = int(last[-1] - first[-1]) + (length if first[-1] == 0 else 0)
            carried, hashes = int(hashes[-1]), hashes[:-1]
        else:
            length = 0
        found.append(hashes)
    if length:
        found.append(np.array([carried], np.uint64))
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return (hashes ^ (hashes >> np.uint64(32))) * MIX


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, a text without words has none."""
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words.view(np.int64)
    width = min(SHINGLE, len(words))
    hashes = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        hashes = (hashes ^ words[k:k + len(hashes)]) * STEP
        hashes ^= hashes >> np.uint64(29)
    return np.unique((hashes * MIX).view(np.int64))


def set_class(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def must_touch(n: int) -> int:
    """Shingles of a set of ``n``, in any fixed order, that every similar set shares one of."""
    return n - -(-SIMILAR * n // 100) + 1


def spare_shingles(n: int) -> int:
    """Shingles that a set of ``n`` lists beyond ``must_touch``.

    Two similar sets with at least s spares share s + 1 listed shingles, so
    each may leave out its s most frequent ones and one is still shared. The
    number never falls as ``n`` grows; a set leaves out what its smallest
    possible partner has.
    """
    touched = must_touch(n)
    return min(n - touched, max(60, touched // 3))


def listed_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(shingle, class, omit) for the listed shingles of every class that the task has not seen yet."""
    seen: set[int] = set()
    for batch in batches:
        parts = []
        for text in batch["text"]:
            shingles = shingle_set(text)
            if not len(shingles):
                continue
            own = set_class(shingles)
            if own in seen:
                continue
            seen.add(own)
            n = len(shingles)
            listed = shingles[:must_touch(n) + spare_shingles(n)]
            parts.append((listed, own, spare_shingles(-(-SIMILAR * n // 100))))
        if parts:
            sizes = [len(p[0]) for p in parts]
            yield pd.DataFrame({"shingle": np.concatenate([p[0] for p in parts]),
                                "class": np.repeat([p[1] for p in parts], sizes),
                                "omit": np.repeat([p[2] for p in parts], sizes)})


def heap_merge(lists: list[np.ndarray]) -> np.ndarray:
    """Sorted lists as one: a heap gives the shortest ones, which are merged and put back as one list."""
    heap = [(len(entries), number, entries) for number, entries in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) > 1:
        shortest = [heapq.heappop(heap) for _ in range(min(MERGED, len(heap)))]
        merged = np.sort(np.concatenate([entries for _, _, entries in shortest]), kind="stable")
        heapq.heappush(heap, (len(merged), shortest[0][1], merged))
    return heap[0][2]


def divide_skip(lists: list[np.ndarray], needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Members in at least ``needed`` of the sorted lists, and in how many; the lists come shortest first.

    The short lists are merged; the long ones are only probed for the members
    that can still reach ``needed``.
    """
    split = min(needed - 1, int(needed / (0.0085 * math.log2(len(lists[-1]) + 1) + 1)))
    merged = heap_merge(lists[:len(lists) - split])
    first = np.flatnonzero(np.diff(merged, prepend=-1))
    members, counts = merged[first], np.diff(first, append=len(merged))
    for left, entries in zip(range(split, 0, -1), lists[len(lists) - split:]):
        possible = counts + left >= needed
        if not possible.all():
            members, counts = members[possible], counts[possible]
        if not len(members):
            break
        at = np.searchsorted(entries, members)
        counts = counts + (entries[np.minimum(at, len(entries) - 1)] == members)
    return members[counts >= needed], counts[counts >= needed]


def link_group(classes: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all similar sets of a group, as a tree for each component.

    A set is not searched for once it hangs together with the first one: a
    link between two components always has an end outside the first's.
    """
    sizes = np.array([len(s) for s in sets])
    stops = np.cumsum(sizes)
    _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    inverted = np.repeat(np.arange(len(sets)), sizes)[np.argsort(token, kind="stable")]
    ends = np.cumsum(holders)
    root = list(range(len(sets)))

    def find(member: int) -> int:
        while root[member] != member:
            root[member] = member = root[root[member]]
        return member

    for member, size in enumerate(sizes.tolist()):
        if member and find(member) == find(0):
            continue
        own = token[stops[member] - size:stops[member]]
        own, needed = own[holders[own] > 1], -(-SIMILAR * size // 100)
        if len(own) < needed:
            continue
        own = own[np.argsort(holders[own], kind="stable")]
        lists = [inverted[end - n:end] for end, n in zip(ends[own].tolist(), holders[own].tolist())]
        others, shared = divide_skip(lists, needed)
        similar = 100 * shared >= SIMILAR * (size + sizes[others] - shared)
        for other in others[similar].tolist():
            low, high = sorted((find(member), find(other)))
            root[high] = low
    return [(classes[m], classes[find(m)]) for m in range(len(sets)) if find(m) != m]


def describe_sets(texts: pd.Series) -> pd.DataFrame:
    sets = [shingle_set(text) for text in texts]
    return pd.DataFrame({"class": pd.array([set_class(s) if len(s) else None for s in sets], dtype="Int64"),
                         "n_shingles": [len(s) for s in sets]})


def set_bytes(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(text).tobytes() for text in texts])


def candidate_groups(docs: DataFrame) -> DataFrame:
    """(leader, class): classes that share a listed shingle with the leader, the smallest class that lists it."""
    listed = docs.select("text").where("text is not null").mapInPandas(
        listed_shingles, "shingle long, class long, omit int")
    by_shingle = Window.partitionBy("shingle")
    shared = (listed.withColumns({"low": F.min("class").over(by_shingle), "high": F.max("class").over(by_shingle),
                                  "seen": F.count(F.lit(1)).over(by_shingle)})
              .where("low < high").select("shingle", "class", "omit", "seen"))
    rank = F.dense_rank().over(Window.partitionBy("class").orderBy(F.desc("seen"), "shingle"))
    rare = shared.withColumn("rank", rank).where("rank > omit").select("shingle", "class")
    grouped = rare.withColumn("leader", F.min("class").over(by_shingle)).select("leader", "class").distinct()
    return cut_lineage(grouped.where("leader != class"))


def similar_classes(docs: DataFrame, sets: DataFrame, group: int = GROUP) -> DataFrame:
    """Links (a, b) between classes that join all classes with similar sets."""
    found = candidate_groups(docs)
    leaders = found.groupBy("leader").agg(F.count(F.lit(1)).alias("size"))
    members = found.unionByName(leaders.select("leader", F.col("leader").alias("class")))
    blocks = F.ceil((F.col("size") + 1) / F.lit(group)).cast("int")
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    cell = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    placed = (members.join(leaders.select(F.col("leader").alias("_of"), blocks.alias("blocks")),
                           F.col("leader") == F.col("_of"))
              .select("leader", "class", F.explode(cell).alias("cell")))

    # One text for every class that is in a group. Copies are reduced to it before the join.
    first = sets.groupBy(F.col("class").alias("own")).agg(F.min(F.struct("doc_id", "text_hash")).alias("_first"))
    wanted = (first.join(members.select(F.col("class").alias("_in")).distinct(), F.col("own") == F.col("_in"), "semi")
              .select("own", F.col("_first.doc_id").alias("_id"), F.col("_first.text_hash").alias("_hash")))
    to_bytes = F.pandas_udf(set_bytes, "binary")
    texts = (docs.select("doc_id", "text")
             .join(measured_side(wanted), (F.xxhash64("text") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))
             .select("own", to_bytes("text").alias("set")).dropDuplicates(["own"]))

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("class")
        sets = [np.frombuffer(s, np.int64) for s in batch["set"]]
        return pd.DataFrame(link_group(batch["class"].tolist(), sets), columns=["a", "b"], dtype="int64")

    return (placed.join(texts, F.col("class") == F.col("own")).select("leader", "cell", "class", "set")
            .groupBy("leader", "cell").applyInPandas(link, "a long, b long"))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, component) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the row's own
    included; ``component`` is a number that only its members share. A text
    that is null or has no words has no shingles, no component and its own
    doc_id as ``component_id``. Repeated rows are copies of each other.
    """
    describe = F.pandas_udf(describe_sets, "class long, n_shingles long")
    sets = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                   describe("text").alias("_set")).select("doc_id", "text_hash", "_set.*"))
    links = connected_components(similar_classes(docs, sets.where("class is not null")))
    smallest = sets.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("low_id"))
    component = F.coalesce("component", F.col("class"))
    joined = cut_lineage(smallest.join(links, F.col("class") == F.col("node"), "left")
                         .select(F.col("class").alias("_class"), component.alias("component"), "low_id"))
    lowest = joined.groupBy(F.col("component").alias("_component")).agg(F.min("low_id").alias("component_id"))
    named = joined.join(lowest, F.col("component") == F.col("_component")).select("_class", "component", "component_id")
    return (sets.join(measured_side(named), F.col("class") == F.col("_class"), "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    "component"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest doc_id.

    Rows without shingles have no duplicates and stay. Of rows that repeat the
    id and the text one stays; of equal ids with other texts, the first by hash.
    """
    found = find_near_duplicates(docs.select("doc_id", "text"))
    first = (found.where("component is not null and doc_id <=> component_id").groupBy("component")
             .agg(F.min("text_hash").alias("_hash"), F.first("doc_id").alias("_id"), F.count(F.lit(1)).alias("rows")))
    chosen = cut_lineage(first)
    text_hash = F.xxhash64("text")
    kept = docs.join(measured_side(chosen.select("_hash", "_id")),
                     (text_hash == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_hash", "_id")
    if not chosen.where("rows > 1").isEmpty():
        repeat = F.row_number().over(Window.partitionBy("doc_id", text_hash).orderBy("doc_id"))
        kept = kept.withColumn("_repeat", repeat).where("_repeat = 1").drop("_repeat")
    return kept.unionByName(docs.where(~F.coalesce(F.regexp_like("text", F.lit(WORD)), F.lit(False))))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of near duplicates of every document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
