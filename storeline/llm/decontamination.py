"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

The patterns are all runs of thirteen words of the benchmark items. The search
looks at the last two words of a window first. A shift table says how far the
window may move when these two words cannot end a pattern; for most texts that
is twelve words at once. Where they can, a bucket of patterns with the same
last and first words is compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import read_corpus_table
from storeline.session import cut_lineage

WINDOW = 13
# Benchmark bytes that are searched for at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 8_000_000
FOUND = "n_words long, spans array<array<int>>, items array<string>"

# Letters in lower case, digits and every byte beyond ASCII stay; all else separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def plain_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class PhraseTable:
    """Shift table and pattern buckets for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets = defaultdict(list)
        for pattern, owners in patterns.items():
            for stop in range(self.block, length + 1):
                key = pattern[stop - self.block:stop]
                self.shift[key] = min(self.shift.get(key, self.furthest), length - stop)
            self.buckets[pattern[-self.block:], pattern[:self.block]].append((list(pattern), owners))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Starts of all occurrences, with the items that hold the pattern."""
        stop, end, block, shift, furthest = self.length, len(words), self.block, self.shift, self.furthest
        while stop <= end:
            last = tuple(words[stop - block:stop])
            move = shift.get(last, furthest)
            if move:
                stop += move
                continue
            start = stop - self.length
            for pattern, owners in self.buckets.get((last, tuple(words[start:start + block])), ()):
                if words[start:stop] == pattern:
                    yield start, owners
            stop += 1


def phrase_tables(items: list[tuple[str, str]], window: int) -> list[PhraseTable]:
    """One table per pattern length: ``window``, and the lengths of the items that are shorter."""
    patterns = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = plain_words(text)
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            patterns[width][tuple(words[start:start + width])].add(item)
    return [PhraseTable(width, found) for width, found in patterns.items()]


def find_phrases(words: list[bytes], tables: list[PhraseTable]) -> tuple[list[list[int]], list[str]]:
    """Spans of words inside occurrences, merged and in order, and the items found."""
    hits = [(start, start + table.length, owners) for table in tables for start, owners in table.search(words)]
    spans: list[list[int]] = []
    for start, stop, _ in sorted(hits, key=lambda hit: hit[:2]):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    return spans, sorted({item for hit in hits for item in hit[2] if item is not None})


def phrase_search(spark: SparkSession, items: list[tuple[str, str]], window: int):
    """A vectorised function from texts to (n_words, spans, items)."""
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = phrase_tables(shared.value, window)
        for texts in batches:
            found = []
            for text in texts:
                words = plain_words(text) if text else []
                found.append((len(words), *find_phrases(words, tables)))
            yield pd.DataFrame(found, columns=["n_words", "spans", "items"])

    return search


def words_covered(spans: Column) -> Column:
    """Words inside any of the spans, which may overlap."""
    def sweep(done: Column, span: Column) -> Column:
        start, stop = F.greatest(span[0], done["stop"]), F.greatest(span[1], done["stop"])
        return F.struct((done["words"] + stop - start).cast("long").alias("words"), stop.alias("stop"))

    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("stop"))
    return F.aggregate(F.sort_array(spans), none, sweep)["words"]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with what it shares with the benchmark (item_id, text).

    Words are runs of letters, digits and characters beyond ASCII, in lower
    case for A-Z. Added, or replaced where ``docs`` has them: ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``hit_spans`` (word
    ranges, start and stop) and ``hit_items`` (sorted ids of items with an
    occurring window). Items with fewer words than a window are searched for
    as a whole. Null texts have no words, on either side; an item without an
    id is searched for but cannot be named.

    The benchmark is a stated set of queries: it is sent to all tasks in
    blocks of about ``block_bytes``, and every document is held against all.
    Documents are stored between blocks, so a task holds one block at a time.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for k in range(blocks):
        part = benchmark.where(F.col("text").isNotNull()
                               & (F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k))
        items = [tuple(r) for r in part.select(F.col("item_id").cast("string"), "text").collect()]
        found.append(f"_found{k}")
        docs = docs.withColumn(found[-1], phrase_search(spark, items, window)(F.col("text")))
        if k < blocks - 1:
            docs = cut_lineage(docs)
    return docs.withColumns({
        "n_words": F.col(f"{found[0]}.n_words"),
        "hit_spans": F.flatten(F.array(*[f"{f}.spans" for f in found])),
        "hit_items": F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{f}.items" for f in found])))),
    }).withColumn("n_hit", words_covered(F.col("hit_spans"))).drop(*found)


def contaminated() -> Column:
    """At least a twentieth of the words lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
