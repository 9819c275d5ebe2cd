"""Which spelling a rare word most likely stands for.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. Such an edit moves the counts of a word's letters by one up, one
down, or both, so near words lie close together in a k-d tree over letter
counts. Only boxes of the tree within one letter up and one down are searched,
once among words of the same length and once among words a letter longer; what
is found there is near if the order of the letters agrees too.

The tree's upper levels are fitted on a bounded sample and deal all words to
cells. A word is stored in one cell and sent to every cell that could hold a
near one. Each cell grows the rest of the tree for itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import measured_side
from storeline.session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Characters of text whose words a task counts before it hands the counts on.
COUNTED = 1 << 26
# The 64 letters beyond a-z share sixteen counts; sharing only brings words closer.
COUNTS = 26 + 16
# Most words that the upper levels of the tree are fitted on, words meant for a cell, and words compared directly.
SAMPLE, CELL, LEAF = 100_000, 4_096, 24
# Letters compared at a time.
COMPARED = 1 << 24

# What a word does in a cell: stay there, look for words of its length, or for words a letter longer.
STORED, SAME, LONGER = 0, 1, 2


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) for the words of whole texts with at least ``min_letters`` letters and ``min_count`` occurrences.

    A word is a run of Latin letters, with A to Z in lower case. A null text has none.
    """
    long_run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, read = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                if text:
                    counts.update(long_run.findall(lower_ascii(text)))
                    read += len(text)
                if read > COUNTED and counts:
                    yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})
                    counts, read = Counter(), 0
        if counts:
            yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letter_codes(words: list[str]) -> np.ndarray:
    """One row of letter numbers for each of some words of equal length: a-z, then the letters from À on."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return np.where(points < 128, points - 97, points - 192 + 26).astype(np.uint8)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    shared = np.where(codes < 26, codes, 26 + codes % 16).astype(np.int64)
    cells = shared + COUNTS * np.arange(len(codes))[:, None]
    return np.bincount(cells.ravel(), minlength=COUNTS * len(codes)).reshape(-1, COUNTS).astype(np.int32)


def best_cut(points: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that halve ``points`` best; None if all are equal."""
    middle = np.partition(points, len(points) // 2, axis=0)[len(points) // 2]
    best = (0, 0, 0)
    for cuts in (middle, middle - 1):
        above = (points > cuts).sum(axis=0)
        smaller = np.minimum(above, len(points) - above)
        letter = int(smaller.argmax())
        best = max(best, (int(smaller[letter]), letter, int(cuts[letter])))
    return best[1:] if best[0] else None


def grow_tree(points: np.ndarray, most: int, cells: Iterator[int]):
    """A k-d tree as nested (letter, cut, tree up to the cut, tree above it), with a cell's number at each leaf."""
    cut = best_cut(points) if len(points) > most else None
    if cut is None:
        return next(cells)
    above = points[:, cut[0]] > cut[1]
    return *cut, grow_tree(points[~above], most, cells), grow_tree(points[above], most, cells)


class Seekers:
    """Words that look for near ones, with the letters that each may still gain and lose on its way into a box."""

    def __init__(self, rows: np.ndarray, counts: np.ndarray, gain: np.ndarray, lose: np.ndarray):
        self.rows, self.counts, self.gain, self.lose = rows, counts, gain, lose

    @classmethod
    def starting(cls, counts: np.ndarray, lose: int) -> Seekers:
        return cls(np.arange(len(counts)), counts, np.ones(len(counts), np.int32), np.full(len(counts), lose, np.int32))

    def reaching(self, letter: int, cut: int, above: bool) -> Seekers:
        """Those that can reach the box on one side of a cut, moved to its edge."""
        own = self.counts[:, letter]
        steps = np.maximum(cut + 1 - own if above else own - cut, 0)
        able = np.flatnonzero(steps <= (self.gain if above else self.lose))
        steps, counts = steps[able], self.counts[able]
        counts[:, letter] += steps if above else -steps
        return Seekers(self.rows[able], counts, self.gain[able] - steps * above, self.lose[able] - steps * (not above))


def cells_in_reach(tree, seekers: Seekers) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, rows) for every leaf that some of the seekers can reach."""
    if not len(seekers.rows):
        return
    if isinstance(tree, int):
        yield tree, seekers.rows
        return
    letter, cut, low, high = tree
    yield from cells_in_reach(low, seekers.reaching(letter, cut, False))
    yield from cells_in_reach(high, seekers.reaching(letter, cut, True))


def one_edit_apart(seeking: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Whether words, row by row, differ by one replaced letter, or by one inserted into the first."""
    length = seeking.shape[1]
    if stored.shape[1] == length:
        return (seeking != stored).sum(axis=1) == 1
    front = np.logical_and.accumulate(seeking == stored[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((seeking == stored[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= length


def search_box(stored: np.ndarray, counts: np.ndarray, members: np.ndarray, seeking: np.ndarray,
               seekers: Seekers) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(seeking rows, stored rows) that are near, from one box of the tree, which is split while it is large."""
    if not len(seekers.rows) or not len(members):
        return
    cut = best_cut(counts[members]) if len(members) > LEAF else None
    if cut:
        above = counts[members, cut[0]] > cut[1]
        yield from search_box(stored, counts, members[~above], seeking, seekers.reaching(*cut, False))
        yield from search_box(stored, counts, members[above], seeking, seekers.reaching(*cut, True))
        return
    step = max(1, COMPARED // (len(members) * stored.shape[1]))
    for start in range(0, len(seekers.rows), step):
        rows = seekers.rows[start:start + step]
        left, right = np.repeat(rows, len(members)), np.tile(members, len(rows))
        near = one_edit_apart(seeking[left], stored[right])
        yield left[near], right[near]


def near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """(word, near, near_n), both ways round, for what the words sent to a cell find among those stored there."""
    found = []
    words, ns, does = cell["word"].to_numpy(object), cell["n"].to_numpy(), cell["does"].to_numpy()
    kept = np.flatnonzero(does == STORED)
    if len(kept):
        stored = letter_codes(words[kept].tolist())
        counts, members = letter_counts(stored), np.arange(len(kept))
        for task in (SAME, LONGER):
            sent = np.flatnonzero(does == task)
            if not len(sent):
                continue
            seeking = letter_codes(words[sent].tolist())
            seekers = Seekers.starting(letter_counts(seeking), lose=int(task == SAME))
            for left, right in search_box(stored, counts, members, seeking, seekers):
                found.append((sent[left], kept[right]))
                if task == LONGER:
                    found.append((kept[right], sent[left]))
    ours, theirs = (np.concatenate([pair[side] for pair in found] or [kept[:0]]) for side in (0, 1))
    return pd.DataFrame({"word": words[ours], "near": words[theirs], "near_n": ns[theirs]})


def near_words(words: DataFrame, sample: int = SAMPLE, cell: int = CELL) -> DataFrame:
    """(word, near, near_n) for all pairs of near words in ``words`` (word, n), each pair both ways round."""
    total = words.count()
    share = max(1, -(-total // sample))
    fitted = words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).where(F.length("word") <= 1_000)
    by_length: dict[int, list[str]] = {}
    for (word,) in fitted.select("word").collect():
        by_length.setdefault(len(word), []).append(word)
    trees = {length: grow_tree(letter_counts(letter_codes(some)), max(LEAF, cell // share), iter(range(len(some))))
             for length, some in by_length.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letter_codes(same["word"].tolist()))
                nowhere = np.zeros(len(same), np.int32)
                for does, target, seekers in (
                        (STORED, length, Seekers(np.arange(len(same)), counts, nowhere, nowhere)),
                        (SAME, length, Seekers.starting(counts, lose=1)),
                        (LONGER, length + 1, Seekers.starting(counts, lose=0))):
                    for number, rows in cells_in_reach(trees.get(target, 0), seekers):
                        yield same.iloc[rows].assign(length=target, cell=number, does=does)

    return (words.select("word", "n").mapInPandas(place, "word string, n long, length int, cell int, does int")
            .groupBy("length", "cell").applyInPandas(near_in_cell, "word string, near string, near_n long"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends. Each round doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        moved = cut_lineage(roots.join(measured_side(onward), F.col("root") == F.col("_at"), "left"))
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next is not null").isEmpty():
            return roots


def spelling_forms(words: DataFrame, times: int = 5, sample: int = SAMPLE, cell: int = CELL) -> DataFrame:
    """The likelier spelling of every word in ``words`` (word, n).

    ``form`` is the most frequent near word, the first in code-point order of
    equally frequent ones, if it is at least ``times`` as frequent as the word;
    ``form_n`` is its frequency. ``root`` is where following the forms ends, the
    word itself if it has none. ``n_near`` counts all near words. An empty table
    gives an empty one.
    """
    words = cut_lineage(words.select("word", "n"))
    best = (near_words(words, sample, cell).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("_best"))
            .select(F.col("word").alias("_word"), "n_near", F.col("_best.near").alias("near"),
                    (-F.col("_best.col1")).alias("near_n")))
    likelier = F.col("near_n") >= times * F.col("n")
    formed = cut_lineage(words.join(best, F.col("word") == F.col("_word"), "left")
                         .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(likelier, F.col("near")).alias("form"),
                                 F.when(likelier, F.col("near_n")).alias("form_n")))
    roots = follow_forms(formed.where("form is not null")).withColumnRenamed("word", "_word")
    return (formed.join(roots, F.col("word") == F.col("_word"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
