"""Quality filtering by a learned, readable decision list.

Every text is described by a few statistics. From labelled texts the learner
grows one rule at a time: it adds the threshold that separates the bad texts
best until none but bad ones are left, drops trailing conditions that do not
hold on texts kept aside, and goes on with what no rule covers yet (sequential
covering). The ordered rules become one Spark ``CASE WHEN`` expression, so
judging a corpus is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import SPACE, WORD, read_corpus_table

WINDOW = 3
# Labelled texts that the rules are learned from, at the most: those with the smallest hashes of their ids.
LEARN_ROWS = 20_000
FEATURES = ["n_words", "word_length", "symbols_per_word", "capitals", "marks_per_word",
            "repeated_lines", "repeated_words"]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, table: np.ndarray) -> np.ndarray:
        value = table[:, FEATURES.index(self.feature)]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def repeated_window_words(words: Column, windows: Column) -> Column:
    """Words inside windows that occur twice or more; ``windows`` has the window hash at every start.

    Most texts repeat no window, which one hash set shows. In the others the
    windows are sorted, so that equal ones meet, and the starts of repeated
    ones are swept once in text order.
    """
    def starts(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                         | (x["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def sweep(done: Column, at: Column) -> Column:
        stop = at + WINDOW
        return F.struct((done["words"] + stop - F.greatest(at, done["stop"])).cast("long").alias("words"),
                        stop.cast("int").alias("stop"))

    located = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    first = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("stop"))
    covered = F.transform(F.array(located), lambda s: F.aggregate(starts(s), first, sweep)["words"])
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.get(covered, F.lit(0))).otherwise(F.lit(0))


def describe_texts(docs: DataFrame) -> DataFrame:
    """Add the statistics of every whole text, replacing columns of the same names.

    Counts (long): ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier line) and ``n_repeat_words`` (words in three-word windows found
    twice or more). Ratios (double): the rest of ``FEATURES``. A null text has
    no words; all its statistics are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    split = docs.withColumns({"_words": F.array_remove(F.split(text, SPACE), ""), "_lines": lines})
    words = F.col("_words")
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
                          lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    counted = split.withColumn("_windows", windows).withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": kept(SPACE),
        "n_symbols": kept(r"[^#*$%&|<>]+"),
        "_capitals": kept(r"[^\p{Lu}]+"),
        "_marks": kept(r"[^!?]+"),
        "_n_lines": F.size("_lines"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_window_words(words, F.col("_windows")).cast("long"),
    })
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return counted.withColumns({
        "word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "capitals": share("_capitals", "word_chars"),
        "marks_per_word": share("_marks", "n_words"),
        "repeated_lines": share("n_dup_lines", "_n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }).drop("_words", "_lines", "_windows", "_capitals", "_marks", "_n_lines")


def best_condition(table: np.ndarray, bad: np.ndarray, inside: np.ndarray) -> Condition | None:
    """The threshold with the largest information gain for the bad texts, or None if none gains.

    It is put midway between the nearest values on both sides, so a text just
    beyond those seen is not condemned.
    """
    p, n = int((bad & inside).sum()), int((~bad & inside).sum())
    before, best, found = np.log2(p / (p + n)), 1e-9, None
    for k, feature in enumerate(FEATURES):
        for threshold in np.unique(np.quantile(table[inside, k], np.linspace(0.01, 0.99, 50))):
            high = inside & (table[:, k] > threshold)
            ph, nh = int((bad & high).sum()), int((~bad & high).sum())
            for above, pc, nc in ((True, ph, nh), (False, p - ph, n - nh)):
                gain = pc * (np.log2(pc / (pc + nc)) - before) if pc else 0.0
                if gain > best:
                    best, found = gain, (k, feature, above, threshold)
    if found is None:
        return None
    k, feature, above, threshold = found
    value = table[inside, k]
    middle = (value[value <= threshold].max() + value[value > threshold].min()) / 2
    return Condition(feature, above, float(middle))


def learn_rules(table: np.ndarray, bad: np.ndarray, most_rules: int = 12, most_conditions: int = 4,
                least_precision: float = 0.9, least_cover: int = 3) -> list[Rule]:
    """Ordered rules that each describe bad texts. Every third row is kept aside to prune and to accept a rule."""
    aside = np.arange(len(bad)) % 3 == 2
    open_rows, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules and (bad & open_rows & ~aside).any():
        rule, inside = [], open_rows & ~aside
        while len(rule) < most_conditions and (~bad & inside).any():
            condition = best_condition(table, bad, inside)
            if condition is None:
                break
            rule.append(condition)
            inside &= condition.holds(table)
        worth, kept = (-1.0, 0), 0
        covered = open_rows.copy()
        for length, condition in enumerate(rule, 1):
            covered &= condition.holds(table)
            p, n = int((bad & covered & aside).sum()), int((~bad & covered & aside).sum())
            if p >= least_cover and (p / (p + n), p) > worth:
                worth, kept = (p / (p + n), p), length
        if worth[0] < least_precision:
            break
        for condition in rule[:kept]:
            covered = condition.holds(table) if condition is rule[0] else covered & condition.holds(table)
        rules.append(tuple(rule[:kept]))
        open_rows &= ~covered
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, most: int = LEARN_ROWS) -> list[Rule]:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 bad) and the texts they name.

    At most ``most`` labelled ids are used. Ids with several labels count as
    good if one of them says so; rows without an id or a label are left out.
    Without examples of both kinds there are no rules.
    """
    judged = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.max("quality").alias("_quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumnRenamed("doc_id", "_judged"))
    chosen = docs.join(F.broadcast(judged), F.col("doc_id") == F.col("_judged"))
    rows = (describe_texts(chosen.select("doc_id", "text", "_quality"))
            .select("doc_id", "_quality", *FEATURES).collect())
    rows.sort()
    bad = np.array([r[1] == 0 for r in rows], bool)
    if not rows or bad.all() or not bad.any():
        return []
    return learn_rules(np.array([r[2:] for r in rows], float), bad)


def verdict(rules: list[Rule]) -> Column:
    """False where a rule describes the text, tried in order; true where none does."""
    decided = None
    for rule in rules:
        met = rule[0].column()
        for condition in rule[1:]:
            met = met & condition.column()
        decided = F.when(met, False) if decided is None else decided.when(met, False)
    return F.lit(True) if decided is None else decided.otherwise(True)


def base_failed() -> Column:
    """Under 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The described documents with ``base_failed`` and ``kept``, which is false for all that failed the base."""
    return (describe_texts(docs).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns.

    The row number, which must be known before any row is dropped, holds the
    filter above the statistics. Pushed below them, it would work them out
    again wherever it mentions one.
    """
    judged = judge_quality(docs, rules).withColumn("_row", F.monotonically_increasing_id())
    return judged.where("_row >= 0 and kept").select(docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the labelled ones."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return judge_quality(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept")
