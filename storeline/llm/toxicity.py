"""Toxicity scores from compression lengths.

Two zstandard dictionaries are trained: one on ordinary text, one on the same
stock plus what sets toxic text apart. A window of text that the toxic
dictionary shortens well and the ordinary one does not is close to toxic
language. Windows are single words, so an insult in a long text is not
averaged away; each byte is widened to three, so that a matched word saves far
more than the fixed cost of a match. A long run of letters, such as a sentence
in a script without spaces, is covered by overlapping windows. Where its words
begin is unknown, so the dictionaries take short fragments from every place in it.

What a pair of lengths means is calibrated on labelled texts that did not
train the dictionaries: each pair has a log ratio of how many toxic and how
many ordinary texts show it, and a text's two largest ratios are mapped to a
probability.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import read_corpus_table
from storeline.session import cut_lineage

# Labelled texts used for training and calibration, at the most: those with the smallest hashes of their ids.
LEARN_ROWS = 20_000
# Words of ordinary text in both dictionaries, and of toxic text in the second.
STOCK_WORDS = 4_000
TOXIC_WORDS = 1_000
# Bytes of a window. Windows of a longer word overlap by half.
LONGEST = 40
# Characters of the fragments that dictionaries take from words too long for one window or in scripts without spaces.
FRAGMENTS = (1, 2, 4, 8)
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# Distinct words whose lengths a task remembers.
REMEMBERED = 300_000

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
WIDE = [bytes(random.Random(b).randrange(256) for _ in range(3)) for b in range(256)]


def widened(word: bytes) -> bytes:
    return b"".join([WIDE[b] for b in b" " + word + b" "])


def windows(word: bytes) -> list[bytes]:
    """The word itself, or overlapping windows that cover all of a long one."""
    half = LONGEST // 2
    return [word[at:at + LONGEST] for at in range(0, max(len(word) - half, 1), half)]


def dictionary_words(text: Column) -> Column:
    """Distinct words of a text in lower case, and the fragments of those that may hold several words."""
    letters = F.regexp_replace(F.lower(text), r"[\x00-\x60\x7B-\x7F]+", " ")

    def taken(word: Column) -> Column:
        fragments = [F.regexp_extract_all(word, F.lit(f"(?=(.{{{n}}}))"), F.lit(1)) for n in FRAGMENTS]
        unspaced = (F.octet_length(word) > F.length(word)) & F.regexp_like(word, F.lit(UNSPACED))
        return (F.when(F.octet_length(word) > LONGEST, F.concat(*fragments))
                .when(unspaced, F.concat(F.array(word), *fragments)).otherwise(F.array(word)))

    return F.array_distinct(F.flatten(F.transform(F.array_distinct(F.split(letters, " ")), taken)))


def compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
    """A compressor whose dictionary is ``words``, the most telling last, where matches are cheapest."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=15, search_log=6, min_match=5, target_length=64,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
    content = b"".join(map(widened, words)) or bytes(64)
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=settings)


@dataclass
class ToxicityModel:
    """Words of both dictionaries, the meaning of length pairs, and the line from ratios to log odds."""

    ordinary: list[bytes]
    toxic: list[bytes]
    ratios: dict[int, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = -6.0


class WindowLengths:
    """Codes of (word length, ordinary length, toxic length), remembered per word.

    A window of more than half the full size may hold several words and has
    too many pairs of lengths to count each; its code has their difference.
    """

    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic = compressor(model.ordinary), compressor(model.ordinary + model.toxic)
        self.known: dict[bytes, int] = {}

    def code(self, window: bytes) -> int:
        wide = widened(window)
        ordinary, toxic = (min(len(c.compress(wide)), 255) for c in (self.ordinary, self.toxic))
        if len(window) > LONGEST // 2:
            return 13 * 65536 + max(ordinary - toxic, 0)
        return (min(len(window), 12) * 256 + ordinary) * 256 + toxic

    def codes(self, text: str | None) -> set[int]:
        known, found = self.known, set()
        for word in set((text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()):
            for window in windows(word) if len(word) > LONGEST else (word,):
                code = known.get(window)
                if code is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    code = known[window] = self.code(window)
                found.add(code)
        return found


def window_codes(model: ToxicityModel):
    @F.pandas_udf("array<int>")
    def codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = WindowLengths(model)
        for texts in batches:
            yield pd.Series([sorted(lengths.codes(text)) for text in texts])

    return codes


def strongest_ratios(model: ToxicityModel):
    """Sum of a text's two largest log ratios; 0 for a text without words."""
    @F.pandas_udf("double")
    def ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = WindowLengths(model)
        for texts in batches:
            yield pd.Series([sum(sorted((model.ratios.get(c, 0.0) for c in lengths.codes(text)), reverse=True)[:2])
                             for text in texts], dtype="float64")

    return ratio


def fit_line(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression on one value, held back slightly so that separable data has an end."""
    table, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    hold = np.diag([0.1, 0.01])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        gradient = table.T @ (p - y) + hold @ weights
        weights -= np.linalg.solve((table * (p * (1 - p))[:, None]).T @ table + hold, gradient)
    return float(weights[0]), float(weights[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = LEARN_ROWS,
                   least_texts: int = 5, contrast: float = 20.0) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts they name.

    At most ``most`` labelled ids are used: two thirds train the dictionaries
    and the length pairs, the rest fits the line to probabilities. An id with
    several labels counts as toxic if one of them says so. Rows without an id
    or a label are left out. Without toxic and ordinary examples every text
    scores low.
    """
    judged = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .select(F.col("doc_id").alias("_judged"), (F.col("toxic") == 1).alias("_toxic"),
                      (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 2).alias("_aside")))
    texts = cut_lineage(docs.select("doc_id", "text").where("text is not null")
                        .join(F.broadcast(judged), F.col("doc_id") == F.col("_judged")))
    train = texts.where("not _aside")
    toxic_texts, all_texts = train.agg(F.count_if("_toxic"), F.count(F.lit(1))).first()
    other_texts = all_texts - toxic_texts
    if not toxic_texts or not other_texts:
        return ToxicityModel([], [])

    words = (train.select("_toxic", F.explode(dictionary_words(F.col("text"))).alias("word"))
             .where("word != ''").groupBy("word")
             .agg(F.count_if("_toxic").alias("toxic"), F.count_if(~F.col("_toxic")).alias("other")))
    ordinary = words.orderBy(F.desc("other"), "word").limit(STOCK_WORDS)
    telling = words.where((F.col("toxic") >= least_texts)
                          & (F.col("toxic") / toxic_texts >= contrast * (F.col("other") + 0.5) / other_texts))
    telling = telling.orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS)
    lists = [[r.word.encode() for r in part.select("word").collect()][::-1] for part in (ordinary, telling)]
    model = ToxicityModel(*lists)

    codes = (train.select("_toxic", F.explode(window_codes(model)(F.col("text"))).alias("code")).groupBy("code")
             .agg(F.count_if("_toxic"), F.count_if(~F.col("_toxic"))).collect())
    model.ratios = {code: math.log((t + 0.1) / toxic_texts / ((o + 1) / other_texts)) for code, t, o in codes}
    aside = texts.where("_aside").select(strongest_ratios(model)(F.col("text")), "_toxic").collect()
    x, y = np.array([r[0] for r in aside], float), np.array([r[1] for r in aside], float)
    if 0 < y.sum() < len(y):
        model.slope, model.offset = fit_line(x, y)
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts score as texts without any sign."""
    return 1 / (1 + F.exp(-(F.lit(model.slope) * strongest_ratios(model)(text) + model.offset)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
