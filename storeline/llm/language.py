"""Language identification with several centroids per language.

A text is the vector of its byte trigrams, hashed to a fixed number of places,
damped, weighted by inverse document frequency and scaled to length one. Each
language is clustered into a few centroids, since one language is written in
many ways. A text gets the language of the nearest centroid by cosine; one
that is farther from all of them than almost every known text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import read_corpus_table

PLACES = 4096
CENTROIDS = 4
# Distinct texts per language that are clustered, on average; document frequencies cover all texts.
LEARN_PER_LANGUAGE = 1_500
UNKNOWN = "und"
# Share of the clustered texts that lies beyond the rejection distance.
REJECTED = 0.005

LETTER = regex.compile(r"\p{L}")
LOWER = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)
PIECE = 1 << 20


def trigram_counts(text: str) -> np.ndarray:
    """Counts per place, piece by piece, so that a text of any length needs little memory."""
    data = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass") + b" ", np.uint8)
    counts = np.zeros(PLACES, np.int64)
    for start in range(0, len(data) - 2, PIECE):
        b = LOWER[data[start:start + PIECE + 2]]
        code = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount((code * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=PLACES)
    return counts


def vectors(texts: list[str], weights: np.ndarray) -> np.ndarray:
    table = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(table, texts):
        row[:] = np.log1p(trigram_counts(text)) * weights
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def has_letter(text: str | None) -> bool:
    return text is not None and LETTER.search(text) is not None


def cluster(table: np.ndarray, centroids: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means, started from rows that are far from each other."""
    chosen = [table.mean(axis=0)]
    for _ in range(min(centroids, len(table)) - 1):
        nearest = np.max(table @ np.array(chosen).T, axis=1)
        chosen.append(table[int(np.argmin(nearest))])
    centres = np.array(chosen)
    for _ in range(steps):
        owner = np.argmax(table @ centres.T, axis=1)
        for k in range(len(centres)):
            if (owner == k).any():
                centres[k] = table[owner == k].mean(axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


@dataclass
class LanguageModel:
    languages: list[str]
    centres: np.ndarray
    weights: np.ndarray
    least_cosine: np.ndarray


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """In how many texts each place occurs, over all of ``docs``: every task adds up its own texts."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(PLACES + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[:PLACES] += trigram_counts(text) > 0
                texts += 1
        seen[PLACES] = texts
        yield pd.DataFrame({"place": np.arange(PLACES + 1), "texts": seen})

    rows = (docs.select("text").mapInPandas(add_up, "place int, texts long")
            .groupBy("place").agg(F.sum("texts")).collect())
    seen = np.zeros(PLACES + 1, np.int64)
    for place, texts in rows:
        seen[place] = texts
    return int(seen[PLACES]), seen[:PLACES]


def train_languages(docs: DataFrame, per_language: int = LEARN_PER_LANGUAGE,
                    centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``docs`` (text, lang). Rows without a text or a language are left out.

    Each language is clustered by one task, from about ``per_language`` distinct
    texts chosen by their hashes. Copies of a text count once there, so they
    neither crowd out a language's other texts nor fill the task.
    """
    known = docs.select("text", "lang").where("text is not null and lang is not null")
    texts, seen = document_frequencies(known)
    weights = np.log((1 + texts) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def centres(batch: pd.DataFrame) -> pd.DataFrame:
        table = vectors([t for t in batch["text"] if has_letter(t)], weights)
        if not len(table):
            return pd.DataFrame({"lang": [], "centre": [], "least": []})
        found = cluster(table, centroids)
        least = float(np.quantile(np.max(table @ found.T, axis=1), REJECTED))
        return pd.DataFrame({"lang": batch["lang"].iloc[0], "centre": list(found), "least": least})

    sizes = dict(known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))]) \
        if sizes else F.lit(None)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    rows = (known.where(draw < share[F.col("lang")]).distinct().groupBy("lang")
            .applyInPandas(centres, "lang string, centre array<float>, least double").collect()) if sizes else []
    rows.sort(key=lambda r: r.lang)
    return LanguageModel([r.lang for r in rows], np.array([r.centre for r in rows], np.float32).reshape(-1, PLACES),
                         weights, np.array([r.least for r in rows]))


def identify(spark: SparkSession, model: LanguageModel):
    """A vectorised function from texts to (lang, cosine, rejected).

    ``lang`` is ``und`` for a text that is null or has no letter, with cosine
    0. Elsewhere it is the nearest language, also for rejected texts.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, cosine double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            lang = np.full(len(texts), UNKNOWN, object)
            cosine, rejected = np.zeros(len(texts)), np.ones(len(texts), bool)
            lettered = [i for i, text in enumerate(texts) if has_letter(text)] if m.languages else []
            for start in range(0, len(lettered), 256):
                rows = lettered[start:start + 256]
                near = vectors([texts.iloc[i] for i in rows], m.weights) @ m.centres.T
                best = np.argmax(near, axis=1)
                cosine[rows] = np.clip(near[np.arange(len(rows)), best], 0, 1)
                lang[rows] = np.array(m.languages, object)[best]
                rejected[rows] = cosine[rows] < m.least_cosine[best]
            yield pd.DataFrame({"lang": lang, "cosine": cosine, "rejected": rejected})

    return nearest


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(spark, model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.cosine").alias("score"), F.col("found.rejected").alias("rejected"))
