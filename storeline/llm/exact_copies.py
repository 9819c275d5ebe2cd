"""Which documents are exact copies of each other, and which one of them stays.

Every partition sorts the digests of its texts into a run that holds each
digest once, with the best document for it and the number of copies. The runs
are then merged as a tree. In every round sixteen partitions exchange parts of
their runs: each takes the digests that begin with its own next hex digit and
merges the sixteen sorted parts it gets. After as many rounds as the number of
partitions has hex digits, each digest is in one place. However many copies a
text has, no partition ever gets more than sixteen entries for it.

The outcome travels back the same way: to each run that holds the digest, and
from there to the run's documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import read_corpus_table
from storeline.session import cut_lineage

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Partitions that exchange runs in a round: one for each hex digit.
PARTNERS = 16

DIGEST = ["head", "second", "third", "fourth"]
# What a run knows of a digest: its best document (no id last, then by id, then by row) and all copies counted.
ENTRY = np.dtype([(part, "u8") for part in DIGEST] + [("no_id", "i8"), ("id", "i8"), ("row", "i8"), ("copies", "i8")])


def text_digests(texts: pd.Series) -> pd.Series:
    """SHA-256 of every text with A to Z in lower case; null is the empty text."""
    return pd.Series([hashlib.sha256((text or "").encode("utf-8", "surrogatepass").translate(LOWER)).digest()
                      for text in texts], dtype=object)


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Sorted runs as one that holds every digest once, with the best document for it.

    The stable sort finds the runs in their concatenation and merges them. It
    goes by the first 64 bits; entries that share these are put in order by
    the whole digest, so only equal digests are ever joined.
    """
    merged = np.concatenate(runs)
    merged = merged[np.argsort(merged["head"], kind="stable")]
    same_head = merged["head"][1:] == merged["head"][:-1]
    shared = np.flatnonzero(np.append(same_head, False) | np.append(False, same_head))
    several = merged[shared]
    merged[shared] = several[np.lexsort([several[key] for key in ("row", "id", "no_id", *reversed(DIGEST))])]
    new = np.ones(len(merged), bool)
    new[1:] = np.any([merged[part][1:] != merged[part][:-1] for part in DIGEST], axis=0)
    first = np.flatnonzero(new)
    best = merged[first]
    if len(first):
        best["copies"] = np.add.reduceat(merged["copies"], first)
    return best


def sorted_run(batch: pd.DataFrame, largest: bool) -> np.ndarray:
    run = np.zeros(len(batch), ENTRY)
    digests = np.frombuffer(b"".join(batch["digest"]), ">u8").reshape(-1, 4)
    for column, part in enumerate(DIGEST):
        run[part] = digests[:, column]
    ids, rows = batch["id"].to_numpy("int64"), batch["row"].to_numpy("int64")
    run["no_id"], run["copies"] = batch["no_id"], 1
    run["id"], run["row"] = (~ids, ~rows) if largest else (ids, rows)
    return merge_runs([run])


def best_copies(rows: DataFrame, largest: bool) -> DataFrame:
    """(digest, keep_id, keep_row, copies) for every digest of ``rows`` (doc_id, digest, run, row)."""
    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, number = [], 0
        for batch in batches:
            if len(batch):
                number = int(batch["run"].iloc[0])
                runs.append(sorted_run(batch, largest))
        if runs:
            yield pd.DataFrame({"holder": [number], "run": [merge_runs(runs).tobytes()]})

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch["run"]:
                run = np.frombuffer(packed, ENTRY)
                digests = np.stack([run[part] for part in DIGEST], axis=1).astype(">u8").tobytes()
                ids, kept = (~run["id"], ~run["row"]) if largest else (run["id"], run["row"])
                yield pd.DataFrame({"digest": [digests[at:at + 32] for at in range(0, len(digests), 32)],
                                    "keep_id": pd.array(np.where(run["no_id"], 0, ids), "Int64"),
                                    "keep_row": kept, "copies": run["copies"]}
                                   ).assign(keep_id=lambda df: df["keep_id"].mask(run["no_id"] == 1))

    runs = (rows.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
                        F.col("doc_id").isNull().cast("long").alias("no_id"), "digest", "run", "row")
            .mapInPandas(start, "holder long, run binary"))
    partitions = (rows.agg(F.max("run")).first()[0] or 0) + 1
    exchanged = 0
    while PARTNERS ** exchanged < partitions:
        runs = exchange_runs(runs, exchanged)
        exchanged += 1
    return runs.mapInPandas(finish, "digest binary, keep_id long, keep_row long, copies long")


def exchange_runs(runs: DataFrame, done: int) -> DataFrame:
    """One round of the tree: partners differ in hex digit ``done`` of their number and share out the digests by theirs."""
    place, digit = PARTNERS ** done, np.uint64(60 - 4 * done)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for holder, packed in zip(batch["holder"], batch["run"]):
                run = np.frombuffer(packed, ENTRY)
                ends = np.searchsorted((run["head"] >> digit) & np.uint64(PARTNERS - 1), np.arange(PARTNERS + 1))
                others = holder - holder // place % PARTNERS * place
                parts = [(others + k * place, run[ends[k]:ends[k + 1]].tobytes()) for k in range(PARTNERS)]
                yield pd.DataFrame([part for part in parts if part[1]], columns=["holder", "run"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        merged = merge_runs([np.frombuffer(packed, ENTRY) for packed in parts["run"]])
        return pd.DataFrame({"holder": parts["holder"].iloc[:1], "run": [merged.tobytes()]})

    return runs.mapInPandas(deal, "holder long, run binary").groupBy("holder").applyInPandas(merge, "holder long, run binary")


def find_copies(docs: DataFrame, largest: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal when they are the same after A to Z are put in lower case;
    a null text equals an empty one. Of equal texts the row with the smallest
    doc_id is kept, or with the ``largest``; a row without an id only if no
    other has one. Of rows that repeat an id and a text, one is kept.
    """
    digest = F.pandas_udf(text_digests, "binary")
    rows = cut_lineage(docs.select("doc_id", digest("text").alias("digest"), F.spark_partition_id().alias("run"),
                                   F.monotonically_increasing_id().alias("row")))
    shared = best_copies(rows, largest).where("copies > 1").withColumnRenamed("digest", "_digest")
    in_runs = (rows.select(F.col("run").alias("_run"), "digest").distinct()
               .join(shared, F.col("digest") == F.col("_digest")).drop("digest"))
    alone = F.col("copies").isNull()
    return (rows.join(in_runs, (F.col("run") == F.col("_run")) & (F.col("digest") == F.col("_digest")), "left")
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the newest, which has the largest id, stays."""
    return find_copies(read_corpus_table(spark, data_dir, "documents"), largest=True)
