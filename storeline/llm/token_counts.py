"""Exact token counts for every context limit from one pass over the texts.

All texts are encoded and counted by their length in tokens. The histogram has
one row per length that occurs; running sums from its long end say what lies
beyond a length, and so answer totals, quantiles and truncated totals for any
context limit without reading a text again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.common import read_corpus_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space; the pattern above can only back out of so much of it in a row.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def count_tokens(text: str, encoding: tiktoken.Encoding, unsplit: tiktoken.Encoding) -> int:
    """Tokens of a text. Long runs of white space are taken out and encoded by ``unsplit``, which uses no pattern.

    The pattern keeps such a run together, but for its last character if more
    text follows, so the tokens are the same.
    """
    total = at = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at:run.start()])) + len(unsplit.encode_ordinary(text[run.start():end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:] if at else text))


def token_counter(spark: SparkSession, vocabulary: str):
    """A vectorised function from texts to their number of tokens, 0 for null.

    ``vocabulary`` is a file of base64 tokens and ranks. It is read here and
    sent to the tasks, so only this machine needs it.
    """
    with open(vocabulary, "rb") as lines:
        shared = spark.sparkContext.broadcast(lines.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding, unsplit = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                             for pattern in (PATTERN, r"[\s\S]+"))
        for texts in batches:
            yield pd.Series([count_tokens(text, encoding, unsplit) if text else 0 for text in texts], dtype="int64")

    return count


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per token length that occurs in ``docs`` (text), over whole texts.

    ``documents`` have exactly ``n_tokens`` tokens and ``longer_documents``
    more. With a context limit of ``n_tokens``, ``share_within`` of all
    documents fit, ``kept_tokens`` remain of all texts after truncation and
    ``cut_tokens`` are lost. An empty table gives an empty histogram.
    """
    counted = (docs.select(token_counter(docs.sparkSession, vocabulary)("text").alias("n_tokens"))
               .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = lambda value: F.coalesce(F.sum(value).over(longer), F.lit(0))
    tokens, everything = F.col("n_tokens") * F.col("documents"), Window.partitionBy()
    return (counted.withColumns({"longer_documents": beyond(F.col("documents")), "_longer_tokens": beyond(tokens),
                                 "_documents": F.sum("documents").over(everything),
                                 "_tokens": F.sum(tokens).over(everything)})
            .withColumn("cut_tokens", F.col("_longer_tokens") - F.col("n_tokens") * F.col("longer_documents"))
            .select("n_tokens", "documents", "longer_documents",
                    (1 - F.col("longer_documents") / F.col("_documents")).alias("share_within"),
                    (F.col("_tokens") - F.col("cut_tokens")).alias("kept_tokens"), "cut_tokens"))


def kept_at(histogram: DataFrame, limit: int) -> int:
    """Tokens that remain when every text is cut to ``limit``, which need not be a length that occurs."""
    total = F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents"))
    return histogram.agg(total).first()[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that ``share`` of all documents do not exceed; None without documents."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("n_tokens")).first()[0]


def document_lengths(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token-length histogram of all documents. The vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return length_histogram(read_corpus_table(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY))
