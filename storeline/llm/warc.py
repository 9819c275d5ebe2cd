"""Writing pages as WARC archives and putting captures back together.

A capture is written as three records: the response (or a revisit, when the
same payload is stored elsewhere), the request and the metadata. The last two
name the first in ``WARC-Concurrent-To``. Every record is a gzip member of its
own, as other readers of archives expect, so that they can start at any record.

Spark's text writer makes the files: archives are written in parallel, appear
whole or not at all, and can lie in any store that Spark writes to. It ends
each row with a separator. A gzip member ends with the size of its data, whose
last byte is zero below 16 MiB, so that byte is left to be the separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import read_corpus_table
from storeline.session import cut_lineage, work_dir

END = "\r\n\r\n"
# An archive has at most this many chunks of about this many bytes, as a reading task holds one in memory.
CHUNKS_PER_FILE, CHUNK_BYTES = 16, 2_000_000
BATCH_BYTES = 4_000_000
# Most bytes of shared payloads' ids and addresses that are sent whole to every executor.
BROADCAST_BYTES = 64_000_000
RECORD = ("record_id string, record_type string, concurrent_to string, target_uri string, payload_digest string,"
          " payload_bytes long, payload binary, fields map<string,string>")
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base 32: forty bits at a time are eight digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def record(kind: Column, record_id: Column, content_type: str, block: Column, **headers: Column) -> Column:
    """One record without its final empty lines; headers that are null are left out."""
    named = [F.concat(F.lit(f"WARC-{name.replace('_', '-')}: "), value) for name, value in headers.items()]
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
                    F.concat(F.lit("WARC-Record-ID: "), record_id), *named, F.lit(f"Content-Type: {content_type}"),
                    F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
        F.lit(END), block)


def compress_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of gzip members, one for each record, without their last byte. The records of a capture stay together."""
    held, size = [], 0

    def chunk() -> pd.DataFrame:
        # Only data of 16 MiB or more ends in another byte; an empty member after it ends in zero.
        members = b"".join(held) if held[-1][-1] == 0 else b"".join([*held, gzip.compress(b"")])
        return pd.DataFrame({"chunk": [members[:-1]]})

    for batch in batches:
        for records in batch["records"]:
            for text in records:
                held.append(gzip.compress((text + END).encode("utf-8", "surrogatepass"), 5))
                size += len(held[-1])
            if size >= CHUNK_BYTES:
                yield chunk()
                held, size = [], 0
    if held:
        yield chunk()


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id") -> None:
    """Write a response or revisit, a request and a metadata record for every row of ``pages`` (id, url, html).

    Of rows with equal payloads the one with the largest id keeps the payload
    and the others revisit it. A null html is an empty payload, a null url or
    id is left out of the headers. Repeated rows with that largest id are all
    responses.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digest = sha1_base32(payload.cast("binary"))
    shared = (pages.select(F.col(id_col).alias("id"), "url", digest.alias("_shared")).groupBy("_shared")
              .agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("_kept_id"),
                   F.max_by("url", "id").alias("_kept_url"))
              .where("rows > 1 and _kept_id is not null").drop("rows"))
    shared = cut_lineage(shared)
    size = shared.agg(F.sum(F.coalesce(F.octet_length("_kept_url"), F.lit(0)) + 100)).first()[0] or 0
    shared = F.broadcast(shared) if size <= BROADCAST_BYTES else shared
    rows = (pages.select(F.col(id_col).alias("id"), F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"),
                         payload.alias("payload"), digest.alias("digest"),
                         F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("capture"))
            .join(shared, F.col("digest") == F.col("_shared"), "left"))
    revisit = F.col("_kept_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("_kept_id"))
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    new_id = lambda: F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    same = {"Target_URI": F.col("url"), "Date": now}
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{END}"),
                      F.when(revisit, "").otherwise(F.col("payload")))
    fields = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("id").cast("string")),
                         F.concat(F.lit("payload-bytes: "), F.octet_length("payload").cast("string")),
                         F.when(revisit, F.concat(F.lit("refers-to-page-id: "), F.col("_kept_id").cast("string"))))
    records = F.array(
        record(F.when(revisit, "revisit").otherwise("response"), F.col("capture"), "application/http;msgtype=response",
               answer, **same, Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
               Refers_To_Target_URI=F.when(revisit, F.col("_kept_url")),
               Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        record(F.lit("request"), new_id(), "application/http;msgtype=request",
               F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}")), **same,
               Concurrent_To=F.col("capture")),
        record(F.lit("metadata"), new_id(), "application/warc-fields", fields, **same,
               Concurrent_To=F.col("capture")))
    (rows.select(records.alias("records")).mapInPandas(compress_records, "chunk binary")
     .select(F.col("chunk").cast("string")).write.option("lineSep", "\0").option("compression", "none")
     .option("maxRecordsPerFile", CHUNKS_PER_FILE).text(path))


def header_fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_archive(content: bytes, kinds: set[str]) -> Iterator[tuple]:
    """Records of the given types, in order. Blocks are read by their stated length, whatever they hold."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = header_fields(b"".join(lines))
        block = stream.read(int(headers["content-length"]))
        kind = headers["warc-type"]
        if kind not in kinds:
            continue
        payload = size = None
        digest = headers.get("warc-payload-digest", "").partition(":")[2] or None
        if kind == "response":
            payload = block.partition(END.encode())[2]
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        fields = header_fields(block) if kind == "metadata" else None
        yield (headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-target-uri"),
               digest, size, payload, fields)


def read_records(spark: SparkSession, path: str, *kinds: str) -> DataFrame:
    """Records of the given types from all archives under ``path``. Digest and size of a response are measured."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for row in parse_archive(bytes(content), set(kinds)):
                    rows.append(row)
                    held += (row[5] or 0) + 500
                    if held >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``request`` and ``metadata``.

    A response or revisit without a request or metadata record has null there.
    Several records of one kind that name the same response count as one: the
    one with the smallest id.
    """
    def beside(kind: str, value: Column) -> DataFrame:
        return (read_records(spark, path, kind).groupBy(F.col("concurrent_to").alias(f"{kind}_of"))
                .agg(F.min_by(value, "record_id").alias(kind)))

    answer = read_records(spark, path, "response", "revisit").select(
        F.col("record_id").alias("capture_id"),
        F.struct("record_type", "target_uri", "payload_digest", "payload_bytes", "payload").alias("response"))
    return (answer.join(beside("request", F.struct("record_id", "target_uri")),
                        F.col("capture_id") == F.col("request_of"), "left")
            .join(beside("metadata", F.col("fields")), F.col("capture_id") == F.col("metadata_of"), "left")
            .drop("request_of", "metadata_of"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder, read them back and list the captures."""
    path = work_dir(spark, "warc")
    write_captures(read_corpus_table(spark, data_dir, "pages"), path)
    field = lambda name: F.col("metadata")[name].cast("long")
    return read_captures(spark, path).select(
        field("page-id").alias("page_id"),
        F.coalesce("response.payload_bytes", field("payload-bytes")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), field("refers-to-page-id").alias("refers_to"),
        F.col("request.target_uri").alias("requested_uri"))
