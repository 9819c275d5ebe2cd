"""Deciding stock requests in time order per product, in parallel.

Rule: a request for ``amount`` units passes when ``amount <= remaining``, and
then remaining falls by ``amount``; a refused request uses nothing, so a later,
smaller request may still pass. A negative amount always passes and adds
stock. This is a fold, not a running sum: with stock 10, requests of 6, 7 and
3 give pass, refuse, pass.

A fold is sequential within a product. A product with few requests is decided
in one go from its starting stock, as step 3 does with a chunk. A hot product can
hold a large share of all requests, so one task for it does not scale. Its
requests are cut into chunks of (product, time slot), and a chunk's effect on
the stock is a function of the stock it starts with:

1. For each chunk, in parallel, tabulate ``f(r)`` = stock left after the chunk
   for every start stock ``r`` in ``[0, D]``, vectorised over ``r`` with NumPy.
   Above ``D`` = the chunk's positive demand every request passes, so
   ``f(r) = r - total``. ``D`` is also capped by the most stock the product
   can ever hold; the table starts at 0, or at a negative starting stock.
2. For each product, chain the chunk tables in time order to find each
   chunk's start stock. This touches one small table per chunk, never the
   requests themselves.
3. For each chunk, in parallel, replay its requests from the known start
   stock to decide each one.

Chunk size is bounded by the slot width, and the per-product chain holds one
table of at most ``min(demand, max stock) + 1`` integers per slot. Each stage
is a ``mapInPandas`` over partitions clustered and sorted by (product, chunk,
time), so one Python loop serves many chunks per Arrow batch and state
carries across batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from storeline.operators.ids import time_bucket

# A key with at most so many events is decided in one go.
FEW_EVENTS = 10_000

_SUMMARY = T.StructType([
    T.StructField("_key", T.LongType()), T.StructField("_chunk", T.LongType()),
    T.StructField("_total", T.LongType()), T.StructField("_lo", T.LongType()),
    T.StructField("_dom", T.LongType()), T.StructField("_table", T.ArrayType(T.LongType())),
])
_START = T.StructType([
    T.StructField("_key", T.LongType()), T.StructField("_chunk", T.LongType()),
    T.StructField("_r_in", T.LongType()),
])


def _tabulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by (key, chunk, ts, rid) in; one transfer table per chunk out."""
    out = {c: [] for c in ("_key", "_chunk", "_total", "_lo", "_dom", "_table")}

    def emit(group, total, lo, stock):
        for col, v in zip(("_key", "_chunk", "_total", "_lo", "_dom", "_table"),
                          (group[0], group[1], total, lo, lo + len(stock) - 1, stock.tolist())):
            out[col].append(v)

    cur, stock, total, lo = None, None, 0, 0
    for pdf in batches:
        keys = pdf["_key"].to_numpy()
        chunks = pdf["_chunk"].to_numpy()
        amounts = pdf["_amount"].to_numpy(dtype=np.int64)
        doms = pdf["_dom"].to_numpy(dtype=np.int64)
        los = pdf["_lo"].to_numpy(dtype=np.int64)
        for i in range(len(pdf)):
            group = (int(keys[i]), int(chunks[i]))
            if group != cur:
                if cur is not None:
                    emit(cur, total, lo, stock)
                cur, total, lo = group, 0, int(los[i])
                stock = np.arange(lo, max(lo, int(doms[i])) + 1, dtype=np.int64)
            a = int(amounts[i])
            total += a
            np.subtract(stock, a, out=stock, where=stock >= a)
        if len(out["_key"]) >= 4096:
            yield pd.DataFrame(out)
            out = {c: [] for c in out}
    if cur is not None:
        emit(cur, total, lo, stock)
    if out["_key"]:
        yield pd.DataFrame(out)


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunk tables sorted by (key, chunk) in; each chunk's start stock out."""
    cur_key = None
    r = 0
    for pdf in batches:
        keys = pdf["_key"].to_numpy()
        starts = np.empty(len(pdf), dtype=np.int64)
        for i, (key, total, lo, dom, table, stock) in enumerate(zip(
                keys, pdf["_total"].to_numpy(), pdf["_lo"].to_numpy(), pdf["_dom"].to_numpy(),
                pdf["_table"], pdf["_stock"].to_numpy())):
            if key != cur_key:
                cur_key = key
                r = int(stock)
            starts[i] = r
            r = int(table[r - lo]) if r <= dom else r - int(total)
        yield pd.DataFrame({"_key": keys, "_chunk": pdf["_chunk"].to_numpy(), "_r_in": starts})


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Requests sorted by (key, chunk, ts, rid) with their chunk's start stock in; decisions out."""
    cur = None
    r = 0
    for pdf in batches:
        keys = pdf["_key"].to_numpy()
        chunks = pdf["_chunk"].to_numpy()
        amounts = pdf["_amount"].to_numpy(dtype=np.int64)
        r_in = pdf["_r_in"].to_numpy(dtype=np.int64)
        accepted = np.zeros(len(pdf), dtype=bool)
        after = np.zeros(len(pdf), dtype=np.int64)
        for i in range(len(pdf)):
            group = (keys[i], chunks[i])
            if group != cur:
                cur = group
                r = int(r_in[i])
            a = int(amounts[i])
            if a <= r:
                r -= a
                accepted[i] = True
                after[i] = r
        out = pdf.drop(columns=["_r_in", "_amount"])
        out["accepted"] = accepted
        out["stock_after"] = pd.array(after, dtype="Int32")
        out.loc[~accepted, "stock_after"] = pd.NA
        yield out


def ordered_stock_fold(events: DataFrame, stocks: DataFrame, key: str, amount: str,
                       ts: str = "request_ts", rid: str = "request_id",
                       chunk_seconds: int = 3600, chunk: Column | None = None,
                       few_events: int = FEW_EVENTS) -> DataFrame:
    """Decide each event against its key's remaining stock in (ts, rid) order.

    Chunks are time slots of ``chunk_seconds`` on ``ts`` unless ``chunk`` gives
    another column that never decreases along the order (for arrival order,
    an id range). Only keys with more than ``few_events`` events are chunked.

    ``events`` needs ``key``, ``ts``, ``rid`` and a non-NULL integer ``amount``;
    ``stocks`` gives each key's non-NULL starting stock as column ``stock``.
    Events whose key has no stock row are dropped, so the caller classifies
    those first. Returns the events' columns plus ``accepted`` and
    ``stock_after`` (remaining stock after an accepted event, else NULL).
    """
    base = (events
            .withColumn("_key", F.col(key).cast("long"))
            .withColumn("_ts", F.col(ts))
            .withColumn("_rid", F.col(rid))
            .withColumn("_amount", F.col(amount).cast("long"))
            .withColumn("_chunk", (chunk if chunk is not None
                                   else time_bucket(F.col(ts), chunk_seconds)).cast("long")))
    start = stocks.select(F.col(key).cast("long").alias("_key"),
                          F.col("stock").cast("long").alias("_stock"))
    # The most stock a key can hold: its start plus everything added back.
    keys = (base.groupBy("_key")
            .agg(F.sum(F.when(F.col("_amount") < 0, -F.col("_amount")).otherwise(0)).alias("_add"),
                 F.count(F.lit(1)).alias("_events"))
            .join(start, "_key")
            .select("_key", "_stock", (F.col("_stock") + F.col("_add")).alias("_cap"),
                    F.least(F.col("_stock"), F.lit(0)).alias("_lo"), "_events"))
    cap = keys.where(F.col("_events") > few_events).drop("_events")
    order = ["_key", "_chunk", "_ts", "_rid"]
    in_one_go = (base.withColumn("_chunk", F.lit(0).cast("long"))
                 .join(keys.where(F.col("_events") <= few_events).select("_key", F.col("_stock").alias("_r_in")), "_key")
                 .repartition("_key").sortWithinPartitions(*order))
    # Cluster once by (key, chunk): the window, the tabulation and the replay
    # join all reuse this exchange. Each chunk's table covers start stocks up
    # to min(its positive demand, cap).
    per_chunk = Window.partitionBy("_key", "_chunk")
    clustered = (base.join(cap.select("_key", "_cap", "_lo"), "_key")
                 .repartition("_key", "_chunk")
                 .withColumn("_dom", F.least(
                     F.sum(F.greatest(F.col("_amount"), F.lit(0))).over(per_chunk), F.col("_cap")))
                 .drop("_cap"))
    summaries = (clustered.select("_key", "_chunk", "_ts", "_rid", "_amount", "_lo", "_dom")
                 .sortWithinPartitions(*order).mapInPandas(_tabulate, _SUMMARY))
    starts = (summaries.join(cap.select("_key", "_stock"), "_key")
              .repartition("_key").sortWithinPartitions("_key", "_chunk")
              .mapInPandas(_chain, _START))

    replay_in = (clustered.drop("_dom", "_lo").join(starts, ["_key", "_chunk"]).sortWithinPartitions(*order)
                 .unionByName(in_one_go))
    out_schema = T.StructType(
        [f for f in replay_in.schema.fields if f.name not in ("_r_in", "_amount")]
        + [T.StructField("accepted", T.BooleanType()), T.StructField("stock_after", T.IntegerType())])
    decided = replay_in.mapInPandas(_replay, out_schema)
    return decided.drop("_key", "_chunk", "_ts", "_rid")
