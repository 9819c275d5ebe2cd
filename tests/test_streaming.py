"""Streams equal their batch results however the feed is cut, and across a restart."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from storeline.operators import changes, ingest
from storeline.operators.id_sets import id_bitmaps, mark_known
from storeline.session import work_dir
from storeline.streaming import continuous
from storeline.streaming.core import BucketTable
from tests import bruteforce
from tests.util import assert_same, duck, sf_dir

FEEDS = {
    "stream_dedupe_order_requests": "order_requests",
    "stream_low_stock_alerts": "stock_changes",
    "stream_hourly_demand": "order_requests",
    "stream_category_sales": "incoming_items",
    "stream_status_updates": "status_updates",
    "stream_order_totals": "incoming_items",
    "stream_place_orders": "order_requests",
    "stream_ingest_order_items": "incoming_items",
}
SQL = {
    "stream_dedupe_order_requests": continuous.STREAM_DEDUPE_ORDER_REQUESTS_SQL,
    "stream_low_stock_alerts": continuous.STREAM_LOW_STOCK_ALERTS_SQL,
    "stream_hourly_demand": continuous.STREAM_HOURLY_DEMAND_SQL,
    "stream_category_sales": continuous.STREAM_CATEGORY_SALES_SQL,
    "stream_status_updates": continuous.STREAM_STATUS_UPDATES_SQL,
    "stream_order_totals": changes.RECOMPUTE_ORDER_TOTALS_SQL,
    "stream_ingest_order_items": ingest.INGEST_ORDER_ITEMS_SQL,
}


def split_feed(data_dir, feed, parts, folder):
    """Write the feed as ``parts`` files in arrival order (copies may straddle files).

    The file source takes files oldest first, so each file is stamped a
    second after the one before, as a feed delivering them in turn would.
    """
    table = pq.read_table(os.path.join(data_dir, f"{feed}.parquet")).sort_by("request_id")
    size = -(-table.num_rows // parts)
    start = time.time() - parts
    for i in range(parts):
        path = os.path.join(folder, f"{feed}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (start + i, start + i))


def run_in_two_sessions(spark, name, data_dir, tmp_path, parts=6):
    """Stream the first half of the files, stop, add the rest and resume from the checkpoint."""
    feed = FEEDS[name]
    staged = tmp_path / "staged"
    live = tmp_path / "live"
    os.makedirs(staged)
    os.makedirs(live)
    split_feed(data_dir, feed, parts, str(staged))
    files = sorted(os.listdir(staged))
    out = work_dir(spark, f"test-{name}")
    fn = getattr(continuous, name)
    for f in files[: parts // 2]:
        os.rename(staged / f, live / f)
    fn(spark, str(live), data_dir, out, max_files_per_trigger=1)
    for f in files[parts // 2:]:
        os.rename(staged / f, live / f)
    return fn(spark, str(live), data_dir, out, max_files_per_trigger=1)


@pytest.mark.parametrize("name", sorted(SQL))
def test_stream_matches_batch_sql(spark, tmp_path, name):
    d = sf_dir("odd")
    assert_same(run_in_two_sessions(spark, name, d, tmp_path), duck(d), SQL[name])


def test_stream_place_orders_equals_arrival_loop(spark, tmp_path):
    d = sf_dir("odd")
    got = run_in_two_sessions(spark, "stream_place_orders", d, tmp_path).collect()
    want = bruteforce.place_orders(d, by_arrival=True)
    assert len(got) == len(want)
    for r in got:
        assert (r.outcome, r.new_order_id, r.total_amount, r.stock_after) == want[r.request_id], r


def test_id_bitmaps_hold_exactly_the_ids(spark):
    held = [1, 7, 8, 32_767, 32_768, 32_769, 5_000_000_000, -3, 0, None]
    asked = [*held, 2, 6, 9, 32_766, 32_770, 5_000_000_001, -2, 7]
    bitmaps = id_bitmaps(spark.createDataFrame([(i,) for i in held], "order_id long"), "order_id")
    rows = spark.createDataFrame([(i,) for i in asked], "order_id long")
    marked = mark_known(rows, bitmaps, "order_id", "known").collect()
    assert len(marked) == len(asked)
    assert {r.order_id for r in marked if r.known} == set(held) - {None}


def test_bucket_table_reads_and_writes_named_ranges_only(spark, tmp_path):
    schema = T.StructType().add("id", "long").add("value", "string")
    frame = lambda rows: spark.createDataFrame(rows, schema)
    table = BucketTable(spark, str(tmp_path / "t"), schema, "id", width=10)
    table.start(frame([(1, "a"), (5, "a"), (12, "a"), (99, "a")]))
    table.start(frame([(1, "a second start changes nothing")]))
    named = table.named(frame([(3, None), (None, None), (77, None)]), 0)
    assert sorted(map(tuple, named.collect())) == [(1, "a"), (5, "a")]
    assert all("bucket=0" in file for file in named.inputFiles())
    for _ in range(2):
        # An epoch that runs again sees what it saw the first time.
        assert table.named(frame([(1, None)]), 0).count() == 2
        table.write(frame([(1, "b"), (5, "a"), (6, "b")]), 0)
    assert sorted(map(tuple, table.current().collect())) == [(1, "b"), (5, "a"), (6, "b"), (12, "a"), (99, "a")]
