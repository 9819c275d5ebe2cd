"""The store without rows that break a rule, and stock deductions as a stream."""

import os

import pyarrow.parquet as pq
import pytest

from storeline.operators import quality
from storeline.plans.valid_store import build_valid_store
from storeline.schema import ENTITY_TABLES, FOREIGN_KEYS, PRIMARY_KEYS
from storeline.sources.tables import read_store
from storeline.streaming.continuous import stream_deduct_stock
from tests.util import sf_dir


def test_kept_tables_break_no_rule_and_no_row_is_refused_without_reason(spark, tmp_path):
    base, out = sf_dir("sf0.01"), str(tmp_path)
    refused = {}
    for table, row, reason in build_valid_store(spark, base, out).collect():
        refused.setdefault((table, reason), set()).add(row)
    given, kept = read_store(spark, base), read_store(spark, base, out)
    assert quality.validate_store(kept).isEmpty()
    broken = quality.check_not_null(given).union(quality.check_type_bounds(given)).union(quality.check_row_rules(given))
    for table in ENTITY_TABLES:
        rows = {r[0] for r in broken.where(f"table_name = '{table}'").select("row_id").collect()}
        assert refused.get((table, "invalid"), set()) == rows
        lost = sum(len(refused.get((table, reason), ())) for reason in ("invalid", "duplicate", "orphan"))
        assert kept.table(table).count() + lost == given.table(table).distinct().count()
        links = [(column, {r[0] for r in kept.table(parent).select(PRIMARY_KEYS[parent]).collect()})
                 for child, column, parent in FOREIGN_KEYS if child == table]
        for row in given.table(table).collect():
            if row[0] in refused.get((table, "orphan"), ()):
                assert any(row[column] is not None and row[column] not in ids for column, ids in links)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_streamed_deductions_equal_a_loop_over_arrivals(spark, tmp_path, folder):
    base, feed, out = sf_dir(folder), tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    requests = pq.read_table(f"{base}/stock_changes.parquet").sort_by("request_id")
    third = len(requests) // 3 + 1
    for part in range(3):
        path = feed / f"stock_changes-{part}.parquet"
        pq.write_table(requests.slice(part * third, third), path)
        os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))
        got = stream_deduct_stock(spark, str(feed), base, out, 1)
    stock = {r[0]: r[1] for r in read_store(spark, base).products.select("product_id", "stock_qty").collect()}
    want = {}
    for r in requests.to_pylist():
        if r["request_id"] in want:
            continue
        product, value = r["product_id"], r["value"]
        if product is None or product not in stock:
            want[r["request_id"]] = ("unknown_product", None)
        elif value is None or stock[product] is None:
            want[r["request_id"]] = ("invalid_value", None)
        elif stock[product] < value:
            want[r["request_id"]] = ("negative_stock", None)
        else:
            stock[product] -= value
            want[r["request_id"]] = ("deducted", stock[product])
    rows = got.collect()
    assert len(rows) == len(want) and {r[0]: (r[1], r[2]) for r in rows} == want
    left = spark.read.parquet(f"{out}/products").select("product_id", "stock_qty").collect()
    assert {r[0]: r[1] for r in left} == stock
