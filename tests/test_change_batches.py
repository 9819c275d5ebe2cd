"""All change jobs in a row, against a loop that takes one request at a time."""

import pytest

from storeline.plans import change_batches
from storeline.schema import ENTITY_TABLES
from storeline.sources.tables import read_store
from tests import bruteforce
from tests.util import sf_dir

FEEDS = ["stock_changes", "deactivations", "order_requests", "incoming_items", "status_updates", "deletes"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_jobs_in_a_row_equal_one_loop(spark, folder, tmp_path):
    loop = bruteforce.StoreLoop(sf_dir(folder))
    before = loop.tiers()
    for feed in FEEDS:
        loop.run(feed)
    found = change_batches.run_change_batches(spark, sf_dir(folder), str(tmp_path)).collect()
    assert {r.customer_id: (r.tier_before, r.total_spent, r.tier) for r in found} == {
        c: (before[c][1], *after) for c, after in loop.tiers().items()}
    log = change_batches.alert_log(spark, str(tmp_path)).orderBy("alert_id").collect()
    assert [r.alert_id for r in log] == list(range(1, len(log) + 1))
    assert [(r.product_id, r.stock_qty, r.alert_time) for r in log] == loop.alerts
    final = read_store(spark, str(tmp_path / "stores" / "delete_customers"))
    assert {r.product_id: (r.stock_qty, r.is_active) for r in final.products.collect()} == {
        p: (row["stock_qty"], row["is_active"]) for p, row in loop.products.items()}
    # Each job writes the tables it changes into the next store only.
    assert not [found for name in ENTITY_TABLES for found in tmp_path.glob(f"jobs/*/{name}")]


def test_a_stopped_run_goes_on_where_it_was(spark, tmp_path):
    whole = change_batches.run_change_batches(spark, sf_dir("odd"), str(tmp_path / "whole")).collect()
    alerts = change_batches.alert_log(spark, str(tmp_path / "whole")).collect()
    part = str(tmp_path / "part")
    names = list(change_batches.JOBS)
    for last, cut_short in list(zip(names, names[1:]))[::2]:
        change_batches.apply_change_batches(spark, sf_dir("odd"), part, stop_after=last)
        # What a job leaves that is cut short while it writes its store.
        spark.range(3).write.parquet(f"{part}/stores/{cut_short}/products.parquet")
    assert sorted(change_batches.run_change_batches(spark, sf_dir("odd"), part).collect()) == sorted(whole)
    assert sorted(change_batches.alert_log(spark, part).collect()) == sorted(alerts)
