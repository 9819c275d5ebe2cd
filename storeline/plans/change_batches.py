"""The store's change jobs one after another, each on the store that the last one left.

After every job the whole store is written to a folder of its own, then a
marker. Every table is written once: a job writes those that it changes, and
the others are copied while it runs. A run that was stopped goes on behind the
last marker: jobs that finished are not run again, and one that was cut short
starts over from the store before it.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from storeline.operators.pricing import customer_tier
from storeline.plans import store_changes
from storeline.plans.writes import write_table
from storeline.schema import ENTITY_TABLES, STOCK_ALERTS_SCHEMA
from storeline.sources.tables import Store, read_store, read_table, table_path

# New stock levels and active flags come before placements, and placements before what may name or block them.
JOBS = {
    "set_stock_levels": store_changes.set_stock_levels,
    "deactivate_rows": store_changes.deactivate_rows,
    "place_orders": store_changes.place_orders,
    "ingest_order_items": store_changes.ingest_order_items,
    "update_order_status": store_changes.update_order_status,
    "delete_customers": store_changes.delete_customers,
}
# The tables that a job writes as a whole, and those that it only adds rows to.
CHANGED = {
    "set_stock_levels": {"products"},
    "deactivate_rows": {"customers", "products"},
    "place_orders": {"products"},
    "ingest_order_items": {"shop_orders"},
    "update_order_status": {"shop_orders"},
    "delete_customers": {"customers"},
}
ADDED_TO = {"place_orders": {"shop_orders", "order_items"}, "ingest_order_items": {"order_items"}}


def _read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def alert_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stock alerts of all jobs that have run, numbered in the order of the jobs and of the requests in each."""
    log = spark.createDataFrame([], STOCK_ALERTS_SCHEMA)
    for name in JOBS:
        part = _read_if_written(spark, f"{out_dir}/stock_alerts/{name}", STOCK_ALERTS_SCHEMA)
        log = log.unionByName(part) if part is not None else log
    return log


def _start_writing(pool: ThreadPoolExecutor, store: Store, names: Iterable[str], path: str) -> list[Future]:
    """Write some tables of ``store`` at the same time, so that one fills the cores that another leaves idle."""
    return [pool.submit(inheritable_thread_target(table.sparkSession)(write_table), table, table_path(path, name))
            for name in names for table in [store.table(name)]]


def _run_job(spark: SparkSession, name: str, data_dir: str, job_dir: str, store_dir: str, next_dir: str) -> None:
    """Run one job on the store in ``store_dir`` and write the whole store that it leaves to ``next_dir``."""
    added_to = ADDED_TO.get(name, set())
    untouched = [t for t in ENTITY_TABLES if t not in CHANGED[name] | added_to]
    with ThreadPoolExecutor(len(ENTITY_TABLES)) as pool:
        writes = _start_writing(pool, read_store(spark, store_dir), untouched, next_dir)
        JOBS[name](spark, data_dir, job_dir, store_dir, next_dir)
        if added_to:
            writes += _start_writing(pool, read_store(spark, store_dir, job_dir), added_to, next_dir)
        for write in writes:
            write.result()


def apply_change_batches(spark: SparkSession, data_dir: str, out_dir: str, stop_after: str | None = None,
                         jobs: Iterable[str] = JOBS) -> str:
    """Run ``jobs`` in turn, up to ``stop_after`` if given, and return the folder of the store that the last one left.

    Every job takes its whole feed from ``data_dir``.
    """
    store_dir = data_dir
    for name in jobs:
        job_dir, next_dir = f"{out_dir}/jobs/{name}", f"{out_dir}/stores/{name}"
        if _read_if_written(spark, f"{next_dir}/finished", "id long") is None:
            before = alert_log(spark, out_dir)
            _run_job(spark, name, data_dir, job_dir, store_dir, next_dir)
            alerts = _read_if_written(spark, f"{job_dir}/stock_alerts", STOCK_ALERTS_SCHEMA)
            if alerts is not None:
                earlier = before.count()
                write_table(alerts.withColumn("alert_id", F.col("alert_id") + earlier), f"{out_dir}/stock_alerts/{name}")
            write_table(spark.range(1), f"{next_dir}/finished")
        store_dir = next_dir
        if name == stop_after:
            break
    return store_dir


def run_change_batches(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Apply all change feeds job by job and show how each remaining customer's loyalty tier moved."""
    final = apply_change_batches(spark, data_dir, out_dir)
    before = (customer_tier(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders"))
              .select("customer_id", F.col("tier").alias("tier_before")))
    after = customer_tier(read_table(spark, final, "customers"), read_table(spark, final, "shop_orders"))
    return after.join(before, "customer_id").select("customer_id", "tier_before", "total_spent", "tier")
