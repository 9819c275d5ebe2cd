"""Integrity checks against SQL run by DuckDB."""

import pytest

from pyspark.sql import functions as F

from storeline import jobs
from storeline.operators import quality
from storeline.sources.tables import Store
from tests.util import assert_same, duck, sf_dir

CASES = [
    (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (jobs.check_type_bounds, quality.CHECK_TYPE_BOUNDS_SQL),
    (jobs.check_row_rules, quality.CHECK_ROW_RULES_SQL),
    (jobs.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (jobs.validate_item_batch, quality.VALIDATE_ITEM_BATCH_SQL),
    (jobs.validate_store, quality.VALIDATE_STORE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_checks_against_many_orders_are_dealt_by_their_count(spark):
    ids = spark.range(1_000_000).withColumnRenamed("id", "order_id")
    orders = ids.select("order_id", F.lit(1).cast("long").alias("customer_id"))
    one = spark.createDataFrame([(1, 1, None, 0)], "category_id long, product_id long, parent_category_id long, customer_id long")
    lines = spark.createDataFrame([(5, 7, 1), (6, 2_000_000, 1)], "order_item_id long, order_id long, product_id long")
    incoming = lines.select(F.col("order_item_id").alias("request_id"), "order_id", "product_id", F.lit(1).alias("quantity"),
                            F.lit(2).alias("unit_price"), F.lit(0).alias("discount"))
    checked = quality.item_violations(incoming, orders, one)
    assert {r.request_id: r.violations for r in checked.collect()} == {5: [], 6: ["fk:order_id"]}
    lines = ids.select(F.col("order_id").alias("order_item_id"), (F.col("order_id") + 1).alias("order_id"),
                       F.lit(1).cast("long").alias("product_id"))
    reviews = one.select(F.lit(1).alias("review_id"), "product_id", F.lit(1).cast("long").alias("customer_id"))
    customers = one.select(F.lit(1).cast("long").alias("customer_id"))
    store = Store(categories=one, customers=customers, products=one, shop_orders=orders, order_items=lines, reviews=reviews)
    broken = quality.check_foreign_keys(store)
    assert [tuple(r) for r in broken.collect()] == [("order_items", 999_999, "fk:order_id")]
    for found in (checked, broken):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.index("Join LeftOuter, (order_id") < plan.index("RepartitionByExpression [order_id")
