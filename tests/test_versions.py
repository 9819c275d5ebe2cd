"""Comparing two versions of the store, and erasing personal data from one."""

import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.operators import quality
from storeline.operators.erasure import ERASE_CUSTOMER_DATA_SQL, PERSONAL
from storeline.plans import compare_versions, store_changes
from storeline.schema import ENTITY_TABLES
from storeline.sources.tables import read_store
from tests.util import assert_same, duck, sf_dir


def plain_changes(old, new):
    """{row id: (change, changed columns)} from two lists of rows."""
    was, now = ({r[0]: r for r in rows} for rows in (old, new))
    found = {i: ("inserted", None) for i in now.keys() - was.keys()} | {i: ("deleted", None) for i in was.keys() - now.keys()}
    for i in was.keys() & now.keys():
        if columns := sorted(c for c in was[i].asDict() if was[i][c] != now[i][c]):
            found[i] = ("updated", columns)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_changes_lead_from_one_version_to_the_other(spark, folder, tmp_path):
    listed = compare_versions.compare_store_versions(spark, sf_dir(folder), str(tmp_path)).collect()
    old, new = read_store(spark, sf_dir(folder)), read_store(spark, f"{tmp_path}/changed/stores/delete_customers")
    kinds = {r.change for r in listed}
    assert kinds == {"inserted", "deleted", "updated"}
    for name in ENTITY_TABLES:
        before, after = old.table(name), new.table(name)
        found = {r.row_id: (r.change, r.changed_columns) for r in listed if r.table_name == name}
        assert found == plain_changes(before.collect(), after.collect()), name
        changes = spark.read.parquet(f"{tmp_path}/changes/{name}")
        rebuilt = compare_versions.apply_changes(before, changes).distinct()
        assert rebuilt.exceptAll(after.distinct()).isEmpty() and after.distinct().exceptAll(rebuilt).isEmpty()


def test_repeats_and_equal_versions_are_no_change(spark):
    rows = [(k, f"v{k % 3}", None) for k in range(50)]
    old = spark.createDataFrame(rows + rows[:5], "id long, a string, b string")
    new = spark.createDataFrame([r for r in rows if r[0] != 7] + [(99, "x", None), (8, "v2 ", None)][:1] + rows[20:22],
                                "id long, a string, b string")
    assert compare_versions.table_changes(old, old, width=8).isEmpty()
    there = {r.row_id: r.change for r in compare_versions.table_changes(old, new, width=8).collect()}
    back = {r.row_id: r.change for r in compare_versions.table_changes(new, old, width=8).collect()}
    assert there == {7: "deleted", 99: "inserted"} and back == {7: "inserted", 99: "deleted"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_erased_customers_leave_figures_alone(spark, folder, tmp_path):
    d, out = sf_dir(folder), str(tmp_path)
    found = store_changes.erase_customer_data(spark, d, out)
    assert_same(found, duck(d), ERASE_CUSTOMER_DATA_SQL)
    ids = [r.customer_id for r in found.collect()]
    before, after = read_store(spark, d), read_store(spark, d, out)
    for name, columns in PERSONAL.items():
        rows = after.table(name).where(F.col("customer_id").isin(ids))
        assert rows.count() and all(rows.where(F.col(c).isNotNull()).isEmpty() for c in columns)
        kept = [c for c in after.table(name).columns if c not in [*columns, "first_name", "last_name", "email", "is_active"]]
        assert after.table(name).select(kept).exceptAll(before.table(name).select(kept)).isEmpty()
    # Erased rows break no rule that they did not break before.
    broken = quality.validate_store(after).where("table_name = 'customers'")
    assert broken.join(found, F.col("row_id") == F.col("customer_id"), "left_semi").isEmpty()


def test_whole_rows_travel_once(spark):
    rows = spark.range(100).select("id", F.lit("text").alias("a"))
    changes = compare_versions.table_changes(rows, rows.withColumn("a", F.lit("new")))
    assert changes.count() == 100
    plan = changes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count(" Exchange hashpartitioning") == 2
