"""Dealing order lines to tasks."""

from pyspark.sql import functions as F

from storeline.operators import changes, dedupe


def test_tasks_follow_the_number_of_lines(spark):
    lines = spark.range(1_000).select(F.col("id").alias("order_item_id"), (F.col("id") % 300).alias("order_id"))
    dealt = dedupe.deal_lines(lines, "order_id", task_lines=50, many_lines=200)
    held = dealt.groupBy(F.spark_partition_id()).count().agg(F.count(F.lit(1)), F.max("count")).first()
    assert held[0] > 12 and held[1] < 200


def test_a_join_has_tasks_for_the_stored_table(spark):
    few, stored = spark.range(600).withColumnRenamed("id", "order_id"), spark.range(1_000)
    dealt = dedupe.deal_for_join(few, stored, "order_id", task_lines=25, many_lines=200)
    assert dealt.rdd.getNumPartitions() >= 40 and dealt.count() == 600
    assert dedupe.deal_for_join(few, stored, "order_id", many_lines=2_000) is few


def test_lines_of_touched_orders_stay_dealt(spark):
    lines = spark.createDataFrame([(1, 1, 2, "3.00", "0.00"), (1, 1, 2, "3.00", "0.00"), (2, 2, 1, "5.00", "0.00")],
                                  "order_item_id long, order_id long, quantity int, unit_price string, discount string")
    lines = lines.withColumns({c: F.col(c).cast("decimal(10,2)") for c in ("unit_price", "discount")})
    totals = changes.refreshed_totals(lines.where("order_item_id = 1").distinct(), lines)
    assert [(r.order_id, float(r.total_amount)) for r in totals.collect()] == [(1, 12.0)]
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Join") < plan.index("Repartition")
