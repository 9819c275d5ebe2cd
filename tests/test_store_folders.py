"""Reading a store back after change jobs, and rows and totals at the edge of what tables hold."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storeline.functions.timefmt import hour_start
from storeline.operators import allocation
from storeline.operators.inserts import insert_rows
from storeline.plans import store_changes
from storeline.sources.tables import read_store, read_table, write_store
from tests.util import sf_dir

NOW = dt.datetime(2026, 12, 1, 12)


def test_next_job_reads_the_changed_store(spark, tmp_path):
    base, out, whole = sf_dir("odd"), str(tmp_path / "changes"), str(tmp_path / "store")
    placed = store_changes.place_orders(spark, base, out).where("outcome = 'placed'").count()
    before, after = read_store(spark, base), read_store(spark, base, out)
    assert placed > 0
    assert after.shop_orders.count() == before.shop_orders.count() + placed
    assert after.order_items.count() == before.order_items.count() + placed
    assert after.customers.count() == before.customers.count()
    write_store(after, whole)
    read_table(spark, base, "order_requests").write.parquet(f"{whole}/order_requests.parquet")
    again = store_changes.place_orders(spark, whole, str(tmp_path / "again"))
    first_new = again.agg(F.min("new_order_id")).first()[0]
    assert first_new > read_table(spark, whole, "shop_orders").agg(F.max("order_id")).first()[0]
    left = {r[0]: r[1] for r in after.products.select("product_id", "stock_qty").collect()}
    taken = again.where("outcome = 'placed'").join(read_table(spark, base, "order_requests"), "request_id")
    for product, units in taken.dropDuplicates(["request_id"]).groupBy("product_id").agg(F.sum("quantity")).collect():
        assert units <= left[product]


def test_rows_without_a_sort_value_are_inserted_first(spark):
    store = read_store(spark, sf_dir("odd"))
    customer = store.customers.where("customer_id is not null").first().customer_id
    product = store.products.where("product_id is not null").first().product_id
    rows = spark.createDataFrame([(product, customer, 5, NOW), (product, customer, 4, None)],
                                 "product_id long, customer_id long, rating int, review_date timestamp_ntz")
    result = insert_rows(store, "reviews", rows, NOW, order_by=["review_date"])
    checked = result.checked.orderBy("review_id").collect()
    assert [r.rating for r in checked] == [4, 5]
    assert checked[1].review_id == checked[0].review_id + 1


def test_an_oversized_total_refuses_one_request_only(spark):
    products = spark.createDataFrame(
        [(1, "Lamp", Decimal("90000.00"), 2_000_000, True)],
        "product_id long, product_name string, price decimal(10,2), stock_qty int, is_active boolean")
    customers = spark.createDataFrame([(7,)], "customer_id long")
    requests = spark.createDataFrame([(1, NOW, 7, 1, 1_500_000), (2, NOW, 7, 1, 2)],
                                     "request_id long, request_ts timestamp_ntz, customer_id long, product_id long,"
                                     " quantity int")
    decided = allocation.decide_order_requests(requests, products, customers)
    got = {r.request_id: (r.outcome, r.total_amount) for r in decided.collect()}
    assert got == {1: ("invalid_quantity", None), 2: ("placed", Decimal("180000.00"))}


def test_hours_keep_their_clock_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # Half past two does not exist there on this day.
        rows = spark.createDataFrame([("2026-03-08 02:30:00",)], "at string").select(
            hour_start(F.col("at").cast("timestamp_ntz")).alias("hour"))
        assert dict(rows.dtypes) == {"hour": "timestamp_ntz"}
        assert rows.select(F.col("hour").cast("string")).first()[0] == "2026-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
