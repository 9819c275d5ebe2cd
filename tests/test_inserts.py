"""Generic inserts: defaults, consecutive ids, validation against stored rows, all-or-nothing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.operators.ingest import INSERT_LINES_BY_ORDER_SQL
from storeline.operators.inserts import apply_defaults, insert_rows
from storeline.sources.tables import read_store
from tests.util import assert_same, duck, sf_dir

NOW = dt.datetime(2026, 12, 2, 9, 30)


def test_defaults_fill_only_omitted_columns(spark):
    # Made-up rows for the test.
    rows = spark.createDataFrame([(1, 2, 3, 4, Decimal("1.00"), None)],
                                 "order_item_id long, order_id long, product_id long, quantity int, "
                                 "unit_price decimal(10,2), discount decimal(5,2)")
    kept = apply_defaults(rows, "order_items", NOW).first()
    assert kept.discount is None
    filled = apply_defaults(rows.drop("discount"), "order_items", NOW).first()
    assert filled.discount == Decimal("0.00")
    order = apply_defaults(spark.createDataFrame([(5,)], "customer_id long"), "shop_orders", NOW).first()
    assert (order.status, order.total_amount, order.order_date) == ("Pending", Decimal("0.00"), NOW)


def test_valid_reviews_get_consecutive_ids(spark):
    store = read_store(spark, sf_dir("sf0.01"))
    top = store.reviews.agg(F.max("review_id")).first()[0]
    pair = store.order_items.join(store.shop_orders, "order_id").select("product_id", "customer_id").first()
    # Made-up reviews for the test, on a product and customer that exist.
    rows = spark.createDataFrame([(1, pair.product_id, pair.customer_id, 5), (2, pair.product_id,
                                  pair.customer_id, 4)], "seq long, product_id long, customer_id long, rating int")
    result = insert_rows(store, "reviews", rows.withColumn("review_id", F.lit(None).cast("long")), NOW,
                         order_by=["seq"])
    assert result.accepted
    new = result.store.reviews.where(F.col("review_id") > top).orderBy("review_id").collect()
    assert [r.review_id for r in new] == [top + 1, top + 2]
    assert [r.rating for r in new] == [5, 4] and all(r.review_date == NOW for r in new)


def test_one_bad_row_refuses_the_batch(spark):
    store = read_store(spark, sf_dir("sf0.01"))
    pair = store.order_items.join(store.shop_orders, "order_id").select("product_id", "customer_id").first()
    # Made-up reviews for the test: the second names an unknown customer and an invalid rating.
    rows = spark.createDataFrame([(1, pair.product_id, pair.customer_id, 5), (2, pair.product_id, -5, 6)],
                                 "seq long, product_id long, customer_id long, rating int")
    result = insert_rows(store, "reviews", rows.withColumn("review_id", F.lit(None).cast("long")), NOW,
                         order_by=["seq"])
    assert not result.accepted
    assert result.store.reviews is store.reviews
    bad = {r.rating: r.violations for r in result.checked.collect()}
    assert bad[5] == [] and bad[6] == ["fk:customer_id", "rating_range"]


def test_line_insert_refreshes_order_total(spark):
    store = read_store(spark, sf_dir("sf0.01"))
    order = store.shop_orders.where("total_amount IS NOT NULL").orderBy("order_id").first()
    product = store.products.orderBy("product_id").first()
    # A made-up order line for the test.
    rows = spark.createDataFrame([(1, order.order_id, product.product_id, 2, Decimal("10.00"))],
                                 "seq long, order_id long, product_id long, quantity int, unit_price decimal(10,2)")
    result = insert_rows(store, "order_items", rows.withColumn("order_item_id", F.lit(None).cast("long")),
                         NOW, order_by=["seq"])
    assert result.accepted
    lines = result.store.order_items.where(F.col("order_id") == order.order_id).dropDuplicates(["order_item_id"])
    expected = lines.select(F.round(F.sum(F.col("quantity") * F.col("unit_price")
                                          * (1 - F.col("discount") / 100)), 2)).first()[0]
    new_total = result.store.shop_orders.where(F.col("order_id") == order.order_id).first().total_amount
    assert new_total == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_one_bad_line_refuses_its_order(spark, folder):
    assert_same(jobs.insert_lines_by_order(spark, sf_dir(folder)), duck(sf_dir(folder)), INSERT_LINES_BY_ORDER_SQL)


def test_a_key_that_is_taken_refuses_the_batch(spark):
    store = read_store(spark, sf_dir("sf0.01"))
    taken = store.customers.where("customer_id is not null and email is not null").orderBy("customer_id").first()
    # Made-up customers for the test: one repeats a stored id, one a stored address in capitals, one has no id.
    rows = spark.createDataFrame([(taken.customer_id, "A", "B", "a@new.example"), (-1, "C", "D", taken.email.upper()),
                                  (None, "E", "F", "e@new.example"), (-2, "G", "H", "g@new.example")],
                                 "customer_id long, first_name string, last_name string, email string")
    result = insert_rows(store, "customers", rows, NOW)
    assert not result.accepted
    assert {r.first_name: r.violations for r in result.checked.collect()} == {
        "A": ["unique:customer_id"], "C": ["unique:email"], "E": ["not_null:customer_id"], "G": []}
