"""Approximate analytics within their stated error, and the learned models' quality."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.operators import sketches
from storeline.sources.tables import read_table
from tests.util import assert_same, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyers_estimate_within_five_percent(spark, folder):
    d = sf_dir(folder)
    exact = dict(duck(d).execute("""
        SELECT l.product_id, count(DISTINCT o.customer_id) FROM order_items l
        JOIN shop_orders o ON o.order_id = l.order_id
        WHERE l.product_id IS NOT NULL AND o.customer_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.product_id: r.buyers_estimate for r in jobs.approx_buyers_per_product(spark, d).collect()}
    assert set(got) == set(exact)
    ok = sum(abs(got[p] - exact[p]) <= 0.05 * exact[p] + 1 for p in exact)
    assert ok >= 0.99 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_distinct_customers(spark, folder):
    d = sf_dir(folder)
    exact = {r[0]: (r[1], r[2]) for r in duck(d).execute("""
        SELECT order_date::DATE, count(*), count(DISTINCT customer_id) FROM shop_orders
        WHERE order_date IS NOT NULL GROUP BY 1""").fetchall()}
    got = jobs.approx_daily_distinct_customers(spark, d).collect()
    assert len(got) == len(exact)
    ok = 0
    for r in got:
        orders, customers = exact[r.order_day]
        assert r.orders == orders
        ok += abs(r.customers_estimate - customers) <= 0.05 * customers + 1
    assert ok >= 0.99 * len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    d = sf_dir(folder)
    con = duck(d)
    months = {}
    for month, total in con.execute("""
            SELECT date_trunc('month', order_date)::DATE, total_amount FROM shop_orders
            WHERE order_date IS NOT NULL AND total_amount IS NOT NULL""").fetchall():
        months.setdefault(month, []).append(total)
    got = jobs.approx_order_value_quantiles(spark, d).collect()
    assert len(got) == len(months)
    for r in got:
        values = sorted(months[r.order_month])
        n = len(values)
        assert r.orders == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1, (r.order_month, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_heavy_hitters_exact(spark, folder):
    d = sf_dir(folder)
    assert_same(jobs.approx_heavy_hitter_products(spark, d), duck(d),
                sketches.APPROX_HEAVY_HITTER_PRODUCTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_rating_model_quality(spark, folder):
    d = sf_dir(folder)
    p = jobs.review_rating_model(spark, d).toPandas()
    usable = duck(d).execute("""
        SELECT count(*) FROM reviews WHERE rating BETWEEN 1 AND 5 AND review_id % 5 = 0
          AND regexp_matches(review_text, '\\S')""").fetchall()[0][0]
    assert len(p) == usable
    accuracy = (p.rating == p.predicted_rating).mean()
    majority = p.rating.value_counts(normalize=True).max()
    assert accuracy >= 0.6 and accuracy > majority + 0.1
    assert p.predicted_rating.nunique() >= 3
    assert p.predicted_rating.between(1, 5).all()


def test_customer_segments_cover_every_customer(spark):
    d = sf_dir("sf0.01")
    seg = jobs.customer_segments(spark, d)
    assert seg.count() == read_table(spark, d, "customers").count()
    by_segment = {r.segment: r.m for r in seg.groupBy("segment")
                  .agg(F.avg(F.col("monetary").cast("double")).alias("m")).collect()}
    assert sorted(by_segment) == list(range(5))
    assert [by_segment[i] for i in range(5)] == sorted(by_segment.values())


def test_recommendations_exclude_owned_and_rank(spark):
    d = sf_dir("sf0.01")
    rec = jobs.product_recommendations(spark, d)
    owned = (read_table(spark, d, "order_items").join(read_table(spark, d, "shop_orders"), "order_id")
             .select("customer_id", "product_id").distinct())
    assert rec.join(owned, ["customer_id", "product_id"]).count() == 0
    assert rec.where("rank < 1 OR rank > 10").count() == 0
    assert rec.groupBy("customer_id", "rank").count().where("count > 1").count() == 0
