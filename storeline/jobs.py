"""Jobs: each query of the store as a function of ``(spark, data_dir)``.

``data_dir`` holds the store's Parquet tables, one ``<table>.parquet`` each.
A job returns a lazy DataFrame. Jobs that change the store also write the
changed tables into a fresh folder under the shared checkpoint root (see
``storeline.session.work_dir``) and return their outcome rows read back from
there, so the expensive decisions are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.operators import (affinity, customers as customer_ops, hierarchy, ingest, pricing, quality,
                                 reports, reviews as review_ops, sales)
from storeline.operators.feeds import late_arrivals as late_arrival_rows, order_status_durations as status_stays
from storeline.learning import models
from storeline.operators import sketches
from storeline.plans import (apply_all, change_batches, compare_versions, sql_interface as sql_surface, store_changes,
                             valid_store)
from storeline.streaming import continuous
from storeline.session import work_dir
from storeline.sources.tables import read_store, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Reports -------------------------------------------------------------------

def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order count, stored spend and latest order date, customers without orders included."""
    return reports.customer_order_summary(_t(spark, data_dir, "customers"),
                                          _t(spark, data_dir, "shop_orders"))


def product_sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product in a known category: units, gross revenue and mean rating, each sale counted once."""
    s = read_store(spark, data_dir)
    return reports.product_sales_performance(s.products, s.categories, s.order_items, s.reviews)


def product_sales_performance_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product report as the store's own view computes it: sales multiplied by the review count."""
    s = read_store(spark, data_dir)
    return reports.product_sales_performance(s.products, s.categories, s.order_items, s.reviews,
                                             multiply_by_reviews=True)


def order_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line with order, customer and product details and its exact discounted amount."""
    s = read_store(spark, data_dir)
    return reports.order_detail_report(s.shop_orders, s.customers, s.order_items, s.products)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's order lines, newest order first, with the stored order total on each line."""
    s = read_store(spark, data_dir)
    return reports.customer_order_history(s.customers, s.shop_orders, s.order_items, s.products)


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every known customer id plus every id that order requests name."""
    ids = (_t(spark, data_dir, "customers").select("customer_id")
           .unionByName(_t(spark, data_dir, "order_requests").select("customer_id")))
    return reports.customer_order_totals(ids, _t(spark, data_dir, "shop_orders"))


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category with its parent's id and name and whether it is top level."""
    return reports.category_hierarchy(_t(spark, data_dir, "categories"))


# Pricing and tiers ---------------------------------------------------------

def discounted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price quote: the product's price less the percentage, rounded to cents."""
    return pricing.discounted_price(_t(spark, data_dir, "price_quotes"),
                                    _t(spark, data_dir, "products"))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue of non-cancelled orders per category, from products directly in it."""
    s = read_store(spark, data_dir)
    return pricing.category_revenue(s.categories, s.products, s.order_items, s.shop_orders)


def customer_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's non-cancelled stored spend and loyalty tier."""
    return pricing.customer_tier(_t(spark, data_dir, "customers"), _t(spark, data_dir, "shop_orders"))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend per loyalty tier, all four tiers listed."""
    return pricing.tier_counts(customer_tier(spark, data_dir))


def tier_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's tier at the end of each year 2023-2026 and whether it changed."""
    return pricing.tier_by_year(_t(spark, data_dir, "customers"), _t(spark, data_dir, "shop_orders"))


def running_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booked order with its customer's cumulative spend and tier at that point."""
    return pricing.running_customer_spend(_t(spark, data_dir, "shop_orders"))


# Integrity checks ----------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the NOT NULL rules."""
    return quality.check_not_null(read_store(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared lengths, in UTF-16 units."""
    return quality.check_type_bounds(read_store(spark, data_dir))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the nine row rules."""
    return quality.check_row_rules(read_store(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sharing a primary key, email, category name or SKU with another row."""
    return quality.check_unique_keys(read_store(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to parents that do not exist, on the seven parent links."""
    return quality.check_foreign_keys(read_store(spark, data_dir))


def validate_item_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming order line with the line rules it breaks and whether it may be inserted."""
    return quality.validate_item_batch(_t(spark, data_dir, "incoming_items"),
                                       _t(spark, data_dir, "shop_orders"),
                                       _t(spark, data_dir, "products"))


# Sales, customer and review analytics ---------------------------------------

def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, cancellations, buyers and booked value per calendar day."""
    return sales.daily_sales(_t(spark, data_dir, "shop_orders"))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and gross revenue of booked orders per month and category."""
    s = read_store(spark, data_dir)
    return sales.monthly_category_sales(s.shop_orders, s.order_items, s.products)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest gross line revenue in each category."""
    return sales.top_products_by_category(_t(spark, data_dir, "products"),
                                          _t(spark, data_dir, "order_items"))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and stored value per month and normalised status."""
    return sales.order_status_funnel(_t(spark, data_dir, "shop_orders"))


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock left per product at the last 28 days' sales rate."""
    s = read_store(spark, data_dir)
    return sales.stock_cover_days(s.products, s.order_items, s.shop_orders)


def price_drift_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines sold at a price other than the current catalog price."""
    return sales.price_drift_lines(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: gross and discounted line value, discounted and unknown-discount lines."""
    return sales.discount_impact(_t(spark, data_dir, "order_items"))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked value per month with month-on-month and year-on-year change."""
    return sales.monthly_revenue_growth(_t(spark, data_dir, "shop_orders"))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every buying customer."""
    return customer_ops.customer_rfm(_t(spark, data_dir, "shop_orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-order month active in each later month."""
    return customer_ops.cohort_retention(_t(spark, data_dir, "shop_orders"))


def unverified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by customers who never ordered the product."""
    s = read_store(spark, data_dir)
    return customer_ops.unverified_reviews(s.reviews, s.shop_orders, s.order_items)


def review_summary_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed product: counts, rating histogram, invalid ratings, mean and reviews with text."""
    return review_ops.review_summary_by_product(_t(spark, data_dir, "reviews"))


def repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who reviewed a product more than once, with first and last rating."""
    return review_ops.repeat_reviews(_t(spark, data_dir, "reviews"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs found together in at least five orders."""
    return affinity.products_bought_together(_t(spark, data_dir, "order_items"))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products with the most similar buyers (exact cosine)."""
    return affinity.similar_products(_t(spark, data_dir, "order_items"),
                                     _t(spark, data_dir, "shop_orders"))


# Category tree ----------------------------------------------------------------

def category_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category's ancestors at every depth, through chains, missing parents and cycles."""
    return hierarchy.category_ancestry(_t(spark, data_dir, "categories"))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's own revenue beside the revenue of its whole subtree."""
    s = read_store(spark, data_dir)
    own = pricing.category_revenue(s.categories, s.products, s.order_items, s.shop_orders)
    return hierarchy.category_revenue_rollup(own, hierarchy.category_ancestry(s.categories))


# Request feeds ------------------------------------------------------------------

def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order requests that arrived after a later-stamped one, and how late they were."""
    return late_arrival_rows(_t(spark, data_dir, "order_requests"))


# Changes: each writes its tables into a fresh folder under the shared root --------

def _change(name: str, fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(spark, data_dir, work_dir(spark, name))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


validate_store = _change("validate_store", store_changes.validate_store)
update_order_status = _change("update_order_status", store_changes.update_order_status)
set_stock_levels = _change("set_stock_levels", store_changes.set_stock_levels)
low_stock_alerts = _change("low_stock_alerts", store_changes.low_stock_alerts)
deduct_stock = _change("deduct_stock", store_changes.deduct_stock)
delete_customers = _change("delete_customers", store_changes.delete_customers)
deactivate_rows = _change("deactivate_rows", store_changes.deactivate_rows)
recompute_order_totals = _change("recompute_order_totals", store_changes.recompute_order_totals)
ingest_order_items = _change("ingest_order_items", store_changes.ingest_order_items)
place_orders = _change("place_orders", store_changes.place_orders)
request_outcome_summary = _change("request_outcome_summary", store_changes.request_outcome_summary)
refresh_customer_summary = _change("refresh_customer_summary", store_changes.refresh_customer_summary)
load_store_snapshot = _change("load_store_snapshot", store_changes.load_store_snapshot)
export_monthly_order_details = _change("export_monthly_order_details",
                                       store_changes.export_monthly_order_details)

run_change_batches = _change("run_change_batches", change_batches.run_change_batches)
compare_store_versions = _change("compare_store_versions", compare_versions.compare_store_versions)
erase_customer_data = _change("erase_customer_data", store_changes.erase_customer_data)


def order_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total differs from the rounded sum of their lines."""
    from storeline.operators.changes import order_total_drift as drift
    return drift(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_items"))


# Streams: each streams its feed from the data folder into a fresh folder --------

def _stream(name: str):
    fn = getattr(continuous, name)

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(spark, data_dir, data_dir, work_dir(spark, name))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


stream_dedupe_order_requests = _stream("stream_dedupe_order_requests")
stream_low_stock_alerts = _stream("stream_low_stock_alerts")
stream_hourly_demand = _stream("stream_hourly_demand")
stream_category_sales = _stream("stream_category_sales")
stream_status_updates = _stream("stream_status_updates")
stream_order_totals = _stream("stream_order_totals")
stream_place_orders = _stream("stream_place_orders")
stream_deduct_stock = _stream("stream_deduct_stock")
stream_ingest_order_items = _stream("stream_ingest_order_items")


# Approximate analytics ----------------------------------------------------------

def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product (HyperLogLog++)."""
    return sketches.approx_buyers_per_product(_t(spark, data_dir, "order_items"),
                                              _t(spark, data_dir, "shop_orders"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact order counts and approximate total quantiles per month."""
    return sketches.approx_order_value_quantiles(_t(spark, data_dir, "shop_orders"))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least one percent of all order lines, with their line counts."""
    return sketches.approx_heavy_hitter_products(_t(spark, data_dir, "order_items"))


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact orders and estimated distinct customers per day."""
    return sketches.approx_daily_distinct_customers(_t(spark, data_dir, "shop_orders"))


# Learned models -------------------------------------------------------------------

def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings predicted from review text for the held-out reviews."""
    return models.review_rating_model(_t(spark, data_dir, "reviews"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural customer segments from recency, frequency, spend, breadth and reviews."""
    s = read_store(spark, data_dir)
    return models.customer_segments(s.customers, s.shop_orders, s.order_items, s.reviews)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended products per customer from item-to-item similarity."""
    s = read_store(spark, data_dir)
    active = s.products.where("is_active").select("product_id").distinct()
    neighbours = affinity.similar_products(s.order_items, s.shop_orders, k=30, eligible=active)
    return models.product_recommendations(s.shop_orders, s.order_items, s.products, s.reviews,
                                          neighbours)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily unit forecasts per product for the next four weeks."""
    s = read_store(spark, data_dir)
    return models.demand_forecast(s.shop_orders, s.order_items, s.products)


# Whole-store jobs -------------------------------------------------------------------

apply_all_requests = _change("apply_all_requests", apply_all.apply_all_requests)
stock_reconciliation = _change("stock_reconciliation", apply_all.stock_reconciliation)


def sql_interface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the SQL views and functions and returns each customer's summary with its SQL tier."""
    return sql_surface.sql_interface(spark, read_store(spark, data_dir))


def sql_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stands behind each customer named for removal: their order lines, order count and total spend."""
    return sql_surface.sql_customer_orders(spark, read_store(spark, data_dir), _t(spark, data_dir, "removal_requests"))


# Added analytics -----------------------------------------------------------------------

def stock_reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products whose stock will not last the supplier lead time, with a reorder quantity."""
    s = read_store(spark, data_dir)
    return sales.stock_reorder_suggestions(s.products, s.order_items, s.shop_orders)


def insert_lines_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of inserting incoming lines order by order, all of an order's lines or none."""
    s = read_store(spark, data_dir)
    return ingest.insert_lines_by_order(_t(spark, data_dir, "incoming_items"), s.order_items, s.shop_orders, s.products)


build_valid_store = _change("build_valid_store", valid_store.build_valid_store)
insert_rows = _change("insert_rows", store_changes.insert_rows)
merge_duplicate_customers = _change("merge_duplicate_customers", store_changes.merge_duplicate_customers)


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders stay in each status, and where they move to."""
    return status_stays(_t(spark, data_dir, "status_updates"), _t(spark, data_dir, "shop_orders"))


def stock_ledger_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opening and closing stock per product from placements and stock settings."""
    return apply_all.stock_ledger_by_day(*[_t(spark, data_dir, name) for name in
                                           ("order_requests", "stock_changes", "products", "customers")])
