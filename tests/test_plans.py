"""Physical plans: no cartesian products, nested-loop joins or row-at-a-time Python UDFs."""

import pytest

from storeline import jobs
from tests.util import sf_dir

BATCH_JOBS = [
    "customer_order_summary", "product_sales_performance", "product_sales_performance_compat",
    "order_detail_report", "customer_order_history", "customer_order_totals", "category_hierarchy",
    "discounted_price", "category_revenue", "customer_tier", "tier_counts", "tier_by_year",
    "running_customer_spend", "check_not_null", "check_type_bounds", "check_row_rules",
    "check_unique_keys", "check_foreign_keys", "validate_item_batch", "daily_sales",
    "monthly_category_sales", "top_products_by_category", "order_status_funnel", "stock_cover_days",
    "price_drift_lines", "discount_impact", "monthly_revenue_growth", "customer_rfm", "cohort_retention",
    "unverified_reviews", "review_summary_by_product", "repeat_reviews", "products_bought_together",
    "similar_products", "late_arrivals", "order_total_drift", "approx_buyers_per_product",
    "approx_order_value_quantiles", "approx_heavy_hitter_products", "approx_daily_distinct_customers",
    "stock_reorder_suggestions",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_pairwise_join_or_row_udf(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan], plan


@pytest.mark.parametrize("name", ["order_detail_report", "customer_tier", "category_revenue"])
def test_scans_read_only_needed_columns(spark, name):
    plan = getattr(jobs, name)(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan
    assert "notes" not in plan and "ship_address" not in plan and "description" not in plan
