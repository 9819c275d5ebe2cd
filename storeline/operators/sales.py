"""Sales analytics over orders and their lines: days, months, categories, stock cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from storeline.functions.money import gross_amount, line_amount, wide_sum, zero_money
from storeline.functions.status import is_booked, is_cancelled, status_key
from storeline.functions.timefmt import ntz
from storeline.operators.dedupe import distinct_lines
from storeline.operators.pricing import booked_orders
from storeline.schema import EXACT_AMOUNT, WIDE_MONEY

_BOOKED_SQL = "status IS NOT NULL AND lower(rtrim(status)) <> 'cancelled'"


def daily_sales(shop_orders: DataFrame) -> DataFrame:
    """Orders, cancellations, distinct buyers and booked value per calendar day."""
    booked_total = F.sum(F.when(is_booked(F.col("status")), F.col("total_amount")))
    return (shop_orders.where(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(is_cancelled(F.col("status"))).alias("cancelled_orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.coalesce(booked_total.cast(WIDE_MONEY), zero_money()).alias("booked_total")))


DAILY_SALES_SQL = f"""
SELECT order_date::DATE AS order_day, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'cancelled')::BIGINT AS cancelled_orders,
       count(DISTINCT customer_id)::BIGINT AS customers,
       coalesce(sum(total_amount) FILTER (WHERE {_BOOKED_SQL}), 0)::DECIMAL(38,2) AS booked_total
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def monthly_category_sales(shop_orders: DataFrame, order_items: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Units and gross revenue of booked orders per month and product category.

    Lines are summed per (month, product) before the products join, so the
    hot product enters that join pre-aggregated.
    """
    orders = (booked_orders(shop_orders).where(F.col("order_date").isNotNull())
              .select("order_id", F.trunc(F.to_date("order_date"), "month").alias("order_month")))
    per_product = (distinct_lines(order_items, cluster_by="order_id").join(orders, "order_id")
                   .groupBy("order_month", "product_id")
                   .agg(F.sum("quantity").alias("units"),
                        F.sum(gross_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue")))
    return (per_product.join(products.select("product_id", "category_id"), "product_id")
            .groupBy("order_month", "category_id")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum("revenue").cast(WIDE_MONEY), zero_money()).alias("revenue")))


MONTHLY_CATEGORY_SALES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT date_trunc('month', o.order_date)::DATE AS order_month, p.category_id,
       coalesce(sum(l.quantity), 0)::BIGINT AS units,
       coalesce(sum(l.quantity * l.unit_price), 0)::DECIMAL(38,2) AS revenue
FROM lines l JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
WHERE o.order_date IS NOT NULL AND o.status IS NOT NULL AND lower(rtrim(o.status)) <> 'cancelled'
GROUP BY 1, 2
"""


def product_revenue_all_statuses(order_items: DataFrame) -> DataFrame:
    return (distinct_lines(order_items).where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.sum(gross_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue")))


def top_products_by_category(products: DataFrame, order_items: DataFrame, k: int = 10) -> DataFrame:
    """The k products of each category with the highest gross line revenue.

    ``row_number() <= k`` lets Spark keep only each partition's top k per
    category before the window's shuffle.
    """
    ranked = (products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")
              .join(product_revenue_all_statuses(order_items), "product_id", "left")
              .withColumn("revenue", F.coalesce(F.col("revenue").cast(WIDE_MONEY), zero_money()))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("category_id").orderBy(F.desc("revenue"), "product_id"))))
    return ranked.where(F.col("rank") <= k).select("category_id", F.col("rank").cast("int"),
                                                   "product_id", "revenue")


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
rev AS (SELECT product_id, sum(quantity * unit_price) AS revenue FROM lines GROUP BY product_id),
r AS (SELECT p.category_id, p.product_id, coalesce(rev.revenue, 0)::DECIMAL(38,2) AS revenue,
             row_number() OVER (PARTITION BY p.category_id ORDER BY coalesce(rev.revenue, 0) DESC,
                                p.product_id) AS rank
      FROM products p LEFT JOIN rev ON rev.product_id = p.product_id
      WHERE p.category_id IS NOT NULL)
SELECT category_id, rank::INT AS rank, product_id, revenue FROM r WHERE rank <= 10
"""


def order_status_funnel(shop_orders: DataFrame) -> DataFrame:
    """Orders and stored value per month and normalised status."""
    return (shop_orders
            .groupBy(F.trunc(F.to_date("order_date"), "month").alias("order_month"),
                     status_key(F.col("status")).alias("status_key"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(wide_sum(F.col("total_amount")), zero_money()).alias("total")))


ORDER_STATUS_FUNNEL_SQL = """
SELECT date_trunc('month', order_date)::DATE AS order_month, lower(rtrim(status)) AS status_key,
       count(*)::BIGINT AS orders, coalesce(sum(total_amount), 0)::DECIMAL(38,2) AS total
FROM shop_orders GROUP BY 1, 2
"""


def stock_cover_days(products: DataFrame, order_items: DataFrame, shop_orders: DataFrame,
                     window_end: dt.date = dt.date(2026, 12, 1), days: int = 28) -> DataFrame:
    """Days of stock left per product at the sales rate of the ``days`` before ``window_end``."""
    start = window_end - dt.timedelta(days=days)
    recent = (booked_orders(shop_orders)
              .where((F.col("order_date") >= ntz(start)) & (F.col("order_date") < ntz(window_end)))
              .select("order_id"))
    units = (distinct_lines(order_items, cluster_by="order_id").join(recent, "order_id", "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("units_28d")))
    rate = F.col("units_28d") / F.lit(float(days))
    return (products.select("product_id", "stock_qty").join(units, "product_id", "left")
            .withColumn("units_28d", F.coalesce("units_28d", F.lit(0)).cast("long"))
            .select("product_id", "stock_qty", "units_28d",
                    F.when(rate > 0, F.col("stock_qty") / rate).cast("double").alias("cover_days")))


STOCK_COVER_DAYS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
u AS (SELECT l.product_id, sum(l.quantity) AS units FROM lines l JOIN shop_orders o ON o.order_id = l.order_id
      WHERE o.order_date >= TIMESTAMP '2026-11-03' AND o.order_date < TIMESTAMP '2026-12-01'
        AND o.status IS NOT NULL AND lower(rtrim(o.status)) <> 'cancelled'
      GROUP BY l.product_id)
SELECT p.product_id, p.stock_qty, coalesce(u.units, 0)::BIGINT AS units_28d,
       CASE WHEN coalesce(u.units, 0) / 28.0 > 0 THEN p.stock_qty / (u.units / 28.0) END::DOUBLE AS cover_days
FROM products p LEFT JOIN u ON u.product_id = p.product_id
"""


def price_drift_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold at a unit price other than the product's current catalog price."""
    return (distinct_lines(order_items).where(F.col("unit_price").isNotNull())
            .join(products.select("product_id", F.col("price").alias("catalog_price"))
                  .where(F.col("catalog_price").isNotNull()), "product_id")
            .where(F.col("unit_price") != F.col("catalog_price"))
            .select("order_item_id", "product_id", "unit_price", "catalog_price",
                    (F.col("unit_price") - F.col("catalog_price")).cast("decimal(11,2)")
                    .alias("difference")))


PRICE_DRIFT_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT l.order_item_id, l.product_id, l.unit_price, p.price AS catalog_price,
       (l.unit_price - p.price)::DECIMAL(11,2) AS difference
FROM lines l JOIN products p ON p.product_id = l.product_id
WHERE l.unit_price IS NOT NULL AND p.price IS NOT NULL AND l.unit_price <> p.price
"""


def discount_impact(order_items: DataFrame) -> DataFrame:
    """Per product: gross and discounted value, discounted lines and lines of unknown discount."""
    lines = distinct_lines(order_items).where(F.col("product_id").isNotNull())
    gross = gross_amount(F.col("quantity"), F.col("unit_price"))
    net = line_amount(F.col("quantity"), F.col("unit_price"), F.col("discount"))
    return (lines.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(gross).cast(WIDE_MONEY), zero_money()).alias("gross"),
                 F.coalesce(F.sum(net), F.lit(0)).cast(EXACT_AMOUNT).alias("net"),
                 F.count_if(F.col("discount") > 0).alias("discounted_lines"),
                 F.count_if(F.col("discount").isNull()).alias("null_discount_lines")))


DISCOUNT_IMPACT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL)
SELECT product_id, count(*)::BIGINT AS lines,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS gross,
       coalesce(sum(quantity * unit_price * (1 - discount * 0.01)), 0)::DECIMAL(38,6) AS net,
       count(*) FILTER (WHERE discount > 0)::BIGINT AS discounted_lines,
       count(*) FILTER (WHERE discount IS NULL)::BIGINT AS null_discount_lines
FROM lines GROUP BY product_id
"""


def monthly_revenue_growth(shop_orders: DataFrame) -> DataFrame:
    """Booked value per month, every month between the first and last, with MoM and YoY change.

    The month series is a few dozen rows, so the unpartitioned lag window runs
    on an already aggregated table.
    """
    monthly = (booked_orders(shop_orders).where(F.col("order_date").isNotNull())
               .groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"))
               .agg(F.sum("total_amount").alias("booked")))
    months = (monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
              .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    by_month = Window.orderBy("month")
    return (months.join(monthly, "month", "left")
            .withColumn("booked", F.coalesce(F.col("booked").cast(WIDE_MONEY), zero_money()))
            .withColumn("prev_month", F.lag("booked", 1).over(by_month))
            .withColumn("prev_year", F.lag("booked", 12).over(by_month))
            .select("month", "booked", "prev_month", "prev_year",
                    (F.col("booked") - F.col("prev_month")).cast(WIDE_MONEY).alias("mom_change"),
                    (F.col("booked") - F.col("prev_year")).cast(WIDE_MONEY).alias("yoy_change")))


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT date_trunc('month', order_date)::DATE AS month, sum(total_amount) AS booked
           FROM shop_orders WHERE order_date IS NOT NULL AND {_BOOKED_SQL} GROUP BY 1),
s AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m),
b AS (SELECT s.month, coalesce(m.booked, 0)::DECIMAL(38,2) AS booked FROM s LEFT JOIN m USING (month))
SELECT month, booked, lag(booked, 1) OVER w AS prev_month, lag(booked, 12) OVER w AS prev_year,
       (booked - lag(booked, 1) OVER w)::DECIMAL(38,2) AS mom_change,
       (booked - lag(booked, 12) OVER w)::DECIMAL(38,2) AS yoy_change
FROM b WINDOW w AS (ORDER BY month)
"""


def stock_reorder_suggestions(products: DataFrame, order_items: DataFrame, shop_orders: DataFrame,
                              window_end: dt.date = dt.date(2026, 12, 1), days: int = 28,
                              cover_target_days: int = 28, lead_days: int = 7) -> DataFrame:
    """Active products whose stock will not last the supplier lead time, with a reorder quantity.

    At the recent sales rate (units over the ``days`` before ``window_end``),
    a product needs reordering when its stock covers fewer than ``lead_days``.
    reorder_qty brings stock up to ``cover_target_days`` of sales after the lead
    time: ceil(rate x (lead_days + cover_target_days)) - stock, at least 1.
    """
    cover = stock_cover_days(products, order_items, shop_orders, window_end, days)
    active = products.where(F.coalesce(F.col("is_active"), F.lit(False))).select("product_id")
    need = F.ceil(F.col("units_28d") * F.lit(float(lead_days + cover_target_days)) / F.lit(float(days)))
    return (cover.join(active, "product_id", "left_semi")
            .where(F.col("cover_days").isNotNull() & (F.col("cover_days") < lead_days))
            .select("product_id", "stock_qty", "units_28d", "cover_days",
                    F.greatest(need - F.col("stock_qty"), F.lit(1)).cast("long").alias("reorder_qty")))


STOCK_REORDER_SUGGESTIONS_SQL = """
WITH c AS (""" + STOCK_COVER_DAYS_SQL + """)
SELECT c.product_id, c.stock_qty, c.units_28d, c.cover_days,
       greatest(ceil(c.units_28d * 35.0 / 28.0) - c.stock_qty, 1)::BIGINT AS reorder_qty
FROM c JOIN products p ON p.product_id = c.product_id
WHERE p.is_active AND c.cover_days IS NOT NULL AND c.cover_days < 7
"""
