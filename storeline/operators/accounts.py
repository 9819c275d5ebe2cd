"""Merging customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storeline.functions.text import fold_key


def accounts_to_merge(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_customer_id) for every account whose email an account with a smaller id has.

    Emails compare without case and trailing spaces; a missing or blank one
    matches nobody. Emails are counted before the join, so only shared ones
    reach it.
    """
    accounts = (customers.where("customer_id is not null").select("customer_id", fold_key(F.col("email")).alias("_email"))
                .where("_email != ''"))
    shared = (accounts.groupBy("_email").agg(F.min("customer_id").alias("_kept"), F.max("customer_id").alias("_last"))
              .where("_kept < _last"))
    return (accounts.join(shared, "_email").where("customer_id > _kept")
            .groupBy("customer_id").agg(F.min("_kept").alias("kept_customer_id")))


def rows_moved(merges: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """(customer_id, ``name``): rows of ``table`` that name a merged account."""
    return (table.join(merges.select("customer_id"), "customer_id", "left_semi")
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)))


def merge_counts(merges: DataFrame, shop_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per merged account: the account kept and how many orders and reviews move to it."""
    return (merges.join(rows_moved(merges, shop_orders, "orders_moved"), "customer_id", "left")
            .join(rows_moved(merges, reviews, "reviews_moved"), "customer_id", "left")
            .fillna(0, ["orders_moved", "reviews_moved"]))


def with_kept_customers(table: DataFrame, merges: DataFrame) -> DataFrame:
    """``table`` with the kept account's id wherever a merged one stood."""
    return (table.join(merges, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id")).select(*table.columns))


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH e AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(rtrim(email))) AS kept
           FROM customers WHERE rtrim(email) <> ''),
m AS (SELECT customer_id, min(kept) AS kept_customer_id FROM e WHERE customer_id > kept GROUP BY customer_id)
SELECT customer_id, kept_customer_id,
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = m.customer_id)::BIGINT AS orders_moved,
       (SELECT count(*) FROM reviews r WHERE r.customer_id = m.customer_id)::BIGINT AS reviews_moved
FROM m
"""
