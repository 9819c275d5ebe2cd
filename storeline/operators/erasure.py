"""Erasing personal data of customers whose orders or reviews must stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

# What a customer's rows say about the person, by table. Names and email are required and get stand-ins instead.
PERSONAL = {
    "customers": ["phone", "address", "city", "state", "zip_code"],
    "shop_orders": ["ship_address", "ship_city", "ship_state", "ship_zip", "notes"],
    "reviews": ["review_text"],
}


def customers_to_erase(deletes: DataFrame) -> DataFrame:
    """(customer_id) of the delete requests that were refused because of orders or reviews."""
    return deletes.where("outcome in ('has_orders', 'has_reviews')").select("customer_id").distinct()


def without_personal_data(table: DataFrame, name: str, erased: DataFrame) -> DataFrame:
    """``table`` with the personal columns of the ``erased`` customers NULL and everything else as it was.

    A customer's row also turns inactive and is named by its id, which keeps
    emails unique and within the rules.
    """
    gone = F.col("_erased").isNotNull()
    marked = table.join(erased.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left")
    values = {column: F.when(~gone, F.col(column)) for column in PERSONAL[name]}
    if name == "customers":
        stand_ins = {"first_name": F.lit("Erased"), "last_name": F.lit("Customer"), "is_active": F.lit(False),
                     "email": F.concat(F.lit("erased-"), F.col("customer_id").cast("string"), F.lit("@erased.invalid"))}
        values |= {column: F.when(gone, value).otherwise(F.col(column)) for column, value in stand_ins.items()}
    return marked.withColumns(values).select(*table.columns)


def cleared_rows(table: DataFrame, name: str, erased: DataFrame) -> DataFrame:
    """(customer_id, <name>): rows of each erased customer that held personal data."""
    held = reduce(lambda a, b: a | b, (F.col(column).isNotNull() for column in PERSONAL[name]))
    return (table.where(held).join(erased, "customer_id", "left_semi")
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)))


ERASE_CUSTOMER_DATA_SQL = """
WITH e AS (SELECT DISTINCT r.customer_id FROM removal_requests r JOIN customers c ON c.customer_id = r.customer_id
           WHERE lower(rtrim(r.action)) = 'delete_customer'
             AND (r.customer_id IN (SELECT customer_id FROM shop_orders) OR r.customer_id IN (SELECT customer_id FROM reviews)))
SELECT customer_id,
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = e.customer_id
          AND coalesce(ship_address, ship_city, ship_state, ship_zip, notes) IS NOT NULL)::BIGINT AS orders_cleared,
       (SELECT count(*) FROM reviews v WHERE v.customer_id = e.customer_id AND review_text IS NOT NULL)::BIGINT
         AS reviews_cleared
FROM e
"""
