"""Looking up the orders of a few customers without reading the order tables.

Reports over all customers scan whole tables. A customer service desk asks for
a handful at a time, so their orders and lines are stored once more, sorted by
customer, with Parquet Bloom filters on the customer's id. A lookup then skips
every row group that can't hold one of the customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from storeline.operators import reports
from storeline.sources.tables import Store

# Small row groups make small reads; Bloom filters pay where ids that are asked for often don't exist.
ROW_GROUP_BYTES = 4 << 20


def _write_by_customer(table: DataFrame, path: str, row_group_bytes: int) -> None:
    (table.repartitionByRange("customer_id").sortWithinPartitions("customer_id").write.mode("overwrite")
     .option("parquet.block.size", row_group_bytes).option("parquet.bloom.filter.enabled#customer_id", "true").parquet(path))


def write_order_lookup(store: Store, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store all order lines of the history report, and all orders, so that a few customers' rows are found fast."""
    history = reports.customer_order_history(store.customers, store.shop_orders, store.order_items, store.products)
    _write_by_customer(history, f"{path}/history", row_group_bytes)
    orders = store.shop_orders.where("customer_id is not null").select("customer_id", "total_amount")
    _write_by_customer(orders, f"{path}/orders", row_group_bytes)


def _rows_of(spark: SparkSession, path: str, customer_ids: Sequence[int]) -> DataFrame:
    """Rows of these customers. One equality each, because a long IN list only prunes by its range."""
    table = spark.read.parquet(path)
    wanted = F.lit(False)
    for customer_id in customer_ids:
        wanted = wanted | (F.col("customer_id") == customer_id)
    return table.where(wanted)


def order_history_of(spark: SparkSession, path: str, customer_ids: Sequence[int]) -> DataFrame:
    """The customers' order lines, newest order first, as the history report lists them."""
    return _rows_of(spark, f"{path}/history", customer_ids).orderBy(
        F.col("customer_id"), F.col("order_date").desc_nulls_last(), F.col("order_id").desc(), F.col("order_item_id"))


def order_totals_of(spark: SparkSession, path: str, customer_ids: Sequence[int]) -> DataFrame:
    """Order count and spend of each of the customers, zeros for those without orders."""
    asked = spark.createDataFrame([(i,) for i in customer_ids], "customer_id long")
    return reports.customer_order_totals(asked, _rows_of(spark, f"{path}/orders", customer_ids))
