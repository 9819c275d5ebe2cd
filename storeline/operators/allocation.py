"""Placing single-product orders against limited stock."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from storeline.operators.dedupe import first_copies
from storeline.operators.fold import ordered_stock_fold
from storeline.operators.ids import id_bucket, next_id, number_consecutively, time_bucket
from storeline.schema import MONEY, PERCENT

# The most that an order total of two decimals and ten digits holds.
LARGEST_TOTAL = Decimal("99999999.99")


def _order(by_arrival: bool = False) -> list[Column]:
    """Decision order: request_ts then request_id, or request_id alone (arrival order)."""
    return [F.col("request_id")] if by_arrival else [F.col("request_ts"), F.col("request_id")]


def _bucket(by_arrival: bool) -> Column:
    return id_bucket(F.col("request_id")) if by_arrival else time_bucket(F.col("request_ts"))


def classify_order_requests(order_requests: DataFrame, products: DataFrame,
                            customers: DataFrame) -> DataFrame:
    """Settle what needs no running stock: one row per distinct request.

    ``outcome`` is product_unavailable (unknown, not active or no price),
    invalid_quantity (NULL, <= 0, or worth more than an order total can hold)
    or unknown_customer, first that applies,
    and NULL for requests that still need a stock decision. Adds the
    product's ``product_name``, ``price`` and ``stock_qty``.
    """
    prods = products.select("product_id", "product_name", "price", "stock_qty",
                            F.col("is_active").alias("_active"), F.lit(True).alias("_pknown"))
    requests = first_copies(order_requests)
    wanted = requests.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    custs = (customers.join(wanted, "customer_id", "left_semi")
             .select("customer_id", F.lit(True).alias("_cknown")).distinct())
    d = requests.join(prods, "product_id", "left").join(custs, "customer_id", "left")
    c = F.col
    pre = (F.when(c("product_id").isNull() | c("_pknown").isNull()
                  | ~F.coalesce(c("_active"), F.lit(False)) | c("price").isNull(), "product_unavailable")
           .when(c("quantity").isNull() | (c("quantity") <= 0)
                 | (c("price") * c("quantity") > LARGEST_TOTAL), "invalid_quantity")
           .when(c("customer_id").isNull() | c("_cknown").isNull(), "unknown_customer"))
    return d.withColumn("outcome", pre).drop("_active", "_pknown", "_cknown")


def with_order_total(decisions: DataFrame) -> DataFrame:
    """total_amount = price x quantity for placed requests, else NULL."""
    return decisions.withColumn("total_amount", F.when(
        F.col("outcome") == "placed",
        (F.col("price") * F.col("quantity").cast("decimal(10,0)")).cast(MONEY)))


def decide_order_requests(order_requests: DataFrame, products: DataFrame, customers: DataFrame,
                          chunk_seconds: int = 3600, by_arrival: bool = False) -> DataFrame:
    """Outcome per distinct request, deciding requests in (request_ts, request_id) order.

    First that applies: product_unavailable (unknown, not active or no
    price), invalid_quantity (NULL, <= 0 or too large a total), unknown_customer,
    insufficient_stock (more than the stock left, or no stock figure), else
    placed. A refusal uses no stock. Requests that can be settled without the
    running stock are settled by joins; only the rest enter the ordered fold.
    A request above the product's starting stock can never be placed, so it
    is refused before the fold. ``by_arrival`` decides in request_id order
    instead, as a stream does.
    Adds ``price``, ``product_name``, ``total_amount`` and ``stock_after``.
    """
    c = F.col
    d = classify_order_requests(order_requests, products, customers)
    d = d.withColumn("outcome", F.when(
        c("outcome").isNull() & (c("stock_qty").isNull() | (c("quantity") > c("stock_qty"))),
        "insufficient_stock").otherwise(c("outcome")))
    settled = d.where(c("outcome").isNotNull()).withColumn("stock_after", F.lit(None).cast("int"))
    stocks = products.where(c("stock_qty").isNotNull()).select("product_id", c("stock_qty").alias("stock"))
    if by_arrival:
        folded = ordered_stock_fold(d.where(c("outcome").isNull()), stocks, key="product_id",
                                    amount="quantity", ts="request_id",
                                    chunk=id_bucket(c("request_id"), 4096))
    else:
        folded = ordered_stock_fold(d.where(c("outcome").isNull()), stocks, key="product_id",
                                    amount="quantity", chunk_seconds=chunk_seconds)
    folded = (folded.withColumn("outcome", F.when(c("accepted"), "placed").otherwise("insufficient_stock"))
              .drop("accepted"))
    return with_order_total(settled.unionByName(folded))


def number_placed_orders(decisions: DataFrame, first_order_id: Column | int,
                         first_item_id: Column | int, by_arrival: bool = False) -> DataFrame:
    """Give placed requests consecutive order ids (and line ids) in decision order.

    Other outcomes get NULL ids. Numbering is bucketed by request hour, so no
    single task numbers the whole batch.
    """
    placed = decisions.where(F.col("outcome") == "placed")
    numbered = number_consecutively(placed, "_rank", _order(by_arrival), _bucket(by_arrival), 0)
    first_order = first_order_id if isinstance(first_order_id, Column) else F.lit(first_order_id)
    first_item = first_item_id if isinstance(first_item_id, Column) else F.lit(first_item_id)
    numbered = (numbered.withColumn("new_order_id", (first_order + F.col("_rank")).cast("long"))
                .withColumn("new_order_item_id", (first_item + F.col("_rank")).cast("long"))
                .drop("_rank"))
    others = (decisions.where(F.col("outcome") != "placed")
              .withColumn("new_order_id", F.lit(None).cast("long"))
              .withColumn("new_order_item_id", F.lit(None).cast("long")))
    return numbered.unionByName(others)


def place_orders(order_requests: DataFrame, products: DataFrame, customers: DataFrame,
                 shop_orders: DataFrame, order_items: DataFrame,
                 chunk_seconds: int = 3600) -> DataFrame:
    """Decide and number a batch of order requests (one row per distinct request_id)."""
    decisions = decide_order_requests(order_requests, products, customers, chunk_seconds)
    return number_placed_orders(decisions, next_id(shop_orders, "order_id"),
                                next_id(order_items, "order_item_id"))


def placement_outcomes(decisions: DataFrame) -> DataFrame:
    return decisions.select("request_id", "outcome", "new_order_id", "total_amount", "stock_after")


def placed_orders(decisions: DataFrame) -> DataFrame:
    """New shop_orders rows: Pending, dated at the request, no shipping details."""
    none = F.lit(None).cast("string")
    return (decisions.where(F.col("outcome") == "placed")
            .select(F.col("new_order_id").alias("order_id"), "customer_id",
                    F.col("request_ts").alias("order_date"), F.lit("Pending").alias("status"),
                    "total_amount", none.alias("ship_address"), none.alias("ship_city"),
                    none.alias("ship_state"), none.alias("ship_zip"), none.alias("notes")))


def placed_lines(decisions: DataFrame) -> DataFrame:
    """New order_items rows: one line per placed order, at catalog price, no discount."""
    return (decisions.where(F.col("outcome") == "placed")
            .select(F.col("new_order_item_id").alias("order_item_id"),
                    F.col("new_order_id").alias("order_id"), "product_id", "quantity",
                    F.col("price").alias("unit_price"),
                    F.lit(Decimal("0.00")).cast(PERCENT).alias("discount")))


def request_outcome_summary(decisions: DataFrame) -> DataFrame:
    """Requests, units and value per request day and outcome."""
    placed = F.col("outcome") == "placed"
    return (decisions.groupBy(F.to_date("request_ts").alias("request_day"), "outcome")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum(F.when(placed, F.col("quantity"))), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum(F.when(placed, F.col("total_amount"))), F.lit(0))
                 .cast("decimal(38,2)").alias("revenue")))
