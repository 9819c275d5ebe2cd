"""Integrity checks: the store's declared rules, evaluated over whole tables.

Each check returns violations as (table_name, row_id, rule), one row per
distinct triple, where row_id is the row's primary key. A table is scanned
once per check: every rule of the table becomes an array slot, failed slots
are exploded, and only violations reach the final de-duplicating shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from storeline.functions.status import is_valid_status
from storeline.operators.dedupe import deal_for_join, first_copies
from storeline.functions.text import fold_key, utf16_length
from storeline.operators.id_sets import mark_known
from storeline.schema import (ENTITY_TABLES, FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS,
                              REQUIRED_COLUMNS, UNIQUE_TEXT_KEYS)
from storeline.sources.tables import Store


def _flagged(table: str, df: DataFrame, flags: list[tuple[str, Column]]) -> DataFrame:
    """Explode the names of the rules whose flag is true for each row."""
    if not flags:
        return None
    names = F.array(*[F.when(flag, F.lit(rule)) for rule, flag in flags])
    return (df.select(F.col(PRIMARY_KEYS[table]).alias("row_id"),
                      F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_id", "rule"))


def _union(parts: list[DataFrame], distinct: bool = True) -> DataFrame:
    rows = reduce(DataFrame.unionByName, [p for p in parts if p is not None])
    return rows.distinct() if distinct else rows


def not_null_flags(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in [PRIMARY_KEYS[table]] + REQUIRED_COLUMNS[table]]


def length_flags(table: str) -> list[tuple[str, Column]]:
    return [(f"too_long:{c}", utf16_length(F.col(c)) > n) for c, n in MAX_LENGTHS.get(table, {}).items()]


def check_not_null(store: Store, distinct: bool = True) -> DataFrame:
    """NULLs in required columns and keys; blank strings are not NULL."""
    return _union([_flagged(t, store.table(t), not_null_flags(t)) for t in ENTITY_TABLES], distinct)


_NOT_NULL_SQL_PART = "SELECT DISTINCT '{t}' AS table_name, {pk} AS row_id, 'not_null:{c}' AS rule FROM {t} WHERE {c} IS NULL"
CHECK_NOT_NULL_SQL = "\nUNION\n".join(
    _NOT_NULL_SQL_PART.format(t=t, pk=PRIMARY_KEYS[t], c=c)
    for t in ENTITY_TABLES for c in [PRIMARY_KEYS[t]] + REQUIRED_COLUMNS[t])


def check_type_bounds(store: Store, distinct: bool = True) -> DataFrame:
    """Text longer than its declared length, counted in UTF-16 code units."""
    return _union([_flagged(t, store.table(t), length_flags(t)) for t in MAX_LENGTHS], distinct)


_LEN_SQL_PART = ("SELECT DISTINCT '{t}' AS table_name, {pk} AS row_id, 'too_long:{c}' AS rule FROM {t} "
                 "WHERE length({c}) + length(regexp_replace({c}, '[\\x{{0000}}-\\x{{FFFF}}]', '', 'g')) > {n}")
CHECK_TYPE_BOUNDS_SQL = "\nUNION\n".join(
    _LEN_SQL_PART.format(t=t, pk=PRIMARY_KEYS[t], c=c, n=n)
    for t in ENTITY_TABLES if t in MAX_LENGTHS for c, n in MAX_LENGTHS[t].items())


def _false(cond: Column) -> Column:
    """A rule fails only when it is FALSE; NULL passes."""
    return F.coalesce(~cond, F.lit(False))


def row_rules() -> dict[str, list[tuple[str, Column]]]:
    """The nine row rules per table, as (name, failure flag)."""
    c = F.col
    return {
        "customers": [("email_format", _false(c("email").like("%@%.%")))],
        "products": [("price_nonnegative", _false(c("price") >= 0)),
                     ("stock_nonnegative", _false(c("stock_qty") >= 0))],
        "shop_orders": [("status_valid", _false(is_valid_status(c("status")))),
                        ("total_nonnegative", _false(c("total_amount") >= 0))],
        "order_items": [("quantity_positive", _false(c("quantity") > 0)),
                        ("unit_price_nonnegative", _false(c("unit_price") >= 0)),
                        ("discount_range", _false(c("discount").between(0, 100)))],
        "reviews": [("rating_range", _false(c("rating").between(1, 5)))],
    }


def check_row_rules(store: Store, distinct: bool = True) -> DataFrame:
    return _union([_flagged(t, store.table(t), rules) for t, rules in row_rules().items()], distinct)


CHECK_ROW_RULES_SQL = """
SELECT DISTINCT 'customers' AS table_name, customer_id AS row_id, 'email_format' AS rule FROM customers WHERE NOT (email LIKE '%@%.%')
UNION SELECT 'products', product_id, 'price_nonnegative' FROM products WHERE price < 0
UNION SELECT 'products', product_id, 'stock_nonnegative' FROM products WHERE stock_qty < 0
UNION SELECT 'shop_orders', order_id, 'status_valid' FROM shop_orders
      WHERE lower(rtrim(status)) NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
UNION SELECT 'shop_orders', order_id, 'total_nonnegative' FROM shop_orders WHERE total_amount < 0
UNION SELECT 'order_items', order_item_id, 'quantity_positive' FROM order_items WHERE quantity <= 0
UNION SELECT 'order_items', order_item_id, 'unit_price_nonnegative' FROM order_items WHERE unit_price < 0
UNION SELECT 'order_items', order_item_id, 'discount_range' FROM order_items WHERE discount < 0 OR discount > 100
UNION SELECT 'reviews', review_id, 'rating_range' FROM reviews WHERE rating < 1 OR rating > 5
"""


def _shared_key_rows(table: str, df: DataFrame, column: str, key: Column) -> DataFrame:
    """Rows whose key value occurs on more than one row (exact repeats included).

    A count over a window partitioned by the key costs one shuffle; key values
    are unique or nearly so, so no partition is skewed.
    """
    keyed = df.select(F.col(PRIMARY_KEYS[table]).alias("row_id"), key.alias("_k")) \
        .where(F.col("_k").isNotNull())
    return (keyed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_k")))
            .where(F.col("_n") > 1)
            .select(F.lit(table).alias("table_name"), "row_id", F.lit(f"unique:{column}").alias("rule")))


def _shared_ids(table: str, df: DataFrame) -> DataFrame:
    """Primary keys on more than one row. The key is the row id, so counting before the shuffle is enough."""
    pk = PRIMARY_KEYS[table]
    return (df.where(F.col(pk).isNotNull()).groupBy(F.col(pk).alias("row_id")).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(F.lit(table).alias("table_name"), "row_id", F.lit(f"unique:{pk}").alias("rule")))


def check_unique_keys(store: Store, distinct: bool = True) -> DataFrame:
    """Every row sharing a primary key, email, category name or SKU with another row."""
    parts = [_shared_ids(t, store.table(t)) for t in ENTITY_TABLES]
    parts += [_shared_key_rows(t, store.table(t), c, fold_key(F.col(c)))
              for t, cols in UNIQUE_TEXT_KEYS.items() for c in cols]
    return _union(parts, distinct)


_UNIQUE_SQL_PART = """SELECT DISTINCT '{t}' AS table_name, {pk} AS row_id, 'unique:{c}' AS rule
FROM (SELECT {pk}, count(*) OVER (PARTITION BY {k}) AS n FROM {t} WHERE {k} IS NOT NULL) WHERE n > 1"""
CHECK_UNIQUE_KEYS_SQL = "\nUNION\n".join(
    [_UNIQUE_SQL_PART.format(t=t, pk=PRIMARY_KEYS[t], c=PRIMARY_KEYS[t], k=PRIMARY_KEYS[t])
     for t in ENTITY_TABLES]
    + [_UNIQUE_SQL_PART.format(t=t, pk=PRIMARY_KEYS[t], c=c, k=f"lower(rtrim({c}))")
       for t, cols in UNIQUE_TEXT_KEYS.items() for c in cols])


def check_foreign_keys(store: Store, distinct: bool = True) -> DataFrame:
    """Non-NULL references to rows that do not exist, on the seven parent links.

    Order ids take few bytes in a shuffle, by which Spark sizes its tasks, so
    lines are dealt by their number. The other links have keys with very many
    rows, which Spark splits itself.
    """
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        keys = store.table(parent).select(F.col(PRIMARY_KEYS[parent]).alias(column))
        rows = store.table(child).where(F.col(column).isNotNull())
        if parent == "shop_orders":
            # An outer join, as Spark would move an anti join in front of the dealing.
            rows = (deal_for_join(rows, store.table(child), column)
                    .join(keys.withColumn("_known", F.lit(True)), column, "left").where(F.col("_known").isNull()))
        else:
            rows = rows.join(keys, column, "left_anti")
        parts.append(rows
                     .select(F.lit(child).alias("table_name"),
                             F.col(PRIMARY_KEYS[child]).alias("row_id"),
                             F.lit(f"fk:{column}").alias("rule")))
    return _union(parts, distinct)


CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT '{child}' AS table_name, {PRIMARY_KEYS[child]} AS row_id, 'fk:{column}' AS rule "
    f"FROM {child} x WHERE {column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} y WHERE y.{PRIMARY_KEYS[parent]} = x.{column})"
    for child, column, parent in FOREIGN_KEYS)


def row_violations(table: str, df: DataFrame) -> DataFrame:
    """What single rows break, in one scan: required columns, text lengths and row rules."""
    return _flagged(table, df, not_null_flags(table) + length_flags(table) + row_rules().get(table, []))


def validate_store(store: Store) -> DataFrame:
    """Every violation of every check over the six entity tables, de-duplicated once."""
    return _union([*[row_violations(t, store.table(t)) for t in ENTITY_TABLES],
                   check_unique_keys(store, False), check_foreign_keys(store, False)])


VALIDATE_STORE_SQL = "\nUNION\n".join(
    f"({q})" for q in [CHECK_NOT_NULL_SQL, CHECK_TYPE_BOUNDS_SQL, CHECK_ROW_RULES_SQL,
                       CHECK_UNIQUE_KEYS_SQL, CHECK_FOREIGN_KEYS_SQL])


def item_violations(items: DataFrame, shop_orders: DataFrame, products: DataFrame,
                    known_from: str | None = None, order_ids: DataFrame | None = None) -> DataFrame:
    """Incoming order lines with the sorted list of line rules each breaks.

    Adds ``violations`` (array<string>, sorted, no repeats) and ``valid``.
    A NULL discount passes; inactive products and cancelled orders pass.
    With ``known_from`` (a shop_orders column: when the order came into
    being, NULL for orders that always existed), a line stamped before its
    order existed breaks the order link. ``order_ids``, the bitmaps of all
    order ids, stand in for shop_orders where batch follows batch.
    """
    c = F.col
    # For a batch, reduce the stored tables to the ids it names first: a small
    # batch is then broadcast against one scan, and the stored tables are never
    # shuffled. A stream joins the static tables directly (stream-static join).
    if not items.isStreaming:
        if order_ids is None:
            items = deal_for_join(items, shop_orders, "order_id")
        wanted_orders = items.select("order_id").where(c("order_id").isNotNull()).distinct()
        wanted_products = items.select("product_id").where(c("product_id").isNotNull()).distinct()
        shop_orders = shop_orders.join(wanted_orders, "order_id", "left_semi")
        products = products.join(wanted_products, "product_id", "left_semi")
    orders = shop_orders.select(
        "order_id", F.lit(True).alias("_order_known"),
        (c(known_from) if known_from else F.lit(None).cast("timestamp_ntz")).alias("_since")).distinct()
    prods = products.select("product_id", F.lit(True).alias("_product_known")).distinct()
    found = c("_order_known")
    if known_from:
        found = found & (c("_since").isNull() | (c("_since") <= c("request_ts")))
    if order_ids is None:
        items = items.join(orders, "order_id", "left").withColumn("_order_known", F.when(found, F.lit(True))).drop("_since")
    else:
        items = mark_known(items, order_ids, "order_id", "_order_known")
    checked = items.join(prods, "product_id", "left")
    names = F.array(
        F.when(c("order_id").isNull(), F.lit("not_null:order_id")),
        F.when(c("product_id").isNull(), F.lit("not_null:product_id")),
        F.when(c("quantity").isNull(), F.lit("not_null:quantity")),
        F.when(c("unit_price").isNull(), F.lit("not_null:unit_price")),
        F.when(c("quantity") <= 0, F.lit("quantity_positive")),
        F.when(c("unit_price") < 0, F.lit("unit_price_nonnegative")),
        F.when((c("discount") < 0) | (c("discount") > 100), F.lit("discount_range")),
        F.when(c("order_id").isNotNull() & c("_order_known").isNull(), F.lit("fk:order_id")),
        F.when(c("product_id").isNotNull() & c("_product_known").isNull(), F.lit("fk:product_id")),
    )
    violations = F.array_sort(F.array_distinct(F.filter(names, lambda x: x.isNotNull())))
    return (checked.withColumn("violations", violations)
            .withColumn("valid", F.size("violations") == 0)
            .drop("_order_known", "_product_known"))


VALIDATE_ITEM_BATCH_SQL = """
WITH i AS (SELECT DISTINCT * FROM incoming_items),
f AS (SELECT i.request_id, list_filter([
        CASE WHEN i.discount < 0 OR i.discount > 100 THEN 'discount_range' END,
        CASE WHEN i.order_id IS NOT NULL AND o.order_id IS NULL THEN 'fk:order_id' END,
        CASE WHEN i.product_id IS NOT NULL AND p.product_id IS NULL THEN 'fk:product_id' END,
        CASE WHEN i.order_id IS NULL THEN 'not_null:order_id' END,
        CASE WHEN i.product_id IS NULL THEN 'not_null:product_id' END,
        CASE WHEN i.quantity IS NULL THEN 'not_null:quantity' END,
        CASE WHEN i.unit_price IS NULL THEN 'not_null:unit_price' END,
        CASE WHEN i.quantity <= 0 THEN 'quantity_positive' END,
        CASE WHEN i.unit_price < 0 THEN 'unit_price_nonnegative' END], lambda x: x IS NOT NULL) AS violations
      FROM i LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) o ON o.order_id = i.order_id
      LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = i.product_id)
SELECT request_id, violations, len(violations) = 0 AS valid FROM f
"""


def validate_item_batch(incoming_items: DataFrame, shop_orders: DataFrame,
                        products: DataFrame) -> DataFrame:
    """One row per distinct incoming request: its violations and whether it may be inserted."""
    return item_violations(first_copies(incoming_items), shop_orders, products) \
        .select("request_id", "violations", "valid")


def new_row_violations(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """(row_id, rule) for what ``rows`` would break in ``table``, by themselves or next to the stored rows.

    Stored tables are reduced to the keys that the rows name before anything
    is compared, so a small batch costs scans and no shuffle of a stored table.
    """
    pk, stored = PRIMARY_KEYS[table], store.table(table)
    new = F.lit(True).alias("_new")
    parts = [row_violations(table, rows).select("row_id", "rule")]
    unique = {pk: F.col(pk), **{c: fold_key(F.col(c)) for c in UNIQUE_TEXT_KEYS.get(table, [])}}
    for column, key in unique.items():
        keyed = rows.select(F.col(pk).alias("row_id"), key.alias("_k"), new).where(F.col("_k").isNotNull())
        named = (stored.select(F.col(pk).alias("row_id"), key.alias("_k"), F.lit(False).alias("_new"))
                 .join(keyed.select("_k").distinct(), "_k", "left_semi"))
        shared = keyed.unionByName(named).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_k")))
        parts.append(shared.where("_new and _n > 1").select("row_id", F.lit(f"unique:{column}").alias("rule")))
    for child, column, parent in FOREIGN_KEYS:
        if child == table:
            key = F.col(PRIMARY_KEYS[parent]).alias(column)
            parents = store.table(parent).select(key)
            if parent == table:
                parents = parents.unionByName(rows.select(key))
            linked = rows.select(F.col(pk).alias("row_id"), column).where(F.col(column).isNotNull())
            known = parents.join(linked.select(column).distinct(), column, "left_semi")
            parts.append(linked.join(known, column, "left_anti").select("row_id", F.lit(f"fk:{column}").alias("rule")))
    return _union(parts)
