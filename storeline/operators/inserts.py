"""Inserting rows into a store table: defaults, ids, validation, all-or-nothing.

A batch is typed to the table's declared schema; columns the batch omits take
their declared default (an explicit NULL stays NULL); missing primary keys
are numbered consecutively after the table's largest id; every row is checked
against the table's rules together with the rows already stored; and one bad
row refuses the whole batch. Inserting order lines refreshes the stored
totals of the orders they touch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from storeline.functions.timefmt import ntz
from storeline.operators.changes import refreshed_totals, with_new_totals
from storeline.operators.ids import id_bucket, next_id, number_consecutively, time_bucket
from storeline.operators.quality import new_row_violations
from storeline.schema import ALL_SCHEMAS, PRIMARY_KEYS
from storeline.sources.tables import Store


def declared_defaults(now: dt.datetime) -> dict[str, dict[str, Column]]:
    """The store's eleven column defaults; ``now`` stands for the current time."""
    t = ntz(now)
    return {
        "customers": {"created_at": t, "is_active": F.lit(True)},
        "products": {"stock_qty": F.lit(0), "is_active": F.lit(True), "created_at": t},
        "shop_orders": {"order_date": t, "status": F.lit("Pending"),
                        "total_amount": F.lit(Decimal("0.00"))},
        "order_items": {"discount": F.lit(Decimal("0.00"))},
        "reviews": {"review_date": t},
        "stock_alerts": {"alert_time": t},
    }


def apply_defaults(rows: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """``rows`` typed to the table's schema, omitted columns filled with their defaults or NULL."""
    defaults = declared_defaults(now).get(table, {})
    cols = []
    for field in ALL_SCHEMAS[table].fields:
        if field.name in rows.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    extra = [c for c in rows.columns if c not in ALL_SCHEMAS[table].fieldNames()]
    return rows.select(*cols, *extra)


def _bucket_of(df: DataFrame, column: str) -> Column:
    """A bucket that never decreases along ``column``, so numbering splits into many tasks."""
    kind = df.schema[column].dataType.typeName()
    if kind in ("long", "integer", "short", "byte"):
        return id_bucket(F.col(column))
    if kind.startswith("timestamp"):
        return time_bucket(F.col(column))
    return F.lit(0)


@dataclass(frozen=True)
class InsertResult:
    store: Store
    checked: DataFrame
    accepted: bool


def insert_rows(store: Store, table: str, rows: DataFrame, now: dt.datetime,
                order_by: list[str] | None = None) -> InsertResult:
    """Insert ``rows`` into ``table`` if every row passes; otherwise change nothing.

    Rows without a primary key get consecutive ids after the table's largest,
    in ``order_by`` order. ``checked`` lists each row with the rules it breaks.
    """
    pk = PRIMARY_KEYS[table]
    typed = apply_defaults(rows, table, now)
    if order_by:
        numbered = number_consecutively(typed.where(F.col(pk).isNull()).drop(pk), "_id",
                                        [F.col(c) for c in order_by], _bucket_of(typed, order_by[0]),
                                        next_id(store.table(table), pk)).withColumnRenamed("_id", pk)
        typed = typed.where(F.col(pk).isNotNull()).unionByName(numbered.select(*typed.columns))
    base_cols = ALL_SCHEMAS[table].fieldNames()
    typed = typed.select(*base_cols)
    combined = store.table(table).unionByName(typed)
    violations = (new_row_violations(store, table, typed).groupBy("row_id")
                  .agg(F.array_sort(F.collect_set("rule")).alias("violations")))
    checked = (typed.join(violations, F.col(pk).eqNullSafe(F.col("row_id")), "left").drop("row_id")
               .withColumn("violations", F.coalesce("violations", F.array().cast("array<string>"))))
    if not checked.where(F.size("violations") > 0).isEmpty():
        return InsertResult(store, checked, False)
    changed = {table: combined}
    if table == "order_items":
        changed["shop_orders"] = with_new_totals(store.shop_orders,
                                                 refreshed_totals(typed, store.order_items))
    return InsertResult(store.replace(**changed), checked, True)
