"""Exact decimal arithmetic for line amounts and order totals.

Money never passes through a double. A percentage p is applied as
``1 - p * 0.01`` with a decimal literal, which keeps a line amount exact at
scale 6; sums are rounded once, half away from zero, to cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from storeline.schema import EXACT_AMOUNT, MONEY, WIDE_MONEY


def _one_percent() -> Column:
    return F.lit(Decimal("0.01"))


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price, without discount; NULL when either is NULL."""
    return quantity.cast("decimal(10,0)") * unit_price


def line_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x unit_price x (1 - discount/100), exact; NULL when any factor is NULL."""
    return (gross_amount(quantity, unit_price)
            * (F.lit(Decimal("1")) - discount * _one_percent())).cast(EXACT_AMOUNT)


def percent_off(price: Column, pct: Column) -> Column:
    """Price less a percentage, rounded half away from zero to cents."""
    return F.round(price * (F.lit(Decimal("1")) - pct * _one_percent()), 2).cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Round an exact sum once, half away from zero, to a wide cents decimal."""
    return F.round(amount, 2).cast(WIDE_MONEY)


def wide_sum(col: Column) -> Column:
    """Sum of a money column into a wide decimal (never bounded by the stored column)."""
    return F.sum(col).cast(WIDE_MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(WIDE_MONEY)
