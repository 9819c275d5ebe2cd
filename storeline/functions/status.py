"""Order status rules and the loyalty tier ladder."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from storeline.functions.text import fold_key
from storeline.schema import ORDER_STATUSES, TIER_THRESHOLDS, TIERS


def status_key(status: Column) -> Column:
    return fold_key(status)


def is_valid_status(status: Column) -> Column:
    """NULL for a NULL status, else whether it is one of the five accepted statuses."""
    return status_key(status).isin(ORDER_STATUSES)


def is_cancelled(status: Column) -> Column:
    return F.coalesce(status_key(status) == "cancelled", F.lit(False))


def is_booked(status: Column) -> Column:
    """Counts toward booked value: status not NULL and not 'cancelled' (invalid words count)."""
    return status.isNotNull() & (status_key(status) != "cancelled")


def tier_of(spent: Column, thresholds: tuple = TIER_THRESHOLDS) -> Column:
    """Bronze, Silver, Gold or Platinum; a value on a boundary takes the higher tier."""
    silver, gold, platinum = thresholds
    return (F.when(spent >= platinum, TIERS[3])
            .when(spent >= gold, TIERS[2])
            .when(spent >= silver, TIERS[1])
            .otherwise(TIERS[0]))
