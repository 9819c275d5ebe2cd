"""Time literals and calendar arithmetic on timestamps without zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def ntz(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The full hour a timestamp without zone lies in, on its own clock."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_index(d: Column) -> Column:
    """Whole calendar months since year 0, so differences count calendar months."""
    return F.year(d) * 12 + F.month(d)
