"""Month windows used by the publication counts.

A date stands for its midnight in the session time zone (UTC).  Bounds are
built as timestamp columns so a filter compares the bare stored column with
them, which keeps it pushable to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date column from a ``date``, ISO text, or an existing column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def midnight(day: Column) -> Column:
    return day.cast("timestamp")


def rolling_month_bounds(as_of) -> tuple[Column, Column]:
    """From the same day one month before ``as_of`` (clamped) to ``as_of``."""
    day = as_date(as_of)
    return midnight(F.add_months(day, -1)), midnight(day)


def previous_calendar_month_bounds(as_of) -> tuple[Column, Column]:
    """First day of the month before ``as_of`` and one month after it."""
    lo = F.trunc(F.add_months(as_date(as_of), -1), "MM")
    return midnight(lo), midnight(F.add_months(lo, 1))


def in_rolling_month(ts: Column, as_of) -> Column:
    lo, hi = rolling_month_bounds(as_of)
    return (ts >= lo) & (ts <= hi)


def in_previous_calendar_month(ts: Column, as_of, closed: bool = True) -> Column:
    """Inside last calendar month; ``closed`` also admits the first instant of this month."""
    lo, hi = previous_calendar_month_bounds(as_of)
    upper = ts <= hi if closed else ts < hi
    return (ts >= lo) & upper


def month_start(ts: Column) -> Column:
    """First day of the (UTC) calendar month of a timestamp or date."""
    return F.trunc(ts.cast("date"), "MM")
