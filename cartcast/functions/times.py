"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, to_date

MICROS_PER_DAY = 86_400_000_000


def utc_time(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Naive datetimes are treated as UTC; aware ones are converted to UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def next_midnight(timestamp: Column) -> Column:
    """Return the start of the day after ``timestamp``."""
    return date_add(to_date(timestamp), 1).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Return fractional 86,400-second days from ``start`` to ``end``, negative if ``start`` is later."""
    seconds = (end - start).cast("interval second").cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("double") / MICROS_PER_DAY


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``. Requires ``end >= start``."""
    return (end - start).cast("interval hour").cast("long")
