"""Row-level predicates and derived columns for events."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, split, to_date, weekday

from cartcast.schemas import EVENT_FIELDS

VIEW = "view"
CART = "cart"
PURCHASE = "purchase"

CATEGORY_LEVELS = ("category_code_level1", "category_code_level2")


def has_event_type(*event_types: str) -> Column:
    """Check whether the event type exactly matches one of ``event_types``."""
    return col("event_type").isin(*event_types)


def is_complete(fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """Check that all ``fields`` are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return expr(" AND ".join(f"`{field}` IS NOT NULL" for field in fields))


def event_date() -> Column:
    """Return the UTC date of the event."""
    return to_date("event_time")


def event_weekday() -> Column:
    """Return the event's day of the week (Monday = 0, Sunday = 6)."""
    return weekday("event_time")


def category_levels() -> dict[str, Column]:
    """Extract the first two dot-separated category levels. Missing levels are null; empty ones stay empty."""
    parts = split("category_code", r"\.", len(CATEGORY_LEVELS) + 1)
    return {name: get(parts, index) for index, name in enumerate(CATEGORY_LEVELS)}
