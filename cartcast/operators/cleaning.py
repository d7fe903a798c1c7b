"""Remove incomplete and duplicate events.

Deduplication uses an aggregation instead of a window, so that even millions of copies of one row
are reduced to one per task before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from cartcast.functions.events import CART, PURCHASE, has_event_type, is_complete
from cartcast.schemas import EVENT_FIELDS


def complete_events(
    events: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Drop events with any null field. Empty strings are not null. Pass ``fields`` if the log has extra columns."""
    return events.filter(is_complete(fields))


def deduplicate_events(
    events: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Deduplicate events on ``fields``, keeping the first and adding the occurrence count as ``copies``."""
    quoted_fields = [f"`{field}`" for field in fields]
    return (
        events.groupBy(*quoted_fields)
        .agg(F.min("event_seq").alias("event_seq"), count("*").alias("copies"))
        .select("event_seq", *quoted_fields, "copies")
    )


def distinct_purchases(events: DataFrame) -> DataFrame:
    """Return the deduplicated purchase events."""
    return deduplicate_events(events.filter(has_event_type(PURCHASE)))


def first_carts_and_purchases(events: DataFrame) -> DataFrame:
    """Return the first cart event and first purchase event per product, price, user and session."""
    keys = ["user_session", "user_id", "product_id", "price", "event_type"]
    return keep_first(events.filter(has_event_type(CART, PURCHASE)), keys, "event_seq")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per key. Null keys are treated as equal."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` value per key. Null keys are treated as equal."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(agg_func(value_struct, order_by).alias("kept"))
    return deduplicated.select(
        *[name if name in keys else f"kept.{name}" for name in df.columns]
    )
