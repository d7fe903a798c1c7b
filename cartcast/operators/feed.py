"""Deduplicate a change feed of new, late, duplicate and corrected events for upsert into the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, struct

from cartcast.schemas import EVENT_FIELDS


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the record with the highest delivery ID for each event, with that ID and the count of ``deliveries``.

    Supports streaming input.
    """
    return (
        feed.groupBy("event_seq")
        .agg(
            max_by(struct(*EVENT_FIELDS), "delivery_id").alias("event"),
            F.max("delivery_id").alias("last_delivery_id"),
            count("*").alias("deliveries"),
        )
        .select("event_seq", "event.*", "last_delivery_id", "deliveries")
    )


def get_newer_deliveries(feed: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return the latest delivery of each event, unless an equal or higher ``last_delivery_id`` is already stored."""
    stored_deliveries = stored_events.filter("last_delivery_id IS NOT NULL")
    stored_deliveries = stored_deliveries.selectExpr(
        "event_seq AS stored_seq", "last_delivery_id AS stored_id"
    )
    is_stale = expr("event_seq = stored_seq AND last_delivery_id <= stored_id")
    return get_latest_deliveries(feed).join(stored_deliveries, is_stale, "left_anti")
