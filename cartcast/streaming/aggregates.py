"""Streaming aggregations over events, for cases where the batch operator cannot be reused.

``cart_labels``, ``compute_daily_funnel``, ``get_latest_deliveries`` and ``compute_confusion_counts`` are single
aggregations and work on streams unchanged. Distinct counts don't, so this module deduplicates rows before counting.
There is no watermark: late events are never dropped, and state is retained indefinitely.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from cartcast.functions.events import event_date
from cartcast.operators.rfm import purchases


def count_daily_visitors(events: DataFrame) -> DataFrame:
    """Compute the exact number of distinct users per day."""
    visits = deduplicate_stream(
        events.select(event_date().alias("event_date"), "user_id")
    )
    return visits.groupBy("event_date").agg(count("user_id").alias("visitors"))


def build_buyer_profiles(events: DataFrame) -> DataFrame:
    """Compute each buyer's ``last_purchase`` time, distinct purchase session count and total spend."""
    purchase_events = purchases(events)
    distinct_sessions = deduplicate_stream(
        purchase_events.select("user_id", "user_session")
    )
    return (
        purchase_events.select("user_id", "event_time", "price")
        .unionByName(distinct_sessions, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            expr("max(event_time) AS last_purchase"),
            expr("count(user_session) AS frequency"),
            expr("double(coalesce(sum(price), 0)) AS monetary"),
        )
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a streaming DataFrame.

    On a stream, ``dropDuplicates`` shuffles every row, so a very active user would skew a single task.
    Deduplicating within each Arrow batch first compensates for the missing map-side combine.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
