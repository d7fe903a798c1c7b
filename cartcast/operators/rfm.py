"""Customer segmentation by recency, frequency and monetary value (RFM).

Purchases are aggregated into orders, then into one profile per buyer, and profiles are scored against the
quartiles of all buyers. Both aggregations combine on the map side, so the shuffle cost of a high-volume
account depends only on its number of sessions.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, expr

from cartcast.functions.events import PURCHASE, has_event_type
from cartcast.functions.numbers import divide_half_even
from cartcast.functions.segments import recency_score, segment_name, volume_score
from cartcast.functions.times import (
    MICROS_PER_DAY,
    days_between,
    next_midnight,
    utc_time,
)
from cartcast.operators.joins import lookup_join
from cartcast.operators.quartiles import QUARTILES, exact_quartiles
from cartcast.operators.ranking import get_top_n_per_group
from cartcast.session import in_parallel
from cartcast.storage import checkpoint

MEASURES = ("recency", "frequency", "monetary")
NEW_BUYER_SEGMENT = "New"

QuartileMethod = Callable[[DataFrame, Sequence[str]], DataFrame]


def purchases(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-null user and session, keeping duplicates and nulls in other columns."""
    return events.filter(has_event_type(PURCHASE)).filter(
        "user_id IS NOT NULL AND user_session IS NOT NULL"
    )


def build_session_orders(events: DataFrame) -> DataFrame:
    """Build one order per session and buyer, with its latest timestamp, item count and exact total value."""
    return (
        purchases(events)
        .groupBy("user_session", "user_id")
        .agg(
            expr("max(event_time) AS date_order"),
            expr("count(*) AS quantity"),
            expr("coalesce(sum(price), 0) AS money_spent"),
        )
    )


def build_buyer_profiles(orders: DataFrame) -> DataFrame:
    """Return each buyer's ``last_purchase`` time, order count and total spend.

    Profiles are independent of the as-of date, so they can be stored and updated. ``with_recency`` adds recency.
    """
    return (
        orders.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr("max(date_order) AS last_purchase"),
            expr("count(*) AS frequency"),
            expr("double(coalesce(sum(money_spent), 0)) AS monetary"),
        )
    )


def with_recency(profiles: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add ``recency``: fractional days from the last purchase to ``as_of``."""
    reference_time = utc_time(as_of) if isinstance(as_of, datetime) else as_of
    return profiles.withColumn(
        "recency", days_between(col("last_purchase"), reference_time)
    )


def compute_rfm_metrics(
    events: DataFrame, as_of: datetime | Column | None = None
) -> DataFrame:
    """Compute RFM metrics for each buyer. ``as_of`` defaults to the midnight after the last event."""
    reference_time = midnight_after(events, "event_time") if as_of is None else as_of
    return with_recency(
        build_buyer_profiles(build_session_orders(events)), reference_time
    ).select("user_id", *MEASURES)


def compute_rfm_metrics_from_orders(
    orders: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute RFM metrics from an orders table (``user_id``, ``date_order``, ``money_spent``)."""
    reference_time = midnight_after(orders, "date_order") if as_of is None else as_of
    return with_recency(build_buyer_profiles(orders), reference_time).select(
        "user_id", *MEASURES
    )


def segment_buyers(
    metrics: DataFrame, quartile_fn: QuartileMethod = exact_quartiles
) -> DataFrame:
    """Score each measure from 1 (best) to 4 by quartile, and assign a segment label from the total score.

    Pass ``approx_quartiles`` to save a pass over the buyers.
    """
    metrics = checkpoint(metrics)
    boundaries = {
        row.measure: [row[name] for name in QUARTILES]
        for row in quartile_fn(metrics, MEASURES).collect()
    }
    scores = {
        "r_quartile": recency_score("recency", boundaries["recency"]),
        "f_quartile": volume_score("frequency", boundaries["frequency"]),
        "m_quartile": volume_score("monetary", boundaries["monetary"]),
    }
    return (
        metrics.withColumns(scores)
        .withColumns(
            {"rfm_segmentation": concat(*scores), "rfm_score": expr(" + ".join(scores))}
        )
        .withColumn("rfm_label", segment_name("rfm_score"))
    )


def rfm_segments(
    events: DataFrame, as_of: datetime | Column | None = None
) -> DataFrame:
    """Return the RFM metrics, scores and segment label for each buyer in the event log."""
    return segment_buyers(compute_rfm_metrics(events, as_of))


def segments_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute point-in-time segments from events before ``cutoff``, excluding those with a null timestamp."""
    return rfm_segments(events.filter(col("event_time") < utc_time(cutoff)), cutoff)


def with_segment(
    df: DataFrame, segments: DataFrame, *, spread_by: str, key_source: DataFrame
) -> DataFrame:
    """Add the ``rfm_label`` of each row's user, null for non-buyers. See ``lookup_join`` for the options."""
    labels = segments.select("user_id", "rfm_label")
    return lookup_join(
        df, labels, ["user_id"], "left", spread_by=spread_by, key_source=key_source
    )


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's user count and the mean of each measure, rounded half-even to one decimal place.

    Measures are summed as integer microseconds, orders and cents. A floating-point sum would depend on
    row order and could push a mean across a rounding boundary.
    """
    scale_factors = {"recency": MICROS_PER_DAY, "frequency": 1, "monetary": 100}

    def rounded_mean(measure: str) -> Column:
        scaled_total = expr(
            f"10 * sum(CAST(rint({measure} * {scale_factors[measure]}) AS DECIMAL(38,0)))"
        )
        divisor = expr(
            f"CAST(nullif(count({measure}), 0) AS DECIMAL(38,0)) * {scale_factors[measure]}"
        )
        return (divide_half_even(scaled_total, divisor).cast("double") / 10).alias(
            f"{measure}_mean"
        )

    return segments.groupBy("rfm_label").agg(
        count("*").alias("users"), *map(rounded_mean, MEASURES)
    )


def compute_segment_migration(
    events: DataFrame, from_cutoff: datetime, to_cutoff: datetime
) -> DataFrame:
    """Count the buyers in each segment transition between two cutoffs, with their share of the source segment.

    Quartiles are computed separately at each cutoff. Buyers who first purchased in between have source ``New``.
    """
    from_segments, to_segments = in_parallel(
        events.sparkSession,
        [
            partial(segments_before, events, cutoff)
            for cutoff in (from_cutoff, to_cutoff)
        ],
    )
    return (
        to_segments.selectExpr("user_id", "rfm_label AS to_label")
        .join(
            from_segments.selectExpr("user_id", "rfm_label AS from_label"),
            "user_id",
            "left",
        )
        .fillna({"from_label": NEW_BUYER_SEGMENT})
        .groupBy("from_label", "to_label")
        .agg(count("*").alias("users"))
        .withColumn(
            "share",
            col("users") / F.sum("users").over(Window.partitionBy("from_label")),
        )
    )


def get_top_brands_by_segment(
    events: DataFrame, segments: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most frequently purchased brands in each segment, breaking ties by brand name ascending."""
    branded_purchases = purchases(events).filter("brand IS NOT NULL")
    buyer_brand_counts = branded_purchases.groupBy("user_id", "brand").count()
    segment_brand_counts = (
        with_segment(
            buyer_brand_counts,
            segments,
            spread_by="brand",
            key_source=branded_purchases,
        )
        .groupBy("rfm_label", "brand")
        .agg(F.sum("count").alias("purchases"))
    )
    top_brands = get_top_n_per_group(
        segment_brand_counts, limit, [desc("purchases"), "brand"], ["rfm_label"]
    )
    return top_brands.select("rfm_label", "rank", "brand", "purchases")


def midnight_after(df: DataFrame, time_column: str) -> Column:
    """Return the midnight after the latest timestamp in ``time_column`` as a scalar subquery."""
    return df.select(next_midnight(F.max(time_column))).scalar()
