"""Time-to-purchase and cohort retention analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    least,
    lit,
    product,
    trunc,
    when,
)

from cartcast.functions.events import (
    CART,
    PURCHASE,
    event_date,
    has_event_type,
    is_complete,
)
from cartcast.functions.numbers import percent
from cartcast.functions.times import utc_time, whole_hours_between
from cartcast.operators.joins import lookup_join
from cartcast.storage import stage_to_parquet

_USER_PRODUCT_KEYS = ("user_id", "product_id")


def compute_cart_outcomes(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the first cart time (``carted``) and next purchase time (``bought``, or null) per user and product.

    Purchases in any session count if they occur at or after the cart time. Events at or after ``as_of``, and
    those missing a user, product or timestamp, are ignored. The event log is scanned once.
    """
    valid_events = events.filter(col("event_time") < utc_time(as_of))
    valid_events = valid_events.filter(
        has_event_type(CART, PURCHASE) & is_complete(_USER_PRODUCT_KEYS)
    )
    actions = stage_to_parquet(
        valid_events.select(
            *_USER_PRODUCT_KEYS, "event_seq", "event_type", "event_time"
        ),
        "timed-actions",
    )
    first_carts = (
        actions.filter(has_event_type(CART))
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(F.min("event_time").alias("carted"))
    )
    joined = lookup_join(
        actions,
        stage_to_parquet(first_carts, "first-carts"),
        _USER_PRODUCT_KEYS,
        "inner",
        spread_by="event_seq",
    )
    purchase_time = when(
        has_event_type(PURCHASE) & (col("event_time") >= col("carted")),
        col("event_time"),
    )
    return joined.groupBy(*_USER_PRODUCT_KEYS, "carted").agg(
        F.min(purchase_time).alias("bought")
    )


def compute_purchase_delay_curve(
    events: DataFrame, as_of: datetime, horizon_hours: int = 28 * 24
) -> DataFrame:
    """Compute the Kaplan-Meier curve of cart-to-purchase time, with one row per zero-based ``hour`` with a purchase.

    ``open_carts`` counts the carts at risk: unpurchased at the start of the hour and observed through its end.
    ``hazard`` is the fraction of them purchased in that hour, and ``bought_share`` estimates cumulative conversion.
    Carts created shortly before ``as_of`` are right-censored at their last full hour, not treated as abandoned.
    """
    if horizon_hours < 1:
        raise ValueError("horizon_hours must be at least 1")
    observed_hours = least(
        whole_hours_between(col("carted"), utc_time(as_of)), lit(horizon_hours)
    )
    delay_hours = whole_hours_between(col("carted"), col("bought"))
    hourly_exits = (
        compute_cart_outcomes(events, as_of)
        .groupBy(least(delay_hours, observed_hours - 1).alias("hour"))
        .agg(
            count("*").alias("leaving"),
            count_if(delay_hours < observed_hours).alias("purchases"),
        )
    )
    # Unpartitioned windows are safe here because there is at most one row per hour of the horizon.
    open_carts = F.sum("leaving").over(Window.orderBy(desc("hour")))
    return (
        hourly_exits.select("hour", open_carts.alias("open_carts"), "purchases")
        .filter("purchases > 0")
        .withColumn("hazard", col("purchases") / col("open_carts"))
        .withColumn(
            "bought_share", 1 - product(1 - col("hazard")).over(Window.orderBy("hour"))
        )
    )


def compute_buyer_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by the week of each buyer's first logged purchase.

    Weeks start on Monday, and weeks in which a cohort has no purchases are omitted. ``value_per_buyer`` is
    cumulative revenue divided by cohort size. Every purchase with a user and a timestamp is counted; those with
    a null price contribute no revenue.
    """
    weekly_spend = (
        events.filter(has_event_type(PURCHASE) & is_complete(["user_id", "event_time"]))
        .groupBy("user_id", trunc(event_date(), "week").alias("week"))
        .agg(F.sum(coalesce("price", lit(0))).alias("spent"))
    )
    # Each user has at most one row per week, so high-volume accounts cannot skew this window.
    cohort_activity = (
        weekly_spend.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            expr("datediff(week, cohort_week) DIV 7").alias("weeks_later"),
        )
        .agg(count("*").alias("buyers"), F.sum("spent").alias("spent"))
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_later")
    return cohort_activity.withColumn(
        "cohort_buyers", first("buyers").over(cohort_window)
    ).select(
        "cohort_week",
        "weeks_later",
        "cohort_buyers",
        "buyers",
        percent("buyers", "cohort_buyers").alias("retained_pct"),
        col("spent").cast("double").alias("revenue"),
        (
            F.sum("spent").over(cohort_window).cast("double") / col("cohort_buyers")
        ).alias("value_per_buyer"),
    )
