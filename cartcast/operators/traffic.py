"""Visitor counts, conversion funnels and top-N rankings over the event log.

These functions do not filter out incomplete events; pass ``complete_events(events)`` to exclude them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
)

from cartcast.functions.events import (
    CART,
    CATEGORY_LEVELS,
    PURCHASE,
    VIEW,
    category_levels,
    event_date,
    has_event_type,
)
from cartcast.functions.numbers import percent
from cartcast.operators.ranking import get_top_n_per_group
from cartcast.storage import stage_to_parquet

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB per group.
_HLL_LG_CONFIG_K = 14


def visitor_sketch() -> Column:
    """Return a HyperLogLog aggregate of a group's distinct users. Sketches merge without double counting."""
    return hll_sketch_agg("user_id", _HLL_LG_CONFIG_K)


def count_daily_visitors(events: DataFrame) -> DataFrame:
    """Return the exact number of distinct users per day."""
    return events.groupBy(event_date().alias("event_date")).agg(
        count_distinct("user_id").alias("visitors")
    )


def approx_period_visitors(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct visitors per day, per week (starting Monday), and overall.

    Only the daily sketches are built from events; coarser grains are rolled up by merging them.
    """
    daily = events.groupBy(event_date().alias("day")).agg(
        count("*").alias("events"), visitor_sketch().alias("sketch")
    )
    return (
        daily.selectExpr(
            "*",
            "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (grain, period)",
        )
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("day")).alias("period_start"),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
        )
        .drop("period")
    )


def conversion_funnel(events: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute view, cart and purchase counts and conversion rates in percent. Supports streaming input.

    The rates are based on event counts rather than user counts, so they can exceed 100.
    """
    steps = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
    return (
        events.filter(has_event_type(*steps.values()))
        .groupBy(*group_by)
        .agg(
            *[
                count_if(has_event_type(event_type)).alias(name)
                for name, event_type in steps.items()
            ]
        )
        .withColumns(
            {
                "view_to_cart": percent("carts", "views"),
                "view_to_purchase": percent("purchases", "views"),
                "cart_to_purchase": percent("purchases", "carts"),
            }
        )
    )


def compute_category_funnel(events: DataFrame) -> DataFrame:
    """Compute the conversion funnel grouped by the first two category levels."""
    return conversion_funnel(events.withColumns(category_levels()), CATEGORY_LEVELS)


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Compute the conversion funnel for each day. Supports streaming input."""
    return conversion_funnel(
        events.withColumn("event_date", event_date()), ["event_date"]
    )


def get_top_values(events: DataFrame, column: str, limit: int) -> DataFrame:
    """Return a column's most frequent non-null values with ``events`` and ``rank``. Ties sort by ascending value."""
    counts = (
        events.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("events"))
    )
    return get_top_n_per_group(counts, limit, [desc("events"), column])


def value_counts(events: DataFrame, section_columns: Mapping[str, str]) -> DataFrame:
    """Count the non-null values of several string columns in one scan, as (``section``, ``name``, ``events``).

    ``section_columns`` maps each section title to the column to count.
    """
    columns = [col(column).alias(title) for title, column in section_columns.items()]
    return (
        events.unpivot([], columns, "section", "name")
        .filter("name IS NOT NULL")
        .groupBy("section", "name")
        .agg(count("*").alias("events"))
    )


def rank_value_counts(counts: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Rank ``value_counts`` output within each section, keeping only the top N for sections in ``limits``.

    Ties sort by ascending name. ``percent`` is relative to the section total before the limit is applied.
    """
    counts = stage_to_parquet(counts, "value-counts")
    section_stats = counts.groupBy("section").agg(count("*"), F.sum("events")).collect()
    max_limit = max(
        [
            1,
            *[
                limits.get(section, distinct_count)
                for section, distinct_count, _ in section_stats
            ],
        ]
    )
    total = lit(None).cast("bigint")
    limit = lit(max_limit)
    for section, _, event_count in section_stats:
        total = when(col("section") == section, event_count).otherwise(total)
        limit = when(
            col("section") == section, limits.get(section, max_limit)
        ).otherwise(limit)
    ranked = get_top_n_per_group(
        counts, max_limit, [desc("events"), "name"], ["section"]
    ).filter(col("rank") <= limit)
    percent_of_total = percent("events", "total").alias("percent")
    return ranked.withColumn("total", total).select(
        "section", "rank", "name", "events", percent_of_total
    )
