"""Brand reports. Brand names are matched exactly, ties are broken by name, and null brands are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    hll_sketch_estimate,
    lit,
    sort_array,
)

from cartcast.functions.numbers import percent
from cartcast.operators.cleaning import distinct_purchases
from cartcast.operators.ranking import (
    get_top_n_per_group,
    with_range_slice,
    with_rank,
    with_running_totals,
)
from cartcast.operators.traffic import visitor_sketch
from cartcast.schemas import EVENT_FIELDS


def brand_event_counts(events: DataFrame) -> DataFrame:
    """Count ``events`` per brand."""
    return _filter_branded(events).groupBy("brand").agg(count("*").alias("events"))


def brand_column_counts(
    events: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Count events per brand, along with the non-null values of every other field as ``n_<field>``."""
    non_null_counts = [
        expr(f"count(`{field}`) AS `n_{field}`") for field in fields if field != "brand"
    ]
    return (
        _filter_branded(events)
        .groupBy("brand")
        .agg(count("*").alias("events"), *non_null_counts)
    )


def brand_share(events: DataFrame) -> DataFrame:
    """Compute each brand's percentage of events and its ``position`` by ascending event count."""
    sort_cols = ["events", "brand"]
    ranked = with_running_totals(
        with_range_slice(brand_event_counts(events), sort_cols),
        {"position": lit(1), "counted": col("events")},
        slice_by=["slice"],
        order_by=sort_cols,
    )
    return ranked.select(
        "brand",
        "events",
        percent("events", "counted_total").alias("percent"),
        col("position").cast("int"),
    )


def brand_purchase_counts(events: DataFrame) -> DataFrame:
    """Count distinct ``purchases`` per brand."""
    return brand_event_counts(distinct_purchases(events)).withColumnRenamed(
        "events", "purchases"
    )


def brand_purchases(events: DataFrame) -> DataFrame:
    """Rank all brands with at least one purchase by ``brand_purchase_counts``."""
    return with_rank(
        brand_purchase_counts(events), "rank", [desc("purchases"), "brand"]
    )


def brand_leader_ratios(events: DataFrame) -> DataFrame:
    """Compute the top brand's event count as a percentage of the second- and last-ranked brands' counts.

    Returns no rows if there are no brands.
    """
    sort_keys = brand_event_counts(events).selectExpr(
        "struct(-events AS deficit, brand, events) AS standing"
    )
    top_and_bottom = (
        sort_keys.orderBy("standing")
        .limit(2)
        .union(sort_keys.orderBy(desc("standing")).limit(1))
    )
    rank_indices = {"top": 1, "second": 2, "last": -1}
    return (
        top_and_bottom.agg(sort_array(collect_set("standing")).alias("podium"))
        .filter("size(podium) > 0")
        .selectExpr(
            *[
                f"try_element_at(podium, {index}).{field} AS {rank}_{field}"
                for rank, index in rank_indices.items()
                for field in ("brand", "events")
            ]
        )
        .withColumns(
            {
                f"top_to_{rank}": percent("top_events", f"{rank}_events")
                for rank in ("second", "last")
            }
        )
    )


def approx_brand_visitors(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top brands by exact event count, with their approximate distinct visitor counts."""
    brand_stats = (
        _filter_branded(events)
        .groupBy("brand")
        .agg(
            count("*").alias("events"),
            hll_sketch_estimate(visitor_sketch()).alias("visitors"),
        )
    )
    return get_top_n_per_group(brand_stats, limit, [desc("events"), "brand"]).select(
        "brand", "rank", "events", "visitors"
    )


def _filter_branded(events: DataFrame) -> DataFrame:
    return events.filter("brand IS NOT NULL")
