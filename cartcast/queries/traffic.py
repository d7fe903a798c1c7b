"""Traffic, funnel, category and brand reports. Only complete events (no null fields) are counted unless noted."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import brands, traffic
from cartcast.operators.cleaning import complete_events, distinct_purchases
from cartcast.plans import reports
from cartcast.sources.tables import load_table
from cartcast.storage import make_unique_path


def event_overview_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the event type distribution and the top 10 categories and brands, including incomplete events."""
    events = load_table(spark, data_dir, "shop_events")
    return reports.write_event_overview(
        events, output_dir or make_unique_path(spark, "overview")
    )


def complete_rows_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the event type distribution, top 30 categories, top 50 brands and 70 most purchased brands."""
    events = load_table(spark, data_dir, "shop_events")
    return reports.write_complete_rows_report(
        events, output_dir or make_unique_path(spark, "complete-rows")
    )


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's percentage of all events with a non-null type, including incomplete events."""
    counts = traffic.value_counts(
        load_table(spark, data_dir, "shop_events"), {"mix": "event_type"}
    )
    return traffic.rank_value_counts(counts, {}).selectExpr(
        "name AS event_type", "events", "percent", "rank"
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by event count, including incomplete events."""
    return traffic.get_top_values(
        load_table(spark, data_dir, "shop_events"), "category_code", 10
    )


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 brands by event count, including incomplete events."""
    return traffic.get_top_values(
        load_table(spark, data_dir, "shop_events"), "brand", 10
    )


def top_purchased_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 70 brands by distinct purchase count."""
    purchases = distinct_purchases(_load_complete_events(spark, data_dir))
    return traffic.get_top_values(purchases, "brand", 70).withColumnRenamed(
        "events", "purchases"
    )


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors per day."""
    return traffic.count_daily_visitors(_load_complete_events(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor counts per day, per week and overall."""
    return traffic.approx_period_visitors(_load_complete_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall view-to-cart, view-to-purchase and cart-to-purchase rates."""
    return traffic.conversion_funnel(_load_complete_events(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel grouped by the first two category levels."""
    return traffic.compute_category_funnel(_load_complete_events(spark, data_dir))


def brand_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per column for each non-null brand, including incomplete events."""
    return brands.brand_column_counts(load_table(spark, data_dir, "shop_events"))


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of events, ranked in ascending order."""
    return brands.brand_share(_load_complete_events(spark, data_dir))


def brand_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all brands by distinct purchase count."""
    return brands.brand_purchases(_load_complete_events(spark, data_dir))


def brand_leader_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top brand's event count with those of the second-ranked and lowest-ranked brands."""
    return brands.brand_leader_ratios(_load_complete_events(spark, data_dir))


def approx_brand_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor counts for each of the top 50 brands."""
    return brands.approx_brand_visitors(_load_complete_events(spark, data_dir))


def _load_complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_events(load_table(spark, data_dir, "shop_events"))
