"""Customer profiles and segments by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import retention, rfm
from cartcast.operators.quartiles import approx_quartiles, exact_quartiles
from cartcast.plans import refresh
from cartcast.queries import FEED_END, MID_MONTH, MONTH_END
from cartcast.sources.tables import load_table, get_table_path
from cartcast.storage import checkpoint, make_unique_path


def session_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase events into one order per session and user."""
    return rfm.build_session_orders(load_table(spark, data_dir, "shop_events"))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value at month end."""
    return rfm.compute_rfm_metrics(
        load_table(spark, data_dir, "shop_events"), MONTH_END
    )


def rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of the RFM metrics over all buyers."""
    metrics = checkpoint(rfm_metrics(spark, data_dir))
    return exact_quartiles(metrics, rfm.MEASURES).withColumnRenamed("n", "users")


def approx_rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the RFM metrics in a single pass."""
    return approx_quartiles(
        rfm_metrics(spark, data_dir), rfm.MEASURES
    ).withColumnRenamed("n", "users")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM quartile scores and a segment label to each buyer."""
    return rfm.segment_buyers(rfm_metrics(spark, data_dir))


def approx_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers using approximate quartiles."""
    segments = rfm.segment_buyers(rfm_metrics(spark, data_dir), approx_quartiles)
    return segments.drop("rfm_segmentation", "rfm_score")


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's size and its mean recency, frequency and spend."""
    return rfm.summarize_segments(rfm_segments(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer migration between segments from mid-month to month end."""
    return rfm.compute_segment_migration(
        load_table(spark, data_dir, "shop_events"), MID_MONTH, MONTH_END
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and cumulative spend for buyer cohorts grouped by first purchase week."""
    return retention.compute_buyer_cohorts(load_table(spark, data_dir, "shop_events"))


def segment_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by purchase count for each segment."""
    events = load_table(spark, data_dir, "shop_events")
    return rfm.get_top_brands_by_segment(events, rfm.rfm_segments(events, MONTH_END))


def orders_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the customers in the orders table, as of the midnight following the latest order."""
    # Non-finite totals and totals that overflow the decimal type are cast to null, so they count as 0.
    orders = load_table(spark, data_dir, "orders").selectExpr(
        "o_custkey AS user_id",
        "o_orderdate AS date_order",
        "try_cast(o_totalprice AS DECIMAL(18,2)) AS money_spent",
    )
    return rfm.segment_buyers(rfm.compute_rfm_metrics_from_orders(orders))


def refresh_rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored profiles from the feed, then recompute all segments as of the feed's end date."""
    log_path = get_table_path(data_dir, "shop_events")
    feed = load_table(spark, data_dir, "event_feed")
    return refresh.refresh_rfm_segments(
        spark,
        log_path,
        feed,
        output_dir or make_unique_path(spark, "segments"),
        FEED_END,
    )
