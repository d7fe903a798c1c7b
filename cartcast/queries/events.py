"""Queries that ingest, profile, clean and update the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartcast.operators import cleaning
from cartcast.plans import ingest, refresh, reports
from cartcast.sources.event_csv import restore_files
from cartcast.sources.tables import load_table, get_table_path
from cartcast.storage import make_unique_path

_FEED_BATCHES = 3


def ingest_event_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV files into a typed, date-partitioned event table, quarantining invalid lines."""
    output_dir = output_dir or make_unique_path(spark, "ingest")
    landing_dir = restore_files(
        spark, get_table_path(data_dir, "event_csv_lines"), f"{output_dir}/landing"
    )
    return ingest.ingest_events(spark, landing_dir, output_dir)


def event_csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each invalid line in the CSV archive with its file name, line number and rejection reason."""
    lines = load_table(spark, data_dir, "event_csv_lines")
    return ingest.quarantine_archived_lines(
        lines, output_dir or make_unique_path(spark, "quarantine")
    )


def table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the event log, reporting non-null counts per column and the number of complete events."""
    events = load_table(spark, data_dir, "shop_events")
    return reports.profile_events(
        events, output_dir or make_unique_path(spark, "profile")
    )


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the event log and the feature table, downcasting integers to the smallest safe type."""
    tables = {
        name: load_table(spark, data_dir, name)
        for name in ("shop_events", "past_carts")
    }
    return reports.downcast_tables(
        tables, output_dir or make_unique_path(spark, "narrowed")
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log, keeping the first occurrence of each event."""
    return cleaning.deduplicate_events(load_table(spark, data_dir, "shop_events"))


def dedup_cart_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first cart event and first purchase event per product, price, user and session."""
    return cleaning.first_carts_and_purchases(
        load_table(spark, data_dir, "shop_events")
    )


def merge_event_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event log and upsert the feed into it in three batches, ordered by ``delivery_id``."""
    feed = load_table(spark, data_dir, "event_feed")
    boundaries = feed.approxQuantile(
        "delivery_id", [i / _FEED_BATCHES for i in range(1, _FEED_BATCHES)], 0.01
    )
    batch_index = sum(
        ((col("delivery_id") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    batches = [feed.filter(batch_index == i) for i in range(_FEED_BATCHES)]
    log_path = get_table_path(data_dir, "shop_events")
    return refresh.merge_event_feed(
        spark, log_path, batches, output_dir or make_unique_path(spark, "merged")
    )
