"""Backfill queries that replay a stored table through a streaming job and return the job's output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.models.features import CART_EVENT_ONLY
from cartcast.models.learners import boosted_trees, fit_purchase_model
from cartcast.operators import confusion, rfm
from cartcast.operators.carts import CART_KEY, cart_labels
from cartcast.operators.cleaning import complete_events
from cartcast.operators.feed import get_latest_deliveries
from cartcast.operators.traffic import compute_daily_funnel
from cartcast.queries import MONTH_END
from cartcast.sources.event_csv import restore_files
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.tables import CATALOG, load_table, read_table, get_table_path
from cartcast.storage import count_files, materialize_once, make_unique_path
from cartcast.streaming import aggregates, ingest, scoring
from cartcast.streaming.sinks import start_upsert_stream
from cartcast.streaming.sources import replay_table

_REPLAY_BATCHES = 3

# State partition count for per-day or per-model results. Events are pre-aggregated before reaching the state store.
_LOW_CARDINALITY_PARTITIONS = 4


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived CSV files as a stream and return accepted, rejected and skipped line counts per file."""
    output_dir = output_dir or make_unique_path(spark, "stream-ingest")
    landing_dir = restore_files(
        spark, get_table_path(data_dir, "event_csv_lines"), f"{output_dir}/landing"
    )
    files_per_batch = count_files(spark, landing_dir) // _REPLAY_BATCHES + 1
    ingest.start_ingest(
        spark, landing_dir, output_dir, files_per_batch
    ).awaitTermination()
    return ingest.read_file_summary(spark, output_dir)


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each event from a feed that contains duplicates and corrections."""
    output_dir = output_dir or make_unique_path(spark, "stream")
    feed = _replay_catalog_table(spark, data_dir, "event_feed", output_dir)
    return _backfill(
        get_latest_deliveries(feed), ["event_seq"], f"{output_dir}/current_events"
    )


def stream_daily_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update exact daily visitor counts."""
    output_dir = output_dir or make_unique_path(spark, "stream")
    events = _replay_catalog_table(spark, data_dir, "shop_events", output_dir)
    visitors = aggregates.count_daily_visitors(complete_events(events))
    return _backfill(visitors, ["event_date"], f"{output_dir}/daily_visitors")


def stream_daily_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily conversion funnel."""
    output_dir = output_dir or make_unique_path(spark, "stream")
    events = _replay_catalog_table(spark, data_dir, "shop_events", output_dir)
    return _backfill(
        compute_daily_funnel(complete_events(events)),
        ["event_date"],
        f"{output_dir}/daily_funnel",
        _LOW_CARDINALITY_PARTITIONS,
    )


def stream_cart_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label incoming carts and update each label when a matching purchase arrives."""
    output_dir = output_dir or make_unique_path(spark, "stream")
    events = _replay_catalog_table(
        spark,
        data_dir,
        "shop_events",
        output_dir,
        unused=["event_time", "category_code", "brand"],
    )
    labels = cart_labels(events, [*CART_KEY, "event_seq", "user_id", "price"])
    return _backfill(labels, CART_KEY, f"{output_dir}/live_cart_labels")


def stream_rfm_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each buyer's recency, frequency and monetary (RFM) metrics."""
    output_dir = output_dir or make_unique_path(spark, "stream")
    events = _replay_catalog_table(
        spark,
        data_dir,
        "shop_events",
        output_dir,
        unused=["product_id", "category_code", "brand"],
    )
    profiles = rfm.with_recency(aggregates.build_buyer_profiles(events), MONTH_END)
    metrics = profiles.select("user_id", "last_purchase", *rfm.MEASURES)
    return _backfill(metrics, ["user_id"], f"{output_dir}/rfm_metrics")


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's confusion matrix, normalised by its total prediction count."""
    output_dir = output_dir or make_unique_path(spark, "stream")
    predictions = _replay_catalog_table(
        spark, data_dir, "model_scores", output_dir, unused=["cart_id", "score"]
    )
    model_key = ["feature_set", "model"]
    matrices = confusion.compute_confusion_shares(
        confusion.compute_confusion_counts(predictions, model_key)
    )
    return _backfill(
        matrices,
        [*model_key, "actual", "predicted"],
        f"{output_dir}/confusion_matrices",
        _LOW_CARDINALITY_PARTITIONS,
    )


def stream_score_carts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming cart events with a model fitted once on the historical carts."""
    output_dir = output_dir or make_unique_path(spark, "stream")
    events = _replay_catalog_table(spark, data_dir, "shop_events", output_dir)

    def fit_and_save(path: str) -> None:
        carts = load_table(spark, data_dir, "past_carts")
        fit_purchase_model(carts, "cart_id", CART_EVENT_ONLY, boosted_trees()).save(
            spark, path
        )

    model_dir = materialize_once(
        spark,
        get_table_path(data_dir, "past_carts"),
        f"{output_dir}/model",
        fit_and_save,
    )
    scoring.start_scoring(events, model_dir, output_dir).awaitTermination()
    return read_table(spark, f"{output_dir}/cart_scores", scoring.CART_SCORES_SCHEMA)


def _replay_catalog_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    unused: Sequence[str] = (),
) -> DataFrame:
    """Replay all rows of a catalog table as a stream, excluding the ``unused`` columns."""
    schema = StructType([field for field in CATALOG[table] if field.name not in unused])
    return replay_table(
        spark,
        get_table_path(data_dir, table),
        schema,
        f"{output_dir}/replayed",
        _REPLAY_BATCHES,
    )


def _backfill(
    stream_df: DataFrame,
    key: Sequence[str],
    path: str,
    state_partitions: int | None = None,
) -> DataFrame:
    table = KeyedTable(stream_df.sparkSession, path, stream_df.schema, key)
    start_upsert_stream(
        stream_df, table, state_partitions=state_partitions
    ).awaitTermination()
    return table.read()
