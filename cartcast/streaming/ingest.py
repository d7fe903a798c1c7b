"""Streaming ingestion of raw event CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions.events import event_date
from cartcast.schemas import BIGINT, EVENT_FIELDS, STRING, TIMESTAMP_NTZ, build_schema
from cartcast.session import in_parallel
from cartcast.sources.event_csv import (
    ACCEPTED,
    HEADER,
    REJECTION_REASONS,
    SKIPPED,
    get_extra_columns,
    parse_lines,
    stream_lines,
)
from cartcast.sources.tables import rebalance_for_write, read_table_or_empty
from cartcast.storage import reserve_output_dir
from cartcast.streaming.sinks import start_stream

_FILE_SUMMARY_SCHEMA = build_schema(
    file_name=STRING,
    skipped=BIGINT,
    accepted=BIGINT,
    rejected=BIGINT,
    first_event=TIMESTAMP_NTZ,
    last_event=TIMESTAMP_NTZ,
)


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    header: str = HEADER,
) -> StreamingQuery:
    """Append valid lines to ``events`` by date, rejects to ``quarantine`` by reason, and line counts to ``ledger``."""
    lines = parse_lines(stream_lines(spark, input_dir, files_per_batch), header)
    for table in ("events", "quarantine", "ledger"):
        reserve_output_dir(spark, f"{output_dir}/{table}", job="streaming")
    writer = lines.writeStream.foreachBatch(partial(_write_batch, output_dir, header))
    return start_stream(writer, f"{output_dir}/_checkpoint", every)


def read_file_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the skipped, accepted and rejected line counts and the event time range for each ingested file."""
    counts = [F.sum(name).alias(name) for name in ("skipped", "accepted", "rejected")]
    return (
        read_table_or_empty(spark, f"{output_dir}/ledger", _FILE_SUMMARY_SCHEMA)
        .groupBy("file_name")
        .agg(
            *counts,
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
    )


def _write_batch(output_dir: str, header: str, lines: DataFrame, batch_id: int) -> None:
    is_accepted = col("status") == ACCEPTED
    is_rejected = col("status").isin(*REJECTION_REASONS)
    events = lines.filter(is_accepted).select(
        "file_name", *EVENT_FIELDS, *get_extra_columns(header)
    )
    events = events.withColumn("event_date", event_date())
    quarantine = lines.filter(is_rejected).selectExpr(
        "file_name", "line_text", "status AS reason"
    )
    file_summary = lines.groupBy("file_name").agg(
        count_if(col("status") == SKIPPED).alias("skipped"),
        count_if(is_accepted).alias("accepted"),
        count_if(is_rejected).alias("rejected"),
        F.min(when(is_accepted, col("event_time"))).alias("first_event"),
        F.max(when(is_accepted, col("event_time"))).alias("last_event"),
    )
    writes = [
        partial(
            _append_idempotently,
            rebalance_for_write(events, "event_date"),
            f"{output_dir}/events",
            batch_id,
            "event_date",
        ),
        partial(
            _append_idempotently,
            rebalance_for_write(quarantine, "reason"),
            f"{output_dir}/quarantine",
            batch_id,
            "reason",
        ),
        partial(_append_idempotently, file_summary, f"{output_dir}/ledger", batch_id),
    ]
    lines.persist()
    try:
        in_parallel(lines.sparkSession, writes)
    finally:
        lines.unpersist()


def _append_idempotently(
    rows: DataFrame, path: str, batch_id: int, *partition_by: str
) -> None:
    """Append rows partitioned by ``batch_id``, so that a retried batch overwrites its previous attempt."""
    (
        rows.withColumn("batch_id", lit(batch_id))
        .write.partitionBy(*partition_by, "batch_id")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite")
    )
