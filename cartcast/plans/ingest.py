"""Event CSV ingestion jobs. Invalid lines are quarantined instead of failing the job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from cartcast.functions.events import event_date
from cartcast.operators.brands import brand_column_counts
from cartcast.operators.cleaning import complete_events, deduplicate_events
from cartcast.operators.joins import lookup_join
from cartcast.operators.ranking import with_running_totals, with_value_slice
from cartcast.schemas import CSV_LINES_SCHEMA, EVENTS_SCHEMA, require_schema
from cartcast.session import in_parallel
from cartcast.sources.csv_export import read_csv_by_header
from cartcast.sources.event_csv import (
    ACCEPTED,
    HEADER,
    REJECTION_REASONS,
    get_extra_columns,
    parse_lines,
    read_lines,
)
from cartcast.sources.tables import write_table, write_tables
from cartcast.storage import reserve_output_dir, stage_to_parquet

_BLOCK_KEYS = ["file_name", "part", "block"]


def ingest_events(
    spark: SparkSession, input_dir: str, output_dir: str, header: str = HEADER
) -> DataFrame:
    """Write the date-partitioned ``events`` table and the ``quarantine`` table, and return the events.

    ``event_seq`` numbers the accepted lines from 1, ordered by file name and line number. Extra columns in
    ``header`` are passed through as strings. Events are shuffled only once, to group the output files by date.
    A rerun overwrites both outputs, so it creates no duplicates.
    """
    lines = _parse_keeping_rejected_text(read_lines(spark, input_dir), header)
    events_dir = reserve_output_dir(spark, f"{output_dir}/events")
    # The ID increments only when its branch is evaluated, so accepted lines get consecutive IDs within a block.
    accepted_id = when(col("status") == ACCEPTED, monotonically_increasing_id())
    numbered = _with_sequence_numbers(
        stage_to_parquet(lines.withColumn("acceptance", accepted_id), "parsed-lines")
    )
    events = numbered.filter(col("status") == ACCEPTED).select(
        *EVENTS_SCHEMA.names, *get_extra_columns(header)
    )
    stored_events, _ = in_parallel(
        spark,
        [
            partial(
                write_table,
                events.withColumn("event_date", event_date()),
                events_dir,
                "event_date",
            ),
            partial(_write_quarantine, numbered, output_dir),
        ],
    )
    return stored_events


def clean_event_export(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load a CSV export of numbered events, drop incomplete rows, deduplicate, and return ``cleaned_events``.

    Extra header columns are passed through as strings and included in both the completeness check and
    deduplication. Also writes ``loaded_events``, their ``brand_column_counts``, and ``row_counts`` for each step.
    """
    loaded = write_table(
        read_csv_by_header(spark, input_dir, EVENTS_SCHEMA, "\n"),
        f"{output_dir}/loaded_events",
    )
    data_cols = [name for name in loaded.columns if name != "event_seq"]
    tables = {
        "cleaned_events": deduplicate_events(
            complete_events(loaded, data_cols), data_cols
        ),
        "brand_column_counts": brand_column_counts(loaded, data_cols),
    }
    cleaned = write_tables(tables, output_dir)["cleaned_events"]
    row_counts = cleaned.selectExpr(
        f"{loaded.count()}L AS loaded_rows",
        "coalesce(sum(copies), 0) AS complete_rows",
        "count(*) AS distinct_rows",
    )
    write_table(row_counts, f"{output_dir}/row_counts")
    return cleaned


def quarantine_archived_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``quarantine`` table for archived raw lines, without recreating the source files."""
    lines = require_schema(lines, CSV_LINES_SCHEMA, "raw lines")
    numbered = with_running_totals(
        with_value_slice(
            _parse_keeping_rejected_text(lines, HEADER), "line_id", source=lines
        ),
        {"line_no": lit(1)},
        slice_by=["slice"],
        order_by=["line_id"],
        group_by=["file_name"],
    )
    return _write_quarantine(numbered, output_dir)


def _parse_keeping_rejected_text(lines: DataFrame, header: str) -> DataFrame:
    rejected_text = when(col("status").isin(*REJECTION_REASONS), col("line_text"))
    return parse_lines(lines, header).withColumn("line_text", rejected_text)


def _with_sequence_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``event_seq``. Both are consecutive within a block, so each needs one offset per block."""
    file_window = Window.partitionBy("file_name").orderBy(*_BLOCK_KEYS)
    global_window = Window.orderBy(*_BLOCK_KEYS)
    block_key = xxhash64(*_BLOCK_KEYS).alias("block_key")
    block_stats = lines.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("lines"),
        count("acceptance").alias("events"),
        F.max("arrival").alias("last_line"),
        F.max("acceptance").alias("last_event"),
    )
    offsets = block_stats.select(
        block_key,
        (F.sum("events").over(global_window) - col("last_event")).alias("event_offset"),
        (F.sum("lines").over(file_window) - col("last_line")).alias("line_offset"),
    )
    offsets = stage_to_parquet(offsets, "block-offsets")
    with_offsets = lookup_join(
        lines.select("*", block_key),
        offsets,
        ["block_key"],
        "inner",
        spread_by="arrival",
    )
    return with_offsets.selectExpr(
        "*",
        "arrival + line_offset AS line_no",
        "acceptance + event_offset AS event_seq",
    )


def _write_quarantine(numbered: DataFrame, output_dir: str) -> DataFrame:
    rejected = numbered.filter(col("status").isin(*REJECTION_REASONS))
    return write_table(
        rejected.selectExpr("file_name", "line_no", "status AS reason", "line_text"),
        f"{output_dir}/quarantine",
        "reason",
    )
