"""Event log summary reports and numeric type downcasting."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cartcast.operators import profiling
from cartcast.operators.brands import brand_purchase_counts
from cartcast.operators.cleaning import complete_events
from cartcast.operators.traffic import rank_value_counts, value_counts
from cartcast.schemas import EVENTS_SCHEMA, require_schema
from cartcast.session import in_parallel
from cartcast.sources.tables import write_table

SECTIONS = {"event_type": "event_type", "category": "category_code", "brand": "brand"}


def write_event_overview(
    events: DataFrame, output_dir: str, top_n: int = 10
) -> DataFrame:
    """Write ``event_overview``: the event type distribution and the top categories and brands of the raw log."""
    events = require_schema(events, EVENTS_SCHEMA, "events")
    report = rank_value_counts(
        value_counts(events, SECTIONS), {"category": top_n, "brand": top_n}
    )
    return write_table(report, f"{output_dir}/event_overview")


def write_complete_rows_report(
    events: DataFrame,
    output_dir: str,
    max_categories: int = 30,
    max_brands: int = 50,
    max_purchased_brands: int = 70,
) -> DataFrame:
    """Write top-N rankings of complete events to ``complete_rows_report``, and pre- and post-filter ``row_counts``."""
    events = require_schema(events, EVENTS_SCHEMA, "events")
    complete_rows = complete_events(events)
    purchase_counts = brand_purchase_counts(complete_rows).selectExpr(
        "'purchased_brand' AS section", "brand AS name", "purchases AS events"
    )
    limits = {
        "category": max_categories,
        "brand": max_brands,
        "purchased_brand": max_purchased_brands,
    }
    report = write_table(
        rank_value_counts(
            value_counts(complete_rows, SECTIONS).unionByName(purchase_counts), limits
        ),
        f"{output_dir}/complete_rows_report",
    )
    # Every complete event has a type, so the report's event type counts sum to the number of complete rows.
    complete_row_count = (
        report.filter("section = 'event_type'")
        .selectExpr("coalesce(sum(events), 0)")
        .scalar()
    )
    row_counts = events.agg(count("*").alias("rows_before")).withColumn(
        "rows_after", complete_row_count
    )
    write_table(row_counts, f"{output_dir}/row_counts")
    return report


def profile_events(events: DataFrame, output_dir: str) -> DataFrame:
    """Write a ``preview`` of the first five events, and return the log's column profile."""
    write_table(profiling.preview_rows(events, "event_seq"), f"{output_dir}/preview")
    return profiling.profile_table(events)


def downcast_tables(
    tables: Mapping[str, DataFrame], output_dir: str, floats: bool = False
) -> DataFrame:
    """Write each table under its name with the smallest safe integer types, and report the selected types.

    If ``floats`` is set, downcast doubles to 32-bit floats instead, and report the precision loss.
    """
    compute_ranges = profiling.float_ranges if floats else profiling.integer_ranges

    def downcast_table(name: str, df: DataFrame) -> DataFrame:
        ranges = write_table(compute_ranges(df), f"{output_dir}/{name}_ranges")
        write_table(profiling.downcast_columns(df, ranges), f"{output_dir}/{name}")
        return ranges.select(lit(name).alias("table_name"), "*")

    spark = next(iter(tables.values())).sparkSession
    return reduce(
        DataFrame.unionByName,
        in_parallel(spark, [partial(downcast_table, *item) for item in tables.items()]),
    )
