"""Incremental refresh of stored events, cart labels and customer segments from a change feed.

Each job reads the Parquet event log at ``log_path`` once, for its initial load. An output directory is tied to that
log, and any other log is rejected. Later runs accept any batch of deliveries and write only the changes. A delivery
is applied only if its id is greater than the stored one, so batches can be split, reordered and replayed safely.
To recover from an interrupted run, replay its batch.
"""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartcast.functions.events import CART, PURCHASE, event_date, has_event_type
from cartcast.operators import rfm
from cartcast.operators.carts import CART_KEY, cart_labels
from cartcast.operators.feed import get_newer_deliveries
from cartcast.operators.joins import lookup_join
from cartcast.schemas import (
    BIGINT,
    DATED_EVENTS_SCHEMA,
    DOUBLE,
    EVENTS_SCHEMA,
    FEED_SCHEMA,
    INT,
    LABEL,
    PRICE,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
    require_schema,
)
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.tables import read_table, write_table
from cartcast.storage import materialize_once, stage_to_parquet

STORED_EVENTS_SCHEMA = build_schema(DATED_EVENTS_SCHEMA, last_delivery_id=BIGINT)

_LOGGED_LABELS_SCHEMA = build_schema(
    user_session=STRING, product_id=BIGINT, previous_is_purchased=INT
)
_CART_LABELS_SCHEMA = build_schema(
    user_session=STRING,
    product_id=BIGINT,
    event_seq=BIGINT,
    price=PRICE,
    is_purchased=INT,
    previous_is_purchased=INT,
)
_BUYER_PROFILES_SCHEMA = build_schema(
    user_id=BIGINT, last_purchase=TIMESTAMP_NTZ, frequency=BIGINT, monetary=DOUBLE
)
_HISTORY_SCHEMA = StructType(
    [
        field
        for field in STORED_EVENTS_SCHEMA
        if field.name not in ("category_code", "brand", "event_date")
    ]
)


def merge_event_feed(
    spark: SparkSession,
    log_path: str,
    batches: Iterable[DataFrame],
    output_dir: str,
    compact: bool = True,
) -> DataFrame:
    """Upsert batches of deliveries into the date-partitioned table ``event_log``, and return that table.

    An event whose date changes is visible only under its new date. ``compact`` also rewrites the affected date
    partitions; frequent small runs can rely on the table's automatic compaction instead.
    """
    table = KeyedTable(
        spark,
        f"{output_dir}/event_log",
        STORED_EVENTS_SCHEMA,
        ["event_seq"],
        "event_date",
    )
    materialize_once(
        spark,
        log_path,
        table.path,
        lambda _: table.replace(_read_event_log(spark, log_path)),
    )
    for batch_number, batch in enumerate(batches, start=1):
        updates = get_newer_deliveries(
            require_schema(batch, FEED_SCHEMA, f"feed batch {batch_number}"),
            table.read(),
        )
        updates = stage_to_parquet(updates, "deliveries")
        if not updates.isEmpty():
            table.merge(updates.withColumn("event_date", event_date()))
    if compact:
        table.compact()
    return table.read()


def refresh_cart_labels(
    spark: SparkSession, log_path: str, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Incrementally update the ``cart_labels`` table from the feed, and return that table.

    Only the affected (session, product) keys are relabelled, using the cart and purchase event history stored with
    the table. ``previous_is_purchased`` is the label computed from the original log, before any feed updates.
    """
    key_cols = list(CART_KEY)
    event_filter = has_event_type(CART, PURCHASE)
    table = KeyedTable(
        spark, f"{output_dir}/cart_labels", _CART_LABELS_SCHEMA, key_cols
    )
    history = _get_history_table(table)
    initial_labels_path = f"{table.path}/logged"
    compute_labels = partial(cart_labels, columns=[*key_cols, "event_seq", "price"])

    def initialize_tables(_: str) -> None:
        history.replace(_read_event_log(spark, log_path).filter(event_filter))
        table.replace(
            compute_labels(history.read()).withColumn(f"previous_{LABEL}", col(LABEL))
        )
        write_table(
            table.read().select(*_LOGGED_LABELS_SCHEMA.names), initial_labels_path
        )

    def recompute_labels(events: DataFrame) -> DataFrame:
        return compute_labels(events).join(
            read_table(spark, initial_labels_path, _LOGGED_LABELS_SCHEMA),
            key_cols,
            "left",
        )

    materialize_once(spark, log_path, table.path, initialize_tables)
    _apply_feed(feed, table, event_filter, recompute_labels, gone="event_seq IS NULL")
    return table.read()


def refresh_rfm_segments(
    spark: SparkSession,
    log_path: str,
    feed: DataFrame,
    output_dir: str,
    as_of: datetime,
) -> DataFrame:
    """Incrementally update ``buyer_profiles`` from the feed, then write and return ``segments`` for all buyers.

    Profiles are recomputed only for users whose purchases changed, using the purchase history stored with the table.
    Segments are recomputed for all buyers, because any change can shift the quartiles.
    """
    table = KeyedTable(
        spark, f"{output_dir}/buyer_profiles", _BUYER_PROFILES_SCHEMA, ["user_id"]
    )
    history = _get_history_table(table)

    def build_profiles(events: DataFrame) -> DataFrame:
        return rfm.build_buyer_profiles(rfm.build_session_orders(events))

    def initialize_tables(_: str) -> None:
        history.replace(
            _read_event_log(spark, log_path).filter(has_event_type(PURCHASE))
        )
        table.replace(build_profiles(history.read()))

    materialize_once(spark, log_path, table.path, initialize_tables)
    _apply_feed(
        feed, table, has_event_type(PURCHASE), build_profiles, gone="frequency IS NULL"
    )
    segments = rfm.segment_buyers(rfm.with_recency(table.read(), as_of))
    return write_table(
        segments.select("user_id", *rfm.MEASURES, "rfm_label"), f"{output_dir}/segments"
    )


def _apply_feed(
    feed: DataFrame,
    table: KeyedTable,
    event_filter: Column,
    transform: Callable[[DataFrame], DataFrame],
    gone: str,
) -> None:
    """Recompute with ``transform`` the rows of ``table`` affected by feed changes to events matching ``event_filter``."""
    feed = require_schema(feed, FEED_SCHEMA, "feed")
    key_cols = list(table.key)
    history = _get_history_table(table)
    stored_events = history.read()
    updates = stage_to_parquet(
        get_newer_deliveries(feed, stored_events).select(*_HISTORY_SCHEMA.names),
        "deliveries",
    )
    if updates.isEmpty():
        return
    # A correction may change an event's key, so recompute the keys of all its versions.
    versions = (
        stored_events.unionByName(feed, allowMissingColumns=True)
        .filter(event_filter)
        .join(updates, "event_seq", "left_semi")
    )
    affected_keys = stage_to_parquet(
        versions.select(*key_cols).dropna().distinct(), "touched"
    )
    affected_events = lookup_join(
        stored_events.filter(event_filter),
        affected_keys,
        key_cols,
        "left_semi",
        spread_by="event_seq",
    )
    current_events = affected_events.join(
        updates, "event_seq", "left_anti"
    ).unionByName(updates)
    table.merge(
        affected_keys.join(transform(current_events), key_cols, "left"),
        delete_where=gone,
    )
    # Commit the deliveries last, so that a retry reprocesses them if the run fails before this point.
    history.merge(updates)


def _get_history_table(table: KeyedTable) -> KeyedTable:
    """Return the history table, which holds the source events of ``table`` and all feed events with their delivery ids."""
    return KeyedTable(
        table.spark, f"{table.path}/events", _HISTORY_SCHEMA, ["event_seq"]
    )


def _read_event_log(spark: SparkSession, log_path: str) -> DataFrame:
    events = require_schema(spark.read.parquet(log_path), EVENTS_SCHEMA, "events")
    return events.withColumns(
        {"event_date": event_date(), "last_delivery_id": lit(None).cast(BIGINT)}
    )
