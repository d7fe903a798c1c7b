"""Helpers for starting streaming queries that write to tables.

Every streaming job takes ``every``, a trigger interval such as ``"1 minute"``. If omitted, the job processes
all available input and stops. In both modes it resumes from its checkpoint on restart.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartcast.sources.keyed_table import KeyedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State is never evicted, so use RocksDB to let it grow beyond the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize query startup across threads, because each start temporarily overrides the session config.
_STREAM_START_LOCK = threading.Lock()


def start_stream(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation into ``table`` as they change.

    Rows contain full aggregate values, not deltas, so replaying a micro-batch after a restart is idempotent.

    Each state partition commits a state store in every micro-batch, so use fewer ``state_partitions`` for
    low-cardinality keys. The default is the session's shuffle partition count if set, otherwise one per core.
    """
    spark = aggregated_df.sparkSession
    defaults = _ROCKSDB_STATE_STORE_CONF | {
        _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)
    }
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    with _STREAM_START_LOCK:
        settings = {
            key: spark.conf.get(key, default) for key, default in defaults.items()
        }
        if state_partitions is not None:
            settings[_SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
        with _override_conf(spark, settings):
            return start_stream(writer, f"{table.path}/_checkpoint", every)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A streaming query keeps a copy of the config it starts with."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
