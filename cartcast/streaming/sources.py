"""Streaming Parquet sources that read incoming files or replay an existing table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.schemas import require_schema
from cartcast.storage import count_files, materialize_once

# Small row groups let all executors read a micro-batch in parallel, even when it has only a few files.
_ROW_GROUP_BYTES = 4 << 20


def stream_folder(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``input_dir``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir).select(*schema.names)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, work_dir: str, batches: int
) -> DataFrame:
    """Replay an entire table as a stream of approximately ``batches`` micro-batches, for a backfill.

    A micro-batch consists of whole files. A table with enough files is read in place; otherwise it is
    first split into smaller files in ``work_dir``, which later runs reuse.
    """
    df = require_schema(spark.read.parquet(path), schema, path)

    def split_into_files(output_dir: str) -> None:
        write_options = {
            "maxRecordsPerFile": math.ceil(df.count() / batches),
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        df.write.options(**write_options).parquet(output_dir, mode="overwrite")

    num_files = count_files(spark, path)
    if num_files < max(batches, 2):
        path = materialize_once(spark, path, work_dir, split_into_files)
        num_files = count_files(spark, path)
    return stream_folder(spark, path, schema, math.ceil(num_files / batches))
