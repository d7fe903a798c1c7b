"""Reading and writing Parquet tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast import schemas, storage
from cartcast.session import in_parallel

# Required schema for each table in a data directory. Tables are stored as ``<name>.parquet``.
CATALOG = {
    "shop_events": schemas.EVENTS_SCHEMA,
    "event_feed": schemas.FEED_SCHEMA,
    "event_csv_lines": schemas.CSV_LINES_SCHEMA,
    "past_carts": schemas.FEATURE_TABLE_SCHEMA,
    "model_scores": schemas.MODEL_SCORES_SCHEMA,
    "fold_scores": schemas.FOLD_SCORES_SCHEMA,
    "orders": schemas.ORDERS_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a catalog table and validate its stored schema against the declared one."""
    return schemas.require_schema(
        spark.read.parquet(get_table_path(data_dir, name)), CATALOG[name], name
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite the table at ``path`` and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    writer = (
        rows.write
        if partition_by is None
        else rebalance_for_write(rows, partition_by).write.partitionBy(partition_by)
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        storage.reserve_output_dir(spark, path), mode="overwrite"
    )
    return read_table(spark, path, rows.schema)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables in parallel with ``write_table``, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, rows, f"{output_dir}/{name}")
        for name, rows in tables.items()
    ]
    return dict(zip(tables, in_parallel(spark, writes)))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, keeping all columns, including partition columns, in schema order."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*[f"`{name}`" for name in schema.names])
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table with ``read_table``, or return an empty DataFrame if ``path`` does not exist."""
    return (
        read_table(spark, path, schema)
        if storage.exists(spark, path)
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def rebalance_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` to avoid small files in a partitioned write. Spark splits oversized partitions."""
    return rows.hint("rebalance", column)
