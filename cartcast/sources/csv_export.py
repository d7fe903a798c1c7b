"""Lossless CSV export and import for exchanging tables with other tools.

The dialect is RFC 4180 with a header. Nulls are written as empty fields and empty strings as ``""``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from cartcast.schemas import (
    CART_FEATURES_SCHEMA,
    STRING,
    InvalidInput,
    require_binary_label,
)
from cartcast.storage import reserve_output_dir

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so files are not splittable. Cap the file size to preserve read parallelism.
_ROWS_PER_FILE = 500_000

# By default Spark reads both empty fields and ``""`` as null. With a custom ``nullValue``, it substitutes that
# value for empty fields only, so empty strings are preserved. A random sentinel avoids collisions with real data.
_NULL_SENTINEL = uuid.uuid4().hex


def write_csv(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to CSV, overwriting any previous export, and return the data read back from the files.

    ``folders`` lists the partition columns, such as ``model``. They must be string columns without nulls.
    """
    (
        rows.write.options(
            **_CSV_OPTIONS,
            lineSep="\n",
            maxRecordsPerFile=_ROWS_PER_FILE,
            partitionOverwriteMode="static",
        )
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .partitionBy(*folders)
        .csv(reserve_output_dir(rows.sparkSession, path), mode="overwrite")
    )
    return read_csv(rows.sparkSession, path, rows.schema, folders)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    folders: Sequence[str] = (),
    line_end: str | None = "\n",
) -> DataFrame:
    """Read a CSV export with an explicit schema. A header mismatch or malformed value fails the job.

    Pass ``line_end=None`` to auto-detect the line ending of files written by other tools.
    """
    reader = (
        _build_reader(spark, line_end)
        .schema(schema)
        .options(enforceSchema=False, mode="FAILFAST")
    )
    df = reader.csv(path)
    # Empty strings are written to the same partition directory as nulls, so restore them on read.
    return df.fillna("", list(folders)).select(*schema.names) if folders else df


def read_feature_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = CART_FEATURES_SCHEMA,
    line_end: str | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` for modelling, regardless of their order in the files.

    Extra columns, such as a row index, are dropped. Raises ``InvalidInput`` if a column is missing or a
    label is not 0 or 1.
    """
    return require_binary_label(
        read_csv_by_header(spark, path, schema, line_end).select(*schema.names), path
    )


def read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = None
) -> DataFrame:
    """Read the columns in ``schema`` by header name, followed by any other named columns as strings.

    Raises ``InvalidInput`` if a schema column is missing from the header.
    """
    header_row = _build_reader(spark, line_end).csv(path, header=False).first() or ()
    header = [_NULL_SENTINEL if name is None else name for name in header_row]
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise InvalidInput(f"{path}: the header lacks {', '.join(missing_columns)}")
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, STRING)
            for name in header
        ]
    )
    extra_columns = [
        f"`{name}`" for name in header_row if name and name not in schema.names
    ]
    return read_csv(spark, path, file_schema, line_end=line_end).select(
        *schema.names, *extra_columns
    )


def _build_reader(spark: SparkSession, line_end: str | None) -> DataFrameReader:
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL
    )
    return reader if line_end is None else reader.option("lineSep", line_end)
