"""Read the shop's raw event CSV files line by line, so that each line can be accepted or rejected.

A landing directory has one of two layouts:

* Flat: ``<folder>/events-2019-10-01.csv``, as delivered by collectors.
* Partitioned: ``<folder>/file_name=events-2019-10-01.csv/part-00000...``, as written by ``restore_files``.
  This lets multiple tasks write one very large file in parallel.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substring, when
from pyspark.sql.streaming import DataStreamReader

from cartcast import storage
from cartcast.functions.csv_fields import (
    parse_integer,
    parse_price,
    parse_time,
    split_fields,
)
from cartcast.schemas import (
    CSV_LINES_SCHEMA,
    EVENT_FIELDS,
    InvalidInput,
    require_schema,
)

HEADER = ",".join(EVENT_FIELDS)

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTION_REASONS = ("shape", "time", "number")

_INGEST_METADATA_COLUMNS = ("event_seq", "event_date", "file_name", "batch_id")
_PART_NUMBER = "int(substring_index(substring(_metadata.file_name, length('part-') + 1, 10), '-', 1))"
_PARSERS = {
    "event_time": parse_time,
    "product_id": parse_integer,
    "price": parse_price,
    "user_id": parse_integer,
}

# Readers strip a byte order mark (BOM) at the start of a file, and any line may end up first in a part file. In
# the partitioned layout, lines starting with a BOM or with this sentinel are escaped by prepending the sentinel.
_SENTINEL_CHAR = "\x1b"
_BYTE_ORDER_MARK = "\ufeff"


def restore_files(spark: SparkSession, archive_path: str, folder: str) -> str:
    """Write a table of raw lines to a partitioned landing directory, preserving line order, and return its path.

    A fully restored directory is not rewritten, so a resumed job sees the same files.
    """
    needs_escape = substring("line_text", 1, 1).isin(_SENTINEL_CHAR, _BYTE_ORDER_MARK)
    escaped_text = when(
        needs_escape, concat(lit(_SENTINEL_CHAR), "line_text")
    ).otherwise(col("line_text"))
    writer = (
        require_schema(spark.read.parquet(archive_path), CSV_LINES_SCHEMA, archive_path)
        .repartitionByRange("file_name", "line_id")
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", escaped_text.alias("line_text"))
        .write.partitionBy("file_name")
        .options(maxRecordsPerFile=0, partitionOverwriteMode="static")
        .mode("overwrite")
    )
    return storage.materialize_once(spark, archive_path, folder, writer.text)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name`` and ``line_text``, plus the per-file sort keys ``part``, ``block`` and ``arrival``.

    A block is one input split, so its size is bounded. Split boundaries may differ between reads, so
    materialize the result before using the ordering more than once.
    """
    is_partitioned = _is_partitioned(spark, folder)
    return _read_text_files(spark.read, folder, is_partitioned).selectExpr(
        *_get_name_and_text_exprs(is_partitioned),
        f"{_PART_NUMBER if is_partitioned else 0} AS part",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS arrival",
    )


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from incoming files. An initially empty directory is treated as flat."""
    is_partitioned = _is_partitioned(spark, folder)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _read_text_files(reader, folder, is_partitioned).selectExpr(
        *_get_name_and_text_exprs(is_partitioned)
    )


def parse_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Add the typed event fields and a ``status``: accepted, skipped, or the first validation rule that fails.

    Empty lines and headers are skipped. The rules are ``shape`` (field count matches the header and quoting
    is valid), ``time`` and ``number``. Empty fields become null and pass validation. Values are not trimmed.

    ``header`` may list the event fields in any order. Any additional columns are kept for ``get_extra_columns``.
    """
    columns = header.split(",")
    if any(columns.count(name) != 1 for name in EVENT_FIELDS):
        raise InvalidInput(f"the header must name each of these once: {HEADER}")
    used_names = [
        name.lower() for name in (*columns, *_INGEST_METADATA_COLUMNS) if name
    ]
    if len(set(used_names)) < len(used_names):
        raise InvalidInput(
            f"the header must not repeat a name, or use one of these: {', '.join(_INGEST_METADATA_COLUMNS)}"
        )
    raw_exprs = {
        name: f"nullif(get(fields, {columns.index(name)}), '')" for name in EVENT_FIELDS
    }
    parsed_columns = {name: F.expr(expr) for name, expr in raw_exprs.items()}
    parsed_columns |= {
        name: parse(parsed_columns[name]) for name, parse in _PARSERS.items()
    }
    extra_exprs = [
        f"nullif(get(fields, {columns.index(name)}), '')"
        for name in _get_extra_column_names(header)
    ]
    parsed_columns["extra"] = F.expr(
        f"CAST(array({', '.join(extra_exprs)}) AS ARRAY<STRING>)"
    )

    def has_parse_error(*names: str) -> Column:
        return F.expr(
            " OR ".join(
                f"({name} IS NULL AND {raw_exprs[name]} IS NOT NULL)" for name in names
            )
        )

    status = (
        when(col("line_text").isin("", header), SKIPPED)
        .when(F.expr(f"array_size(fields) IS DISTINCT FROM {len(columns)}"), "shape")
        .when(has_parse_error("event_time"), "time")
        .when(has_parse_error("product_id", "price", "user_id"), "number")
        .otherwise(ACCEPTED)
    )
    return (
        lines.withColumn("fields", split_fields(col("line_text")))
        .withColumns(parsed_columns)
        .withColumn("status", status)
        .drop("fields")
    )


def get_extra_columns(header: str) -> list[Column]:
    """Return the extra columns from ``parse_lines`` as strings, excluding unnamed (row index) columns."""
    return [
        col("extra")[index].alias(name)
        for index, name in enumerate(_get_extra_column_names(header))
    ]


def _get_extra_column_names(header: str) -> list[str]:
    return [name for name in header.split(",") if name and name not in EVENT_FIELDS]


def _is_partitioned(spark: SparkSession, folder: str) -> bool:
    return storage.has_glob_match(spark, folder, "file_name=*")


def _read_text_files(
    reader: DataFrameReader | DataStreamReader, folder: str, is_partitioned: bool
) -> DataFrame:
    return reader.schema(
        "value string, file_name string" if is_partitioned else "value string"
    ).text(folder)


def _get_name_and_text_exprs(is_partitioned: bool) -> list[str]:
    if is_partitioned:
        return [
            "file_name",
            f"if(startswith(value, '{_SENTINEL_CHAR}'), substring(value, 2), value) AS line_text",
        ]
    return [
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line_text",
    ]
