"""Helpers for running vectorized code on executors over size-limited batches of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartcast import storage
from cartcast.llm.arrays import lengths_to_offsets, run_offsets
from cartcast.llm.text import TextBatch

# Intermediate arrays take about 40x the text size, so this keeps a Python worker's working set small and in cache.
BATCH_BYTES = 1 << 19

_supplied_contexts = WeakSet()
# Spark rejects a second file with the same name, so serialize uploads from threads that start operators concurrently.
_SHIPPING_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(storage.__file__).parent
    with _SHIPPING_LOCK:
        if sc in _supplied_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{storage.create_scratch_dir(spark, 'library')}/{package_dir.name}-tasks.zip"
        storage.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _supplied_contexts.add(sc)


def text_bytes() -> Column:
    """Cast ``text`` to binary so it is decoded in the task, where invalid UTF-8 becomes U+FFFD instead of raising."""
    return col("text").cast("string").cast("binary").alias("text")


def iter_text_batches(column: pa.Array | pa.ChunkedArray) -> Iterator[TextBatch]:
    """Yield consecutive batches of about ``BATCH_BYTES`` from a ``text_bytes`` column, without splitting any text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + 1
    split_points = run_offsets(lengths_to_offsets(sizes)[:-1] // BATCH_BYTES)
    for start, end in zip(split_points, split_points[1:]):
        yield TextBatch(
            raw and raw.decode(errors="replace")
            for raw in column[start:end].to_pylist()
        )


def annotate(
    docs: DataFrame,
    batch_fn: Callable[..., Mapping[str, object]],
    columns: str,
    *extra_cols: str,
) -> DataFrame:
    """Add ``columns`` (a DDL schema) by applying ``batch_fn`` to each batch of texts, without a shuffle.

    Only the text, followed by any ``extra_cols``, is sent to Python. Other columns stay in the JVM. An existing
    column with the same name as a new one is replaced.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_array, *extra_arrays = batch if extra_cols else [batch]
            for texts in iter_text_batches(text_array):
                result = batch_fn(
                    texts, *[values[: len(texts)] for values in extra_arrays]
                )
                extra_arrays = [values[len(texts) :] for values in extra_arrays]
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )

    # The generator blocks predicate pushdown, so filtering on an output column does not evaluate the UDF twice.
    annotated_df = docs.select(
        "*", inline(array(annotate_udf(text_bytes(), *extra_cols)))
    )
    return annotated_df.drop(
        *[docs[name] for name in docs.columns if name.lower() in schema.names]
    )


def pack_rows(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions, and select ``extra_cols`` alongside it."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Reverse ``pack_rows`` and add ``new_cols``, replacing any existing columns with the same names."""
    original_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            original_cols
            | {name: column.alias(name) for name, column in new_cols.items()}
        ).values()
    )


def group_records_by_text(text_idx: np.ndarray, n_texts: int, **fields) -> pa.Array:
    """Group flat field arrays into one list of structs per text. Records must be sorted by ascending ``text_idx``."""
    offsets = np.searchsorted(text_idx, np.arange(n_texts + 1)).astype(np.int32)
    records = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], names=list(fields)
    )
    return pa.ListArray.from_arrays(offsets, records)


def to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a Spark ``bigint`` column of hashes as ``uint64``."""
    return column.to_numpy().view(np.uint64)
