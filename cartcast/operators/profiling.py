"""Column-level data profiling. Each profile is computed in a single aggregation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType, NumericType

from cartcast.schemas import LABEL

# Bit widths of the signed integer types narrower than bigint.
_INTEGER_TYPE_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_FLOAT32_MAX = (2 - 2**-23) * 2**127


def profile_table(rows: DataFrame) -> DataFrame:
    """Return each column's position, type and non-null count, plus the table's total and complete row counts."""
    dtypes = dict(rows.dtypes)
    complete_count = count_if(
        F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in rows.columns))
    )
    return _summarize_columns(
        rows,
        rows.columns,
        lambda column: {
            "position": lit(rows.columns.index(column) + 1),
            "data_type": lit(dtypes[column]),
            "non_null_rows": count(column),
            "total_rows": count("*"),
            "complete_rows": complete_count,
        },
    )


def profile_features(features: DataFrame) -> DataFrame:
    """Return each column's kind (target, numeric or categorical), null count and exact distinct count."""

    def get_feature_kind(column: str) -> str:
        if column == LABEL:
            return "target"
        return (
            "numeric"
            if isinstance(features.schema[column].dataType, NumericType)
            else "categorical"
        )

    return _summarize_columns(
        features,
        features.columns,
        lambda column: {
            "kind": lit(get_feature_kind(column)),
            "total_rows": count("*"),
            "null_rows": count_if(isnull(column)),
            "distinct_values": count_distinct(column),
        },
    )


def integer_ranges(rows: DataFrame) -> DataFrame:
    """Return each integer column's min and max, and the smallest ``narrow_type`` that strictly contains them.

    Fractional columns are excluded because downcasting them loses precision. See ``float_ranges``.
    """

    def build_aggregates(column: str) -> dict[str, Column]:
        cases = " ".join(
            f"WHEN min(`{column}`) > {-(2 ** (bits - 1))} AND max(`{column}`) < {2 ** (bits - 1) - 1} THEN '{name}'"
            for name, bits in _INTEGER_TYPE_BITS.items()
        )
        return {
            "min_value": F.min(column).cast("bigint"),
            "max_value": F.max(column).cast("bigint"),
            "narrow_type": F.expr(f"CASE {cases} ELSE 'bigint' END"),
        }

    integer_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    return _summarize_columns(rows, integer_columns, build_aggregates)


def float_ranges(rows: DataFrame) -> DataFrame:
    """Return each double column's min and max, whether they fit a 32-bit float, and the resulting precision loss.

    Nulls and NaN are ignored. Price columns are excluded so that they are never rounded.
    """

    def build_aggregates(column: str) -> dict[str, Column]:
        value = when(~isnan(column), col(column))
        rounded = value.cast("float").cast("double")
        fits_float32 = F.max(F.abs(value)) < _FLOAT32_MAX
        # Adding zero normalizes -0.0 to 0.0.
        distinct_before = count_distinct(value + 0.0)
        distinct_after = count_distinct(rounded + 0.0)
        return {
            "min_value": F.min(value),
            "max_value": F.max(value),
            "narrow_type": when(fits_float32, "float").otherwise("double"),
            "changed_rows": when(fits_float32, count_if(rounded != value)).otherwise(0),
            "max_error": when(fits_float32, F.max(F.abs(rounded - value))).otherwise(
                0.0
            ),
            "distinct_before": distinct_before,
            "distinct_after": when(fits_float32, distinct_after).otherwise(
                distinct_before
            ),
        }

    double_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    return _summarize_columns(
        rows, [name for name in double_columns if "price" not in name], build_aggregates
    )


def downcast_columns(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cast columns to the types selected by ``integer_ranges`` or ``float_ranges``."""
    target_types = ranges.select("column_name", "narrow_type").collect()
    return rows.withColumns(
        {column: col(column).cast(narrow_type) for column, narrow_type in target_types}
    )


def preview_rows(rows: DataFrame, order_by: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows, sorted ascending by ``order_by``."""
    return rows.orderBy(order_by).limit(limit)


def _summarize_columns(
    rows: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with its ``column_name`` and the aggregates built by ``agg_fn``."""
    if not columns:
        raise ValueError("the table has no column of the kind to be described")
    summaries = [
        struct(
            lit(column).alias("column_name"),
            *[expr.alias(name) for name, expr in agg_fn(column).items()],
        )
        for column in columns
    ]
    return rows.agg(array(*summaries).alias("entries")).select(inline("entries"))
