"""Level counts, label encoding and one-hot encoding for categorical columns.

Encoding dictionaries are distributed tables, so columns can have any cardinality. Null is treated as a level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, asc_nulls_last, col, expr, lit
from pyspark.sql.types import IntegralType

from cartcast.functions.levels import decode_level_token, token_sql
from cartcast.operators.joins import can_broadcast, lookup_join
from cartcast.operators.ranking import with_rank
from cartcast.schemas import LABEL
from cartcast.storage import checkpoint


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``token`` and ``count`` of each distinct value of each ``feature``.

    For integer columns, ``number`` holds the original value so that levels can be sorted numerically.
    """
    stack_args = []
    for column in columns:
        number_sql = (
            f"`{column}`"
            if isinstance(df.schema[column].dataType, IntegralType)
            else "NULL"
        )
        stack_args.append(f"'{column}', {token_sql(column)}, bigint({number_sql})")
    stacked = df.selectExpr(
        f"stack({len(columns)}, {', '.join(stack_args)}) AS (feature, token, number)"
    )
    return stacked.groupBy("feature", "token", "number").count()


def build_label_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each feature's levels a zero-based ``code``: integers sort by value, strings by code point, null last."""
    ranked = with_rank(
        count_levels(df, columns),
        "rank",
        [asc_nulls_last("number"), "token"],
        ["feature"],
    )
    return ranked.select(
        "feature",
        (col("rank") - 1).alias("code"),
        decode_level_token("token").alias("level"),
    )


def apply_label_encoding(
    df: DataFrame, dictionaries: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Replace each column's values with their codes, or null for values missing from the dictionaries.

    ``dictionaries`` should be stored or checkpointed. ``key`` is the column that uniquely identifies a row.
    """
    # If the full table is too large to broadcast, check each dictionary so that only oversized ones need a shuffle.
    is_broadcastable = can_broadcast(dictionaries) or None
    encoded = df
    for column in columns:
        codes = dictionaries.filter(col("feature") == column).selectExpr(
            f"{token_sql('level')} AS token", "code"
        )
        token = expr(token_sql(column))
        joined = lookup_join(
            encoded.withColumn("token", token),
            codes,
            ["token"],
            "left",
            spread_by=key,
            key_source=df.withColumn("token", token),
            small=is_broadcastable,
        )
        encoded = joined.withColumn(column, col("code")).drop("token", "code")
    return encoded


def build_design_matrix(
    df: DataFrame, key: str, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Build a sparse design matrix as (key, ``feature``, ``slot``, ``value``), with one row per key and predictor.

    Numeric features occupy the first slots, followed by a one-hot block for each categorical feature.
    """
    block_index = array_position(lit(list(categorical)), col("feature"))
    ranked = with_rank(
        count_levels(df, categorical),
        "rank",
        [block_index, asc_nulls_last("number"), "token"],
    )
    slots = ranked.select(
        "feature",
        (col("rank") + (len(numeric) - 1)).alias("code"),
        decode_level_token("token").alias("level"),
    )
    stack_args = [
        f"'{column}', {slot}, double(`{column}`)" for slot, column in enumerate(numeric)
    ]
    stack_args += [f"'{column}', `{column}`, 1D" for column in categorical]
    return apply_label_encoding(df, checkpoint(slots), categorical, key).selectExpr(
        key,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, slot, value)",
    )


def compute_conversion_by_level(carts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute class counts and purchase rate per column and level, with overall totals under feature ``all``."""
    stack_args = [
        "'all', 'all'",
        *[f"'{column}', string(`{column}`)" for column in columns],
    ]
    return (
        carts.selectExpr(
            LABEL,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, level)",
        )
        .groupBy("feature", "level")
        .agg(
            expr(f"count_if({LABEL} = 1) AS purchased"),
            expr(f"count_if({LABEL} = 0) AS not_purchased"),
        )
        .withColumn(
            "purchase_rate", expr("try_divide(purchased, purchased + not_purchased)")
        )
    )
