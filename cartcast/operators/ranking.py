"""Exact ranks and running totals that avoid shuffling an entire group into one partition.

A window over a whole table, or over one model's scores, sorts all of its rows in a single task. This module
splits the sort order into contiguous slices, runs a window within each slice, and adds an offset from the
preceding slices. Only the slice totals, one row per slice, are sorted per group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright

from cartcast.functions.numbers import double_array
from cartcast.session import get_shuffle_partitions
from cartcast.storage import checkpoint

# Slices are hash-partitioned across tasks, so using several per task balances the load.
_SLICES_PER_TASK = 8
_MAX_SLICES = 1 << 15
_MIN_SLICE_ROWS = 100
_SAMPLES_PER_SLICE = 32
_SORTED_SLICE_ROWS = 1 << 13


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    *,
    slice_by: Sequence[str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (``name``) and a group total (``name_total``) for each entry in ``amounts``.

    Rows are ordered by ``slice_by`` ascending, then by ``order_by``. Group columns, slice columns and
    amounts must not be null. ``df`` is evaluated twice and must be deterministic.
    """
    keys = [*slice_by, *group_by]
    slice_window = Window.partitionBy(*group_by).orderBy(*slice_by)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *keys,
            *[
                F.sum(name).over(preceding_window).alias(f"{name}_before")
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The window output is already partitioned and sorted by the join keys, so a merge join doesn't reshuffle it.
    return (
        df.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(offsets.hint("merge"), keys)
        .withColumns(
            {name: expr(f"{name} + coalesce({name}_before, 0)") for name in amounts}
        )
        .drop(*[f"{name}_before" for name in amounts])
    )


def with_range_slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``slice`` for any sort order by range partitioning and sorting. The checkpoint fixes the sampled bounds."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumn(
            "slice", expr(f"monotonically_increasing_id() DIV {_SORTED_SLICE_ROWS}")
        )
    )


def with_value_slice(df: DataFrame, column: str, source: DataFrame) -> DataFrame:
    """Add a ``slice`` that increases with a numeric column, without shuffling or checkpointing ``df``.

    Boundaries come from a sample of up to about a million values from ``source``, the upstream table of ``df``.
    They affect only load balancing, never the results.
    """
    row_count = source.count()
    num_slices = min(_get_slice_count(df.sparkSession), row_count // _MIN_SLICE_ROWS)
    boundaries = []
    if num_slices > 1:
        sample = source.selectExpr(f"double({column})").sample(
            num_slices * _SAMPLES_PER_SLICE / row_count, seed=0
        )
        sorted_values = sorted(value for (value,) in sample.collect())
        boundaries = sorted(set(sorted_values[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]))
    df_with_boundaries = df.withColumn("boundaries", double_array(boundaries))
    return with_count_at_most(
        df_with_boundaries, "slice", "boundaries", column, len(boundaries)
    ).drop("boundaries")


def with_count_at_most(
    df: DataFrame, name: str, sorted_array: str, value: str, max_size: int
) -> DataFrame:
    """Add the count of elements <= ``value`` in an ascending array of up to ``max_size`` elements.

    The binary search is unrolled into projections because higher-order functions do not support codegen.
    """
    df = df.withColumn(name, lit(0))
    for bit in reversed(range(max_size.bit_length())):
        candidate = f"{name} + {1 << bit}"
        df = df.withColumn(
            name,
            expr(
                f"if(get({sorted_array}, {candidate} - 1) <= {value}, {candidate}, {name})"
            ),
        )
    return df


def get_random_slice(spark: SparkSession, random_value: Column) -> Column:
    """Return an order-preserving slice ID from the leading bits of a uniform 64-bit random value."""
    return shiftright(random_value, 64 - _get_slice_count(spark).bit_length())


def with_position(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a one-based ``bigint`` row number within each group. ``order_by`` must break all ties."""
    sliced = with_range_slice(df, [*group_by, *order_by])
    ranked = with_running_totals(
        sliced, {name: lit(1)}, slice_by=["slice"], order_by=order_by, group_by=group_by
    )
    return ranked.select(*df.columns, name)


def with_rank(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the row number from ``with_position``, cast to ``int`` to match ``row_number``."""
    return with_position(df, name, order_by, group_by).withColumn(
        name, col(name).cast("int")
    )


def get_top_n_per_group(
    df: DataFrame,
    limit: int,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``rank``.

    For small limits, Spark's window group limit optimization keeps only each input partition's top rows before
    the shuffle. Larger limits use ``with_rank``.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= group_limit_threshold:
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    else:
        ranked = with_rank(df, "rank", order_by, group_by)
    return ranked.filter(col("rank") <= limit)


def _get_slice_count(spark: SparkSession) -> int:
    return min(_SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_SLICES)
