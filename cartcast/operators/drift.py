"""Exact feature drift between a baseline table and a current table, without binning or sampling."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from cartcast.functions.levels import token_sql
from cartcast.operators.ranking import with_running_totals, with_value_slice
from cartcast.session import in_parallel


def compute_feature_drift(
    past: DataFrame,
    current: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Return both row counts, a ``distance`` in [0, 1] and the current table's ``unseen_rows`` for each ``feature``.

    Numeric features must be non-null. They use the Kolmogorov-Smirnov distance and count rows outside the past
    range as unseen. Categorical features treat null as a level, use the total variation distance and count rows
    with a new level as unseen. Both metrics are null if either table is empty.
    """
    spark = past.sparkSession
    columns = [*numeric, *categorical]
    combined = past.select(*columns, lit(True).alias("is_past")).union(
        current.select(*columns, lit(False))
    )
    n_past, n_current = _count_past_and_current(combined).first()
    abs_diff_template = (
        f"abs(try_divide({{}}, {n_past}) - try_divide({{}}, {n_current}))"
    )

    def compute_numeric_drift(name: str) -> DataFrame:
        counts = with_value_slice(
            _count_past_and_current(combined, name), name, source=combined
        )
        amounts = {"past_so_far": col("past"), "current_so_far": col("current")}
        return with_running_totals(
            counts, amounts, slice_by=["slice"], order_by=[name]
        ).selectExpr(
            f"'{name}' AS feature",
            f"max({abs_diff_template.format(*amounts)}) AS distance",
            "sum(if(past_so_far = 0 OR past_so_far - past = past_so_far_total, current, 0)) AS unseen_rows",
        )

    drift_dfs = in_parallel(
        spark, [partial(compute_numeric_drift, name) for name in numeric]
    )
    if categorical:
        stack_args = ", ".join(f"'{name}', {token_sql(name)}" for name in categorical)
        stacked = combined.selectExpr(
            "is_past", f"stack({len(categorical)}, {stack_args}) AS (feature, token)"
        )
        distance = expr(
            f"least(sum({abs_diff_template.format('past', 'current')}) / 2, 1) AS distance"
        )
        unseen_count = expr("sum(if(past = 0, current, 0)) AS unseen_rows")
        drift_dfs.append(
            _count_past_and_current(stacked, "feature", "token")
            .groupBy("feature")
            .agg(distance, unseen_count)
        )

    features = spark.range(0, 1, 1, 1).select(explode(lit(columns)).alias("feature"))
    return features.join(
        reduce(DataFrame.unionByName, drift_dfs), "feature", "left"
    ).selectExpr(
        "feature",
        f"{n_past}L AS past_rows",
        f"{n_current}L AS current_rows",
        *[
            f"if({n_past > 0 and n_current > 0}, {name}, NULL) AS {name}"
            for name in ("distance", "unseen_rows")
        ],
    )


def _count_past_and_current(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        expr("count_if(is_past) AS past"), expr("count_if(NOT is_past) AS current")
    )
