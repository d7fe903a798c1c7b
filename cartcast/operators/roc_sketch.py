"""Approximate ROC curves and AUC from per-class quantile sketches, avoiding a full sort of the scores.

Each sketch yields ``_SKETCH_POINTS`` equally weighted quantiles. The fraction above any threshold is within
``1 / (2 * _SKETCH_POINTS) + 1 / _SKETCH_ACCURACY`` = 0.00045 of the class's true fraction. This is a rank error
bound, so it holds regardless of tied or clustered scores. The input is the same as for ``cartcast.operators.roc``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    percentile_approx,
    row_number,
    spark_partition_id,
)

from cartcast.functions.numbers import double_array
from cartcast.operators.joins import lookup_join
from cartcast.operators.ranking import with_count_at_most
from cartcast.operators.roc import (
    area_under_curve,
    compute_roc_points,
    has_valid_score,
    compute_score_counts,
)
from cartcast.schemas import LABEL
from cartcast.storage import checkpoint

_SKETCH_POINTS = 2_000
_SKETCH_ACCURACY = 5_000

# Each input task produces one sketch per model and class. For large inputs, the merge is split across shards.
_TASKS_PER_SHARD = 256
_MAX_SHARDS = 64


def approx_roc_auc(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each group's exact class counts and its AUC to within 0.001. AUC is null if either class is missing."""
    return (
        _approx_threshold_counts(scored.filter(has_valid_score()), group_by)
        .groupBy(*group_by)
        .agg(
            expr(f"sum(positives) DIV {_SKETCH_POINTS} AS positives"),
            expr(f"sum(negatives) DIV {_SKETCH_POINTS} AS negatives"),
            area_under_curve().alias("auc"),
        )
    )


def approx_roc_curve(
    scored: DataFrame, group_by: Sequence[str], max_points: int = 400
) -> DataFrame:
    """Return the origin and up to ``max_points`` exact ROC points for each group that has both classes.

    The first pass selects evenly spaced thresholds along the approximate curve. The second counts the rows at or
    above each threshold. With 400 points, every point on the full curve is within 0.006 of a returned point.
    """
    if max_points < 2 or not group_by:
        raise ValueError(
            "a reduced curve needs at least two points and a grouping column"
        )
    valid_scores = scored.filter(has_valid_score()).select(*group_by, "score", LABEL)
    thresholds = checkpoint(
        _select_spaced_thresholds(
            _approx_threshold_counts(valid_scores, group_by), group_by, max_points
        )
    )

    with_salt_key = valid_scores.withColumn(
        "origin", F.hash("score", spark_partition_id())
    )
    joined = lookup_join(
        with_salt_key, thresholds, group_by, "inner", spread_by="origin"
    )
    with_bin_index = with_count_at_most(
        joined, "reached", "thresholds", "score", max_points
    )
    binned = with_bin_index.withColumn("score", expr("thresholds[reached - 1]"))
    return compute_roc_points(
        _with_cumulative_counts(compute_score_counts(binned, group_by), group_by),
        group_by,
    ).drop("tp", "fp")


def _approx_threshold_counts(
    valid_scores: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Estimate threshold counts from quantile sketches, scaled by ``_SKETCH_POINTS`` so they remain integers."""
    quantile_levels = double_array(
        (index + 0.5) / _SKETCH_POINTS for index in range(_SKETCH_POINTS)
    )
    sketches = (
        valid_scores.withColumn(
            "shard",
            expr(f"spark_partition_id() DIV {_TASKS_PER_SHARD} % {_MAX_SHARDS}"),
        )
        .groupBy(*group_by, LABEL, "shard")
        .agg(
            count("*").alias("size"),
            F.min("score").alias("lowest"),
            percentile_approx("score", quantile_levels, _SKETCH_ACCURACY).alias(
                "points"
            ),
        )
    )
    # Include the exact minimum score with zero weight so the curve ends at the same point as the exact curve.
    points = sketches.selectExpr(
        "*", "posexplode(array_prepend(points, lowest)) AS (place, score)"
    )
    weighted = points.withColumn("weight", expr("if(place = 0, 0, size)"))
    return _with_cumulative_counts(
        compute_score_counts(weighted, group_by, "weight"), group_by
    )


def _with_cumulative_counts(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add running totals. One window partition per group is safe because its number of scores is bounded."""
    running_window = Window.partitionBy(*group_by).orderBy(desc("score"))
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "point": row_number().over(running_window),
            "tp": F.sum("positives").over(running_window),
            "fp": F.sum("negatives").over(running_window),
            "tp_total": F.sum("positives").over(group_window),
            "fp_total": F.sum("negatives").over(group_window),
        }
    )


def _select_spaced_thresholds(
    curve: DataFrame, group_by: Sequence[str], max_points: int
) -> DataFrame:
    """Return ascending thresholds per group: the minimum score and the maximum of each equal curve segment."""
    segment = expr(
        f"greatest(1, ceil((tp / tp_total + fp / fp_total) / 2 * {max_points - 1})) AS stretch"
    )
    return (
        curve.filter("tp_total > 0 AND fp_total > 0")
        .groupBy(*group_by, segment)
        .agg(F.max("score").alias("highest"), F.min("score").alias("lowest"))
        .groupBy(*group_by)
        .agg(
            expr(
                "sort_array(array_union(collect_list(highest), array(min(lowest)))) AS thresholds"
            )
        )
    )
