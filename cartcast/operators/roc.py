"""Exact ROC curves, AUC, loss metrics and optimal thresholds, computed for all models in one pass.

The input has ``score``, ``is_purchased`` and non-null grouping columns such as ``model``. Rows whose label is
not 0 or 1, or whose score is outside [0, 1], are ignored. Tied scores are aggregated before sorting, and each
model's sort is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from cartcast.operators.ranking import with_running_totals, with_value_slice
from cartcast.schemas import LABEL

_MIN_PROBABILITY = 1e-15

# A positive-negative pair is concordant if the positive has the higher score. Ties count as half.
_TOTAL_PAIRS = "double(sum(positives)) * sum(negatives)"
_CONCORDANT_PAIRS = "sum(negatives * (tp - positives / 2))"


def has_valid_score() -> Column:
    """Check that the label is 0 or 1 and the score is in [0, 1]. A null result acts as false in a filter."""
    return expr(f"{LABEL} IN (0, 1) AND score >= 0 AND score <= 1")


def compute_score_counts(
    scored: DataFrame, group_by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct score, optionally weighted by ``weight_col``."""
    weight_sql = weight_col or "1"
    return scored.groupBy(*group_by, "score").agg(
        expr(f"sum({LABEL} * {weight_sql}) AS positives"),
        expr(f"sum((1 - {LABEL}) * {weight_sql}) AS negatives"),
    )


def compute_threshold_counts(
    scored: DataFrame, group_by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return score counts with each score's descending rank (``point``) and ``tp`` and ``fp`` at that threshold.

    ``tp_total`` and ``fp_total`` are the group's total positives and negatives.
    """
    return with_running_totals(
        _compute_sliced_score_counts(scored, group_by, weight_col),
        {"point": lit(1), "tp": col("positives"), "fp": col("negatives")},
        slice_by=["slice"],
        order_by=[desc("score")],
        group_by=group_by,
    )


def area_under_curve() -> Column:
    """Return an AUC aggregate over the output of ``compute_threshold_counts``. Tied pairs count as half."""
    return expr(f"try_divide({_CONCORDANT_PAIRS}, {_TOTAL_PAIRS})")


def compute_roc_curve(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve: the origin as point 0, then one point per distinct score, descending."""
    return compute_roc_points(compute_threshold_counts(scored, group_by), group_by)


def compute_roc_points(
    threshold_counts: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Convert the output of ``compute_threshold_counts`` to ROC points, including the origin."""
    with_origin = threshold_counts.selectExpr(
        "*", "explode(if(point = 1, array(true, false), array(false))) AS origin"
    )
    return with_origin.selectExpr(
        *group_by,
        "if(origin, 0, point) AS point",
        "if(origin, NULL, score) AS threshold",
        "if(origin, 0, tp) AS tp",
        "if(origin, 0, fp) AS fp",
        "try_divide(if(origin, 0, tp), tp_total) AS tpr",
        "try_divide(if(origin, 0, fp), fp_total) AS fpr",
    )


def compute_roc_auc(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each group's row count ``n`` and its ``auc``, which is null if either class is missing."""
    return compute_model_performance(scored, group_by).select(*group_by, "n", "auc")


def compute_model_performance(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each group's AUC, Gini coefficient, MSE, RMSE and log loss.

    These metrics need no global ranking. Each slice is aggregated independently; its negatives then form
    additional concordant pairs with all positives in higher-scoring slices.
    """
    window = (
        Window.partitionBy("slice", *group_by)
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_totals = (
        _compute_sliced_score_counts(scored, group_by)
        .withColumn("tp", F.sum("positives").over(window))
        .groupBy("slice", *group_by)
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            expr(f"{_CONCORDANT_PAIRS} AS pairs_won"),
            expr(
                "sum(positives * pow(1 - score, 2) + negatives * pow(score, 2)) AS squared_error"
            ),
            expr(
                f"sum(positives * {_negative_log_sql('score')} + negatives * {_negative_log_sql('1 - score')}) AS surprise"
            ),
        )
    )
    positives_above = F.sum("positives").over(
        Window.partitionBy(*group_by).orderBy("slice")
    ) - col("positives")
    return (
        slice_totals.withColumn("positives_above", positives_above.cast("double"))
        .groupBy(*group_by)
        .agg(
            expr("sum(positives + negatives) AS n"),
            expr(
                f"try_divide(sum(pairs_won + negatives * positives_above), {_TOTAL_PAIRS}) AS auc"
            ),
            expr("sum(squared_error) / sum(positives + negatives) AS mse"),
            expr("sum(surprise) / sum(positives + negatives) AS log_loss"),
        )
        .selectExpr(
            *group_by,
            "n",
            "auc",
            "2 * auc - 1 AS gini",
            "mse",
            "sqrt(mse) AS rmse",
            "log_loss",
        )
    )


def find_max_f1_threshold(
    scored: DataFrame, group_by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return each group's inclusive max-F1 threshold, with its F1 and counts. Ties go to the highest threshold."""
    candidate = expr(
        "struct(2 * tp / (tp + fp + tp_total) AS f1, score AS threshold, tp, fp, tp_total - tp AS fn)"
    )
    return (
        compute_threshold_counts(scored, group_by, weight_col)
        .groupBy(*group_by)
        .agg(F.max(candidate).alias("best"))
        .select(*group_by, "best.threshold", "best.f1", "best.tp", "best.fp", "best.fn")
    )


def predict_class(score_col: str, threshold: float | Column | None) -> Column:
    """Return 1 if score >= threshold, else 0; null if either is null or the score is outside [0, 1]."""
    score = col(score_col)
    return when(score.between(0, 1), (score >= threshold).cast("int"))


def _compute_sliced_score_counts(
    scored: DataFrame, group_by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute score counts for valid rows, with a ``slice`` ID that increases as the score decreases."""
    valid_scores = scored.filter(has_valid_score())
    sliced = with_value_slice(
        compute_score_counts(valid_scores, group_by, weight_col),
        "score",
        source=valid_scores,
    )
    return sliced.withColumn("slice", -col("slice"))


def _negative_log_sql(probability_sql: str) -> str:
    return f"-ln(greatest({probability_sql}, {_MIN_PROBABILITY}))"
