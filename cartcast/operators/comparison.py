"""Evaluate and compare models across folds, feature sets and groups of carts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from cartcast.operators.confusion import is_valid_prediction
from cartcast.operators.ranking import with_position
from cartcast.operators.roc import (
    has_valid_score,
    find_max_f1_threshold,
    predict_class,
    compute_roc_auc,
)
from cartcast.schemas import LABEL
from cartcast.storage import stage_to_parquet


def unpivot_model_scores(wide_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Unpivot the per-model score columns into rows with ``model`` and ``score``."""
    # Use ``stack`` because Spark would not reuse a shuffle shared by two plan branches below ``unpivot``.
    stack_args = ", ".join(f"'{name}', `{name}`" for name in models)
    return wide_df.selectExpr(
        "*", f"stack({len(models)}, {stack_args}) AS (model, score)"
    ).drop(*models)


def leaderboard(
    aucs: DataFrame, ensemble: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compare the ``ensemble`` with the base model that has the highest ``auc``, and report the AUC gain."""
    is_ensemble = col("model") == ensemble
    base_candidate = when(
        ~is_ensemble & col("auc").isNotNull(),
        expr("struct(-auc AS deficit, model, auc)"),
    )
    return (
        aucs.groupBy(*group_by)
        .agg(
            F.min(base_candidate).alias("best"),
            F.max(when(is_ensemble, col("auc"))).alias("ensemble_auc"),
        )
        .selectExpr(
            *group_by,
            "best.model AS best_base_model",
            "best.auc AS best_base_auc",
            "ensemble_auc",
            "ensemble_auc - best.auc AS ensemble_gain",
        )
    )


def cross_validation_summary(
    fold_scores: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Compute each model's AUC per fold, with the mean and sample standard deviation across folds."""
    model_window = Window.partitionBy("model")
    return compute_roc_auc(
        unpivot_model_scores(fold_scores, models), ["model", "fold"]
    ).withColumns(
        {
            "mean_auc": avg("auc").over(model_window),
            "sd_auc": stddev_samp("auc").over(model_window),
        }
    )


def classify_at_tuned_thresholds(
    scored: DataFrame, fold_scores: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Classify each cart once per model, at the threshold that maximises that model's out-of-fold F1."""
    # Safe to broadcast: at most one row per model.
    thresholds = find_max_f1_threshold(
        unpivot_model_scores(fold_scores, models), ["model"]
    ).select("model", "threshold")
    return (
        scored.filter(col("model").isin(*models))
        .select("cart_id", "model", "score", LABEL)
        .distinct()
        .join(broadcast(thresholds), "model", "left")
        .select("cart_id", "model", "threshold", "score", LABEL)
        .withColumn("predict", predict_class("score", col("threshold")))
    )


def paired_lift(
    predictions: DataFrame, candidate_set: str, baseline_set: str
) -> DataFrame:
    """Compare two feature sets per model, using only carts that have a score and the same label in both.

    Returns the correct prediction counts and AUC for each feature set, and the AUC gain from the extra feature.
    """
    variants = {"with": candidate_set, "without": baseline_set}
    agg_exprs = [
        F.max(when(col("feature_set") == feature_set, expr(value))).alias(
            f"{name}_{variant}"
        )
        for variant, feature_set in variants.items()
        for name, value in (("score", "score"), ("right", f"predict = {LABEL}"))
    ]
    paired = stage_to_parquet(
        predictions.filter(has_valid_score() & is_valid_prediction())
        .groupBy("model", "cart_id", LABEL)
        .agg(*agg_exprs)
        .filter("score_with IS NOT NULL AND score_without IS NOT NULL")
        .drop("cart_id"),
        "paired-predictions",
    )
    agreement = paired.groupBy("model").agg(
        expr("count(*) AS carts"),
        expr("count_if(right_with AND right_without) AS both_right"),
        expr("count_if(right_with AND NOT right_without) AS only_with_right"),
        expr("count_if(NOT right_with AND right_without) AS only_without_right"),
        expr("count_if(NOT right_with AND NOT right_without) AS both_wrong"),
    )
    scored = paired.unpivot(
        ["model", LABEL], [f"score_{variant}" for variant in variants], "side", "score"
    )
    aucs = (
        compute_roc_auc(scored, ["model", "side"])
        .groupBy("model")
        .agg(
            *[
                expr(
                    f"max(auc) FILTER (WHERE side = 'score_{variant}') AS auc_{variant}"
                )
                for variant in variants
            ]
        )
    )
    return agreement.join(aucs, "model").withColumn(
        "auc_gain", expr("auc_with - auc_without")
    )


def calibration_bins(
    scored: DataFrame, group_by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed purchase rate in equal-width score bins.

    A group's ``calibration_error`` is the mean absolute difference between the two, weighted by bin row count.
    """
    window = Window.partitionBy(*group_by)
    error = F.sum(F.abs(col("n") * col("mean_score") - col("purchases"))).over(
        window
    ) / F.sum("n").over(window)
    return (
        scored.filter(has_valid_score())
        .groupBy(
            *group_by,
            expr(f"int(least(floor({num_bins} * score), {num_bins - 1}))").alias(
                "band"
            ),
        )
        .agg(
            expr("count(*) AS n"),
            expr(f"sum({LABEL}) AS purchases"),
            expr("avg(score) AS mean_score"),
        )
        .withColumns(
            {"purchase_rate": expr("purchases / n"), "calibration_error": error}
        )
    )


def errors_by_dimension(
    predictions: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Count carts, false positives and false negatives for each value (``name``) of each string ``dimension``.

    Values are ranked by descending error count within their dimension.
    """
    entries = [
        struct(lit(name).alias("dimension"), column.alias("name"))
        for name, column in dimensions.items()
    ]
    counts = (
        predictions.select(LABEL, "predict", inline(array(*entries)))
        .groupBy("dimension", "name")
        .agg(
            expr("count(*) AS carts"),
            expr(f"count_if({LABEL} = 1) AS purchased"),
            expr(f"count_if(predict > {LABEL}) AS fp"),
            expr(f"count_if(predict < {LABEL}) AS fn"),
        )
        .withColumn("error_rate", expr("(fp + fn) / carts"))
    )
    return with_position(
        counts, "rank", [expr("fp + fn").desc(), "name"], ["dimension"]
    )
