"""Calibration of model scores to purchase probabilities, using one isotonic regression per model."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cartcast.operators.comparison import unpivot_model_scores
from cartcast.operators.roc import has_valid_score, compute_score_counts
from cartcast.session import in_parallel
from cartcast.storage import stage_to_parquet


def fit_calibration(
    fold_scores: DataFrame, models: Sequence[str]
) -> dict[str, IsotonicRegressionModel]:
    """Fit an isotonic regression calibrator for each model that has valid out-of-fold scores.

    Scores are not binned. Equal scores are pre-aggregated, so a score shared by many carts does not become a hot key.
    """
    counts = compute_score_counts(
        unpivot_model_scores(fold_scores, models).filter(has_valid_score()), ["model"]
    )
    rates = counts.selectExpr(
        "model",
        "score",
        "double(positives + negatives) AS carts",
        "positives / carts AS rate",
    )
    rates = stage_to_parquet(rates, "purchase-rates")
    scored_models = sorted(
        name for (name,) in rates.select("model").distinct().collect()
    )
    jobs = []
    for name in scored_models:
        estimator = IsotonicRegression(
            featuresCol="known", labelCol="rate", weightCol="carts", predictionCol=name
        )
        jobs.append(
            partial(
                estimator.fit,
                rates.filter(col("model") == name).withColumnRenamed("score", "known"),
            )
        )
    return dict(zip(scored_models, in_parallel(fold_scores.sparkSession, jobs)))


def with_calibrated_score(
    scored_df: DataFrame, calibrators: Mapping[str, IsotonicRegressionModel]
) -> DataFrame:
    """Add ``calibrated_score``, interpolated linearly between the training scores and clamped outside their range.

    It is null if ``score`` is not between 0 and 1, or the row's ``model`` has no calibrator.
    """
    is_valid = col("score").between(0, 1)
    df = scored_df.withColumn("known", when(is_valid, col("score")).otherwise(0.0))
    calibrated = lit(None)
    for name, calibrator in calibrators.items():
        df = calibrator.transform(df)
        calibrated = when(is_valid & (col("model") == name), col(name)).otherwise(
            calibrated
        )
    return df.select(
        *scored_df.columns, calibrated.cast("double").alias("calibrated_score")
    )
