"""Reporting and recalibration jobs for stored predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from cartcast.models.calibration import fit_calibration, with_calibrated_score
from cartcast.models.learners import load_classifiers, save_classifiers
from cartcast.operators.confusion import (
    compute_confusion_counts,
    build_confusion_table,
    is_valid_prediction,
)
from cartcast.schemas import INT, LABEL, STRING, build_schema, require_schema
from cartcast.sources.tables import write_table, write_tables


def write_confusion_report(
    predictions: DataFrame, group_by: Sequence[str], output_dir: str
) -> DataFrame:
    """Write and return the per-model ``confusion_report``, and write invalid row counts to ``invalid_rows``."""
    schema = build_schema(
        **dict.fromkeys(group_by, STRING), is_purchased=INT, predict=INT
    )
    predictions = require_schema(predictions, schema, "predictions")
    invalid_counts = predictions.groupBy(*group_by).agg(
        count("*").alias("total_rows"),
        (count("*") - count_if(is_valid_prediction())).alias("invalid_rows"),
    )
    report = build_confusion_table(compute_confusion_counts(predictions, group_by))
    return write_tables(
        {"confusion_report": report, "invalid_rows": invalid_counts}, output_dir
    )["confusion_report"]


def recalibrate(
    scored: DataFrame,
    fold_scores: DataFrame,
    model_names: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Fit and save calibration ``mappings`` from out-of-fold scores, then apply them to write ``calibrated_scores``."""
    spark = scored.sparkSession
    save_classifiers(
        spark, fit_calibration(fold_scores, model_names), f"{output_dir}/mappings"
    )
    cart_scores = (
        scored.filter(col("model").isin(*model_names))
        .select("cart_id", "model", "score", LABEL)
        .distinct()
    )
    calibrated = with_calibrated_score(
        cart_scores, load_classifiers(spark, f"{output_dir}/mappings")
    )
    return write_table(calibrated, f"{output_dir}/calibrated_scores")
