"""Evaluation of stored predictions from previously trained models, per feature set and model."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.models.learners import BASE_MODELS
from cartcast.models.stacking import STACKED
from cartcast.operators import comparison, confusion, roc, roc_sketch
from cartcast.plans import predictions, reports
from cartcast.sources.csv_export import write_csv
from cartcast.sources.tables import load_table
from cartcast.storage import make_unique_path

_MODEL_KEYS = ("feature_set", "model")


def confusion_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's predictions as CSV, and report its confusion matrix from those files."""
    output_dir = output_dir or make_unique_path(spark, "confusion")
    predicted_labels = load_table(spark, data_dir, "model_scores").drop("score")
    exported_labels = write_csv(
        predicted_labels, f"{output_dir}/predictions", _MODEL_KEYS
    )
    return predictions.write_confusion_report(exported_labels, _MODEL_KEYS, output_dir)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's accuracy, precision, recall and class-weighted F0.5."""
    return confusion.compute_classification_metrics(
        _load_confusion_counts(spark, data_dir)
    )


def confusion_matrix_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, normalized by its total prediction count."""
    return confusion.compute_confusion_shares(_load_confusion_counts(spark, data_dir))


def confusion_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's kappa, sensitivity, specificity, predictive values and detection rates."""
    return confusion.compute_confusion_statistics(
        _load_confusion_counts(spark, data_dir)
    )


def accuracy_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's exact accuracy confidence interval and significance tests for accuracy and error symmetry."""
    return confusion.compute_accuracy_significance(
        _load_confusion_counts(spark, data_dir)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every model's exact ROC curve."""
    return roc.compute_roc_curve(
        load_table(spark, data_dir, "model_scores"), _MODEL_KEYS
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate every model's ROC curve using at most 400 thresholds."""
    return roc_sketch.approx_roc_curve(
        load_table(spark, data_dir, "model_scores"), _MODEL_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every model's exact area under the ROC curve."""
    return roc.compute_roc_auc(load_table(spark, data_dir, "model_scores"), _MODEL_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every model's area under the ROC curve to within 0.001, in a single pass."""
    return roc_sketch.approx_roc_auc(
        load_table(spark, data_dir, "model_scores"), _MODEL_KEYS
    )


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's AUC, Gini coefficient, MSE, RMSE and log loss."""
    return roc.compute_model_performance(
        load_table(spark, data_dir, "model_scores"), _MODEL_KEYS
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUC of the ensemble and its best base model for each feature set."""
    return comparison.leaderboard(roc_auc(spark, data_dir), STACKED, ["feature_set"])


def rfm_lift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with and without the RFM segment feature on exactly the same carts."""
    return comparison.paired_lift(
        load_table(spark, data_dir, "model_scores"), "with_rfm", "without_rfm"
    )


def max_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 on each base model's out-of-fold scores."""
    scores = comparison.unpivot_model_scores(
        load_table(spark, data_dir, "fold_scores"), BASE_MODELS
    )
    return roc.find_max_f1_threshold(scores, ["model"])


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each base model's AUC per fold, with the mean and standard deviation across folds."""
    return comparison.cross_validation_summary(
        load_table(spark, data_dir, "fold_scores"), BASE_MODELS
    )


def tuned_threshold_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test carts using thresholds tuned on out-of-fold scores, and export the predictions as CSV."""
    test_scores = load_table(spark, data_dir, "model_scores").filter(
        "feature_set = 'with_rfm'"
    )
    fold_scores = load_table(spark, data_dir, "fold_scores")
    predicted_labels = comparison.classify_at_tuned_thresholds(
        test_scores, fold_scores, BASE_MODELS
    )
    return write_csv(
        predicted_labels,
        f"{output_dir or make_unique_path(spark, 'tuned')}/predictions",
        ["model"],
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed purchase rate in ten score bins."""
    return comparison.calibration_bins(
        load_table(spark, data_dir, "model_scores"), _MODEL_KEYS
    )


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each base model's test scores into probabilities, using a mapping fitted on out-of-fold scores."""
    test_scores = load_table(spark, data_dir, "model_scores").filter(
        "feature_set = 'with_rfm'"
    )
    fold_scores = load_table(spark, data_dir, "fold_scores")
    return predictions.recalibrate(
        test_scores,
        fold_scores,
        BASE_MODELS,
        output_dir or make_unique_path(spark, "calibration"),
    )


def narrow_score_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the score tables with doubles downcast to 32-bit floats where they fit, and report the precision loss."""
    tables = {
        name: load_table(spark, data_dir, name)
        for name in ("model_scores", "fold_scores")
    }
    return reports.downcast_tables(
        tables, output_dir or make_unique_path(spark, "narrowed"), floats=True
    )


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.compute_confusion_counts(
        load_table(spark, data_dir, "model_scores"), _MODEL_KEYS
    )
