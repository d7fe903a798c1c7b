"""Queries that train and evaluate purchase models."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartcast.models import coefficients, learners, stacking
from cartcast.models.features import WEEKDAY_AS_NUMBER, WITH_RFM, WITHOUT_RFM
from cartcast.operators.sampling import TRAIN, train_test_split
from cartcast.plans import boosting, ensemble, monitoring, monthly
from cartcast.queries import MONTH_END, RETRAINING_DAYS
from cartcast.schemas import LABEL
from cartcast.sources.event_csv import restore_files
from cartcast.sources.tables import load_table, get_table_path
from cartcast.storage import make_unique_path


def fit_gbm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on 75% of the historical carts and score the training and test sets."""
    return _score_train_and_test(
        load_table(spark, data_dir, "past_carts"), learners.base_learners()["gbm"]
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on 75% of the historical carts and score the training and test sets."""
    return _score_train_and_test(
        load_table(spark, data_dir, "past_carts"), learners.random_forest()
    )


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net logistic regression on all historical carts and return its coefficients."""
    return coefficients.elastic_net_coefficients(
        load_table(spark, data_dir, "past_carts"), WEEKDAY_AS_NUMBER
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base model's out-of-fold scores for all historical carts."""
    return stacking.out_of_fold_scores(
        load_table(spark, data_dir, "past_carts"), "cart_id", WITH_RFM
    )


def fit_stack_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the meta-learner on stored out-of-fold scores and return each base model's weight."""
    return coefficients.stack_weights(
        load_table(spark, data_dir, "fold_scores"), learners.BASE_MODELS
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on all historical carts and rank the features by mean split gain."""
    carts = load_table(spark, data_dir, "past_carts")
    model = learners.fit_purchase_model(
        carts, "cart_id", WITHOUT_RFM, learners.boosted_trees()
    )
    return learners.feature_importance(spark, model)


def boosted_purchase_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a boosted-tree classifier on a balanced sample of carts built from raw events."""
    events = load_table(spark, data_dir, "shop_events")
    return boosting.train_boosted_purchase_model(
        events, output_dir or make_unique_path(spark, "boosting")
    )


def predict_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict purchases for this month's carts using a model trained on the historical carts."""
    past_carts, events = (
        load_table(spark, data_dir, name) for name in ("past_carts", "shop_events")
    )
    return boosting.predict_purchases(
        past_carts, events, output_dir or make_unique_path(spark, "predictions")
    )


def stacked_model_with_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and export the stacked ensemble with the RFM segment as a feature."""
    carts = load_table(spark, data_dir, "past_carts")
    return ensemble.stacked_purchase_model(
        carts, output_dir or make_unique_path(spark, "ensemble"), WITH_RFM
    )


def stacked_model_without_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and export the stacked ensemble, excluding the RFM segment because it leaks the label."""
    carts = load_table(spark, data_dir, "past_carts")
    return ensemble.stacked_purchase_model(
        carts, output_dir or make_unique_path(spark, "ensemble"), WITHOUT_RFM
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the RFM segment's contribution by training the ensemble with and without it."""
    carts = load_table(spark, data_dir, "past_carts")
    return ensemble.feature_ablation(
        carts, output_dir or make_unique_path(spark, "ablation")
    )


def publish_full_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the full-size ensemble on this month's carts and save it with its out-of-fold scores and threshold."""
    events = load_table(spark, data_dir, "shop_events")
    return ensemble.publish_ensemble(
        events, output_dir or make_unique_path(spark, "published"), MONTH_END
    )


def backtest_purchase_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a weekly walk-forward backtest over the month, training each model on earlier events only."""
    events = load_table(spark, data_dir, "shop_events")
    return monitoring.backtest(
        events, RETRAINING_DAYS, output_dir or make_unique_path(spark, "backtest")
    )


def trace_prediction_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on historical carts, then rank sessions, brands and days by prediction errors on this month's carts."""
    past_carts, events = (
        load_table(spark, data_dir, name) for name in ("past_carts", "shop_events")
    )
    return monitoring.trace_prediction_errors(
        past_carts, events, output_dir or make_unique_path(spark, "errors")
    )


def monthly_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived CSV files, build features, train the ensemble and return the confusion matrix report."""
    output_dir = output_dir or make_unique_path(spark, "monthly")
    landing_dir = restore_files(
        spark, get_table_path(data_dir, "event_csv_lines"), f"{output_dir}/landing"
    )
    report = monthly.monthly_run(spark, landing_dir, output_dir, MONTH_END)
    return report.select(
        "model", "prediction", "reference", "freq", "events", "carts", "test_rows"
    )


def _score_train_and_test(carts: DataFrame, estimator: Estimator) -> DataFrame:
    split_df = train_test_split(carts, "cart_id")
    model = learners.fit_purchase_model(
        split_df.filter(col("split") == TRAIN), "cart_id", WITH_RFM, estimator
    )
    return model.transform(split_df).select("cart_id", LABEL, "split", "score")
