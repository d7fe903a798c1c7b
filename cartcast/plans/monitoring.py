"""Model monitoring jobs: feature drift, error analysis and backtesting."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cartcast.functions.events import CART, event_date, has_event_type
from cartcast.models.features import WITH_RFM, WITHOUT_RFM, ClassCounts
from cartcast.models.learners import MAX_F1, boosted_trees, fit_purchase_model
from cartcast.operators.carts import (
    actions_with_prior_activity,
    point_in_time_features,
    training_table,
)
from cartcast.operators.comparison import errors_by_dimension
from cartcast.operators.confusion import (
    compute_classification_metrics,
    compute_confusion_counts,
)
from cartcast.operators.drift import compute_feature_drift
from cartcast.operators.roc import compute_roc_auc
from cartcast.plans.boosting import predict_purchases
from cartcast.schemas import (
    BIGINT,
    CART_FEATURES_SCHEMA,
    DATE,
    DOUBLE,
    EVENTS_SCHEMA,
    INT,
    LABEL,
    build_schema,
    require_schema,
)
from cartcast.session import in_parallel
from cartcast.sources.tables import empty_table, write_table, write_tables
from cartcast.storage import stage_to_parquet

BACKTEST_SCHEMA = build_schema(
    event_seq=BIGINT,
    is_purchased=INT,
    cutoff=DATE,
    train_rows=BIGINT,
    train_purchases=BIGINT,
    score=DOUBLE,
    threshold=DOUBLE,
    predict=INT,
)
_BACKTEST_FOLDS_SCHEMA = build_schema(
    cutoff=DATE,
    event_seq=BIGINT,
    fold=INT,
    is_purchased=INT,
    score=DOUBLE,
    threshold=DOUBLE,
)


def write_feature_drift_report(
    historical_carts: DataFrame,
    events: DataFrame,
    output_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write and return ``feature_drift``, comparing the carts in ``events`` with the historical training carts."""
    baseline = require_schema(historical_carts, CART_FEATURES_SCHEMA, "past carts")
    current = training_table(require_schema(events, EVENTS_SCHEMA, "events"), as_of)
    current = stage_to_parquet(
        require_schema(current, baseline.schema, "current carts"), "current-carts"
    )
    report = compute_feature_drift(
        baseline, current, WITH_RFM.numeric, [*WITH_RFM.categorical, LABEL]
    )
    return write_table(report, f"{output_dir}/feature_drift")


def trace_prediction_errors(
    historical_carts: DataFrame,
    events: DataFrame,
    output_dir: str,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Run ``predict_purchases``, then write and return the ``error_sources`` table by session, brand and day."""
    predictions = predict_purchases(historical_carts, events, output_dir, estimator)
    dimensions = {
        "session": col("user_session"),
        "brand": col("brand"),
        "day": event_date().cast("string"),
    }
    report = errors_by_dimension(
        predictions.join(events.filter(has_event_type(CART)), "event_seq"), dimensions
    )
    return write_table(report, f"{output_dir}/error_sources")


def backtest(
    events: DataFrame,
    cutoffs: Sequence[date],
    output_dir: str,
    estimator: Estimator | None = None,
    folds: int = 5,
    seed: int = 5,
) -> DataFrame:
    """Run a walk-forward backtest: train on events before each cutoff date and score carts until the next cutoff.

    Training labels, features and the max-F1 threshold use only events before the cutoff. Writes and returns
    ``predictions``, and writes each cutoff's ``fold_scores`` (with its threshold) and ``metrics``. Carts are
    returned unscored if they precede the first cutoff or their training set is missing a class.
    """
    spark = events.sparkSession
    actions = stage_to_parquet(
        actions_with_prior_activity(require_schema(events, EVENTS_SCHEMA, "events")),
        "actions",
    )
    cutoff_expr = lit(None).cast(DATE)
    for cutoff in sorted(cutoffs):
        cutoff_expr = when(event_date() >= cutoff, cutoff).otherwise(cutoff_expr)
    carts = stage_to_parquet(
        point_in_time_features(actions).withColumn("cutoff", cutoff_expr), "carts"
    )

    def train_and_score(cutoff: date) -> tuple[DataFrame, DataFrame]:
        train = stage_to_parquet(
            point_in_time_features(actions.filter(event_date() < cutoff)),
            "training-carts",
        )
        class_counts = ClassCounts(
            *train.selectExpr("count(*)", f"count_if({LABEL} = 1)").first()
        )
        count_cols = {
            "train_rows": lit(class_counts.carts),
            "train_purchases": lit(class_counts.purchases),
        }
        test = carts.filter(col("cutoff") == cutoff).withColumns(count_cols)
        if not class_counts.has_both_classes:
            return test, empty_table(spark, _BACKTEST_FOLDS_SCHEMA)
        model = fit_purchase_model(
            train,
            "event_seq",
            WITHOUT_RFM,
            estimator or boosted_trees(),
            seed,
            MAX_F1,
            folds,
        )
        metadata_cols = {"cutoff": lit(cutoff), "threshold": lit(model.threshold)}
        return model.transform(test).withColumns(
            metadata_cols
        ), model.fold_scores.withColumns(metadata_cols)

    results = in_parallel(
        spark, [partial(train_and_score, cutoff) for cutoff in set(cutoffs)]
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    prediction_dfs = [
        empty_table(spark, BACKTEST_SCHEMA),
        carts.filter("cutoff IS NULL"),
        *[df for df, _ in results],
    ]
    tables = {
        "predictions": reduce(union_by_name, prediction_dfs).select(
            *BACKTEST_SCHEMA.names
        ),
        "fold_scores": reduce(
            union_by_name,
            [df for _, df in results],
            empty_table(spark, _BACKTEST_FOLDS_SCHEMA),
        ),
    }
    predictions = write_tables(tables, output_dir)["predictions"]
    metrics = compute_classification_metrics(
        compute_confusion_counts(predictions, ["cutoff"])
    )
    write_table(
        compute_roc_auc(predictions, ["cutoff"]).join(metrics, "cutoff"),
        f"{output_dir}/metrics",
    )
    return predictions
