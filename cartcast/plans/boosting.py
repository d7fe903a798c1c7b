"""Training and prediction jobs for a single boosted-tree purchase classifier."""

from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartcast.models.features import WITHOUT_RFM
from cartcast.models.learners import (
    boosted_trees,
    feature_importance,
    fit_purchase_model,
)
from cartcast.operators.carts import cart_features
from cartcast.operators.cleaning import complete_events
from cartcast.operators.confusion import (
    compute_classification_metrics,
    compute_confusion_counts,
    compute_confusion_shares,
)
from cartcast.operators.sampling import (
    TEST,
    TRAIN,
    balanced_sample,
    class_balance,
    train_test_split,
)
from cartcast.schemas import (
    BIGINT,
    CART_FEATURES_SCHEMA,
    EVENTS_SCHEMA,
    LABEL,
    build_schema,
    require_schema,
)
from cartcast.session import in_parallel
from cartcast.sources.csv_export import write_csv
from cartcast.sources.tables import write_table, write_tables

UNUSED = "unused"

_MODEL_INPUT_SCHEMA = StructType(
    [CART_FEATURES_SCHEMA[name] for name in (*WITHOUT_RFM.columns, LABEL)]
)


def train_boosted_purchase_model(
    events: DataFrame,
    output_dir: str,
    estimator: Estimator | None = None,
    max_per_class: int | None = None,
    sample_seed: int = 27,
    split_seed: int = 0,
) -> DataFrame:
    """Train and evaluate a classifier from raw events: clean, label, balance, split, fit and predict.

    Writes ``labelled_carts``, ``class_balance``, ``test_predictions``, ``test_metrics``, ``test_confusion`` and
    ``feature_importance``. Returns every cart's ``split``, with the score and predicted class for test carts.
    """
    events = require_schema(events, EVENTS_SCHEMA, "events")
    carts = write_table(
        _build_model_input(complete_events(events)), f"{output_dir}/labelled_carts"
    )
    sample = balanced_sample(carts, "event_seq", max_per_class, sample_seed)
    split = train_test_split(sample.filter("drawn"), "event_seq", seed=split_seed)
    train, test = (split.filter(col("split") == name) for name in (TRAIN, TEST))

    model = fit_purchase_model(
        train, "event_seq", WITHOUT_RFM, estimator or boosted_trees(), split_seed
    )
    predictions = write_table(
        model.transform(test).select("event_seq", LABEL, "split", "score", "predict"),
        f"{output_dir}/test_predictions",
    )
    confusion_counts = compute_confusion_counts(predictions, [])
    reports = {
        "class_balance": class_balance(sample),
        "test_metrics": compute_classification_metrics(confusion_counts),
        "test_confusion": compute_confusion_shares(confusion_counts),
        "feature_importance": feature_importance(events.sparkSession, model),
    }
    write_tables(reports, output_dir)

    unscored = train.unionByName(
        sample.filter("NOT drawn").withColumn("split", lit(UNUSED))
    )
    return predictions.unionByName(
        unscored.select("event_seq", LABEL, "split"), allowMissingColumns=True
    )


def predict_purchases(
    historical_carts: DataFrame,
    events: DataFrame,
    output_dir: str,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Train on historical carts and export ``predictions`` for the carts in ``events`` as CSV."""
    train = require_schema(
        historical_carts,
        build_schema(_MODEL_INPUT_SCHEMA, cart_id=BIGINT),
        "past carts",
    )
    events = require_schema(events, EVENTS_SCHEMA, "events")
    fit_model = partial(
        fit_purchase_model, train, "cart_id", WITHOUT_RFM, estimator or boosted_trees()
    )
    model, carts = in_parallel(
        events.sparkSession, [fit_model, partial(_build_model_input, events)]
    )
    require_schema(carts, _MODEL_INPUT_SCHEMA, "current carts")
    predictions = model.transform(carts).select("event_seq", LABEL, "score", "predict")
    return write_csv(predictions, f"{output_dir}/predictions")


def _build_model_input(events: DataFrame) -> DataFrame:
    carts = cart_features(events).withColumn("price", col("price").cast("double"))
    return carts.select("event_seq", *_MODEL_INPUT_SCHEMA.names)
