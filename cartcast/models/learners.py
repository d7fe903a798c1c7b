"""The three base purchase classifiers, and single-model training.

A learner is a plain MLlib estimator, so any of its parameters can be set. It is fitted on one row per cart.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, get, lit, row_number

from cartcast.models.features import (
    FEATURES,
    Encoder,
    Predictors,
    TrainingSplit,
    build_training_set,
)
from cartcast.models.forests import StoredForest, outgrows_driver
from cartcast.operators.comparison import unpivot_model_scores
from cartcast.operators.roc import find_max_f1_threshold, predict_class
from cartcast.schemas import LABEL
from cartcast.session import MemoryBudget, in_parallel
from cartcast.storage import (
    reserve_output_dir,
    read_note,
    create_scratch_dir,
    stage_to_parquet,
    write_note,
)

BASE_MODELS = ("gbm", "random_forest", "logistic")
MAX_F1 = "max_f1"
# Limit on carts cached at once per core. Each running fit caches its own copy, at about 200 bytes per cart.
CACHED_CARTS_PER_CORE = 1_500_000

_MIN_LEAF_CARTS = 10
_MAX_CONCURRENT_LARGE_FORESTS = 2
_fit_memory_budget = MemoryBudget()

# A fitted model, or a constant probability if a class was missing from the training data.
Classifier = Model | StoredForest | float


@dataclass(frozen=True)
class ModelSizes:
    """The ensemble's tree hyperparameters. The defaults suit quick runs; use ``FULL_SIZES`` for publishing."""

    gbm_trees: int = 8
    gbm_depth: int = 3
    learning_rate: float = 0.3
    forest_trees: int = 12
    forest_depth: int = 6


FULL_SIZES = ModelSizes(
    gbm_trees=50, gbm_depth=5, learning_rate=0.1, forest_trees=50, forest_depth=20
)


def boosted_trees(
    trees: int = 10, depth: int = 3, learning_rate: float = 0.1
) -> GBTClassifier:
    """Create a gradient-boosted trees estimator."""
    return GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        minInstancesPerNode=_MIN_LEAF_CARTS,
    )


def random_forest(trees: int = 12, depth: int = 6) -> RandomForestClassifier:
    """Create a random forest estimator that considers half of the features at each split."""
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=_MIN_LEAF_CARTS,
    )


def logistic_regression(reg_param: float = 0.001) -> LogisticRegression:
    """Create a logistic regression estimator that runs to convergence.

    Light L2 regularisation keeps the coefficients finite if a feature perfectly separates the classes.
    """
    return LogisticRegression(family="binomial", regParam=reg_param, maxIter=10_000)


def base_learners(sizes: ModelSizes = ModelSizes()) -> dict[str, Estimator]:
    """Return the stacked ensemble's base learners, keyed by name."""
    learners = [
        boosted_trees(sizes.gbm_trees, sizes.gbm_depth, sizes.learning_rate),
        random_forest(sizes.forest_trees, sizes.forest_depth),
        logistic_regression(),
    ]
    return dict(zip(BASE_MODELS, learners))


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted classifier with its encoder and threshold. Threshold tuning also populates ``fold_scores``."""

    encoder: Encoder
    classifier: Classifier
    threshold: float = 0.5
    fold_scores: DataFrame | None = None

    def transform(self, carts: DataFrame) -> DataFrame:
        """Add the purchase probability ``score`` and the thresholded class ``predict``. Supports streaming."""
        scored = with_scores(self.encoder.transform(carts), {"score": self.classifier})
        return scored.withColumn("predict", predict_class("score", self.threshold))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one at ``path``."""
        self.encoder.save(path)
        save_classifiers(spark, {"classifier": self.classifier}, path)
        write_note(spark, f"{path}/threshold.json", json.dumps(self.threshold))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseModel":
        """Load a model written by ``save``."""
        threshold = json.loads(read_note(spark, f"{path}/threshold.json"))
        return cls(
            Encoder.load(spark, path),
            load_classifiers(spark, path)["classifier"],
            threshold,
        )


def fit_purchase_model(
    carts: DataFrame,
    key: str,
    predictors: Predictors,
    learner: Estimator,
    seed: int = 5,
    threshold: float | str = 0.5,
    folds: int = 5,
) -> PurchaseModel:
    """Fit one classifier on labelled carts with a unique ``key``.

    ``threshold="max_f1"`` selects the threshold that maximises out-of-fold F1, which takes ``folds`` extra fits.
    """
    training = build_training_set(
        carts, key, predictors, folds if threshold == MAX_F1 else 0, seed
    )
    *fold_models, final_models = fit_each(
        {"score": learner}, [*training.without_fold, training.whole], seed
    )
    if threshold != MAX_F1:
        return PurchaseModel(training.encoder, final_models["score"], float(threshold))
    fold_scores = score_out_of_fold(training.without_fold, fold_models)
    thresholds = best_f1_thresholds(
        fold_scores.withColumnRenamed("score", "alone"), ["alone"]
    )
    return PurchaseModel(
        training.encoder, final_models["score"], thresholds["alone"], fold_scores
    )


def fit_each(
    learners: Mapping[str, Estimator], samples: Sequence[TrainingSplit], seed: int
) -> list[dict[str, Classifier]]:
    """Fit a copy of every learner on every training split, in parallel as far as memory allows."""
    return in_parallel(
        samples[0].carts.sparkSession,
        [partial(_fit_all, learners, split, seed) for split in samples],
    )


def score_out_of_fold(
    samples: Sequence[TrainingSplit], fold_models: Sequence[Mapping[str, Classifier]]
) -> DataFrame:
    """Score each split's held-out carts with that split's classifiers, and stage the result in shared storage."""
    tasks = [
        partial(with_scores, split.left_out, classifiers)
        for split, classifiers in zip(samples, fold_models)
    ]
    scored = in_parallel(samples[0].carts.sparkSession, tasks)
    return stage_to_parquet(reduce(DataFrame.unionByName, scored), "fold-scores")


def best_f1_thresholds(
    fold_scores: DataFrame, names: Sequence[str]
) -> dict[str, float]:
    """Return the threshold that maximises F1 for each score column, or 0.5 if there are no carts."""
    thresholds = find_max_f1_threshold(
        unpivot_model_scores(fold_scores, names), ["model"]
    )
    return dict.fromkeys(names, 0.5) | dict(
        thresholds.select("model", "threshold").collect()
    )


def with_scores(encoded: DataFrame, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Add a purchase probability column named after each classifier, and drop the ``features`` vector."""
    for name, classifier in classifiers.items():
        if isinstance(classifier, Model):
            scored = classifier.transform(encoded)
            encoded = scored.withColumn(
                name, vector_to_array(scored["probability"])[1]
            ).drop("probability")
        elif isinstance(classifier, StoredForest):
            encoded = classifier.with_score(encoded, name)
        else:
            encoded = encoded.withColumn(name, lit(classifier))
    return encoded.drop(FEATURES)


def save_classifiers(
    spark: SparkSession, classifiers: Mapping[str, Classifier], path: str
) -> None:
    """Save each model to ``<path>/<name>`` and write a JSON manifest of all classifiers.

    The manifest also holds ``StoredForest`` metadata and constant probabilities.
    """
    models = {
        name: classifier
        for name, classifier in classifiers.items()
        if isinstance(classifier, Model)
    }
    writers = {
        reserve_output_dir(spark, f"{path}/{name}"): model.write().overwrite()
        for name, model in models.items()
    }
    in_parallel(
        spark,
        [partial(writer.save, model_dir) for model_dir, writer in writers.items()],
    )
    manifest = {**classifiers, **dict.fromkeys(models)}
    for name, classifier in classifiers.items():
        if isinstance(classifier, StoredForest):
            classifier.save(spark, reserve_output_dir(spark, f"{path}/{name}"))
            manifest[name] = {
                "groves": classifier.groves,
                "tree_nodes": classifier.tree_nodes,
            }
    write_note(spark, f"{path}/classifiers.json", json.dumps(manifest))


def load_classifiers(spark: SparkSession, path: str) -> dict[str, Classifier]:
    """Load the classifiers written by ``save_classifiers``."""
    manifest = json.loads(read_note(spark, f"{path}/classifiers.json"))
    names = [name for name, entry in manifest.items() if entry is None]
    loaders = [
        partial(DefaultParamsReader.loadParamsInstance, f"{path}/{name}", spark)
        for name in names
    ]
    forests = {
        name: StoredForest(f"{path}/{name}", **entry)
        for name, entry in manifest.items()
        if isinstance(entry, dict)
    }
    return manifest | forests | dict(zip(names, in_parallel(spark, loaders)))


def feature_importance(spark: SparkSession, model: PurchaseModel) -> DataFrame:
    """Rank a boosted model's predictors by the mean gain of their splits.

    A split's gain is the reduction in its tree's squared error, summed over the carts at that node. MLlib reports
    only normalised totals, so the splits are read from the saved trees. The cost depends only on model size.
    """
    slots = list(model.encoder.predictors.slots)
    # Start with one null-gain row per slot so that unused predictors still appear in the result.
    splits = spark.range(0, len(slots), 1, 1).selectExpr(
        "int(id) AS slot", "double(NULL) AS gain"
    )
    if isinstance(model.classifier, Model):
        model_path = f"{create_scratch_dir(spark, 'trees')}/model"
        model.classifier.save(model_path)
        nodes = (
            spark.read.parquet(f"{model_path}/data")
            .select("nodeData.*")
            .filter("leftChild >= 0")
        )
        splits = splits.union(
            nodes.selectExpr("split.featureIndex", "gain * impurityStats[0]")
        )
    return (
        splits.groupBy(get(lit(slots), "slot").alias("feature"))
        .agg(expr("count(gain) AS splits"), expr("coalesce(avg(gain), 0) AS mean_gain"))
        .withColumn(
            "rank", row_number().over(Window.orderBy(desc("mean_gain"), "feature"))
        )
    )


def _fit_all(
    learners: Mapping[str, Estimator], sample: TrainingSplit, seed: int
) -> dict[str, Classifier]:
    spark = sample.carts.sparkSession
    num_carts = sample.counts.carts
    tasks = [partial(_fit, learner, sample, seed) for learner in learners.values()]
    driver_share = (
        sum(outgrows_driver(learner, num_carts) for learner in learners.values())
        / _MAX_CONCURRENT_LARGE_FORESTS
    )
    executor_share = (
        len(tasks)
        * num_carts
        / (CACHED_CARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    with _fit_memory_budget.holding(max(driver_share, executor_share)), _cached(
        sample.carts
    ):
        return dict(
            zip(
                learners,
                (
                    in_parallel(spark, tasks)
                    if executor_share <= 1
                    else [task() for task in tasks]
                ),
            )
        )


@contextmanager
def _cached(carts: DataFrame) -> Iterator[None]:
    """Cache the vectors within the context. Each learner scans them two or three times before caching its own copy."""
    try:
        carts.persist().count()
        yield
    finally:
        carts.unpersist()


def _fit(learner: Estimator, sample: TrainingSplit, seed: int) -> Classifier:
    if not sample.counts.has_both_classes:
        return sample.counts.rate
    settings = {
        "featuresCol": FEATURES,
        "labelCol": LABEL,
        "rawPredictionCol": "",
        "predictionCol": "",
        "seed": seed,
    }
    param_map = {
        learner.getParam(name): value
        for name, value in settings.items()
        if learner.hasParam(name)
    }
    if outgrows_driver(learner, sample.counts.carts):
        return StoredForest.fit(learner, sample, param_map)
    return learner.fit(sample.carts, param_map)
