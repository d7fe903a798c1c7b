"""Test that models recover a synthetic signal, avoid leaking held-out labels, and round-trip through save and load."""

import math

import pytest
from pyspark.sql.functions import lit

from cartcast.models import learners
from cartcast.models.features import WITH_RFM, Predictors
from cartcast.operators import joins
from cartcast.operators.sampling import assign_folds
from cartcast.schemas import FEATURE_TABLE_SCHEMA
from tests.support import (
    assert_same_table,
    compute_pairwise_auc,
    create_synthetic_carts_df,
)


def compute_auc(df, score_col="score"):
    return compute_pairwise_auc(df.select("is_purchased", score_col).collect())


def find_best_f1_threshold(scores_pdf, score_col):
    def compute_f1(threshold):
        predicted = scores_pdf[score_col] >= threshold
        return (
            2
            * scores_pdf.is_purchased[predicted].sum()
            / (predicted.sum() + scores_pdf.is_purchased.sum())
        )

    return max(
        set(scores_pdf[score_col]),
        key=lambda candidate: (compute_f1(candidate), candidate),
    )


@pytest.fixture(scope="module")
def train(spark):
    return create_synthetic_carts_df(spark, 0, 2000)


@pytest.fixture(scope="module")
def unseen(spark):
    return create_synthetic_carts_df(spark, 2000, 2600)


@pytest.fixture(scope="module")
def boosted(train):
    return learners.fit_purchase_model(
        train, "cart_id", WITH_RFM, learners.boosted_trees()
    )


def test_informative_features_have_highest_gain(spark, boosted):
    importances = learners.feature_importance(spark, boosted).orderBy("rank").collect()
    assert {row.feature for row in importances[:2]} == {"activity_count", "brand"}
    assert sorted(row.feature for row in importances) == sorted(WITH_RFM.columns)
    assert sum(row.splits for row in importances) == sum(
        tree.numNodes // 2 for tree in boosted.classifier.trees
    )
    assert all((row.mean_gain > 0) == (row.splits > 0) for row in importances)


def test_null_category_is_distinct_from_string_categories(spark):
    brand_expr = "array(NULL, 'null', '')[id % 3] AS brand"
    carts_df = spark.range(300).selectExpr(
        "id", brand_expr, "int(id % 3 = 0) AS is_purchased"
    )
    model = learners.fit_purchase_model(
        carts_df, "id", Predictors((), ("brand",)), learners.boosted_trees(trees=1)
    )
    assert dict(model.transform(carts_df).select("brand", "predict").collect()) == {
        None: 1,
        "null": 0,
        "": 0,
    }


def test_mean_gain_of_two_trees_matches_manual_calculation(spark):
    # Forty carts at each of two prices, with purchase rates of 1/4 and 3/4. The first tree fits labels of -1 and 1, with
    # leaf means of -1/2 and 1/2. The second fits the negative loss gradient at those margins: 4 y / (1 + exp(2 y margin)).
    label_expr = "int((id % 4 = 0) = (id < 40)) AS is_purchased"
    carts_df = spark.range(80).selectExpr(
        "id", "id DIV 40 AS price", "0 AS activity_count", label_expr
    )
    predictors = Predictors(("price", "activity_count"), ())
    model = learners.fit_purchase_model(
        carts_df, "id", predictors, learners.boosted_trees(trees=2, depth=1)
    )
    expected_gains = [80 * 0.5**2, 80 * (3 / (1 + math.e) - 1 / (1 + 1 / math.e)) ** 2]
    importances = learners.feature_importance(spark, model).orderBy("rank").collect()
    assert importances == [
        ("price", 2, pytest.approx(sum(expected_gains) / 2), 1),
        ("activity_count", 0, 0, 2),
    ]


def test_scores_are_unchanged_when_categories_exceed_broadcast_limit(
    boosted, unseen, monkeypatch
):
    broadcast_result = boosted.transform(unseen).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_table(boosted.transform(unseen), broadcast_result)


def test_single_model_persists_max_f1_threshold_from_fold_scores(
    spark, train, unseen, tmp_path
):
    learner = learners.logistic_regression()
    model = learners.fit_purchase_model(
        train, "cart_id", WITH_RFM, learner, threshold="max_f1", folds=3
    )
    assert model.threshold == find_best_f1_threshold(
        model.fold_scores.toPandas(), "score"
    )
    model.save(spark, str(tmp_path))
    predictions = (
        learners.PurchaseModel.load(spark, str(tmp_path)).transform(unseen).collect()
    )
    assert all(row.predict == (row.score >= model.threshold) for row in predictions)


def test_model_predicts_constant_without_positive_labels(spark, unseen, tmp_path):
    carts_df = create_synthetic_carts_df(spark, 0, 98).withColumn(
        "is_purchased", lit(0)
    )
    learners.fit_purchase_model(
        carts_df, "cart_id", WITH_RFM, learners.boosted_trees()
    ).save(spark, str(tmp_path))
    predictions_df = learners.PurchaseModel.load(spark, str(tmp_path)).transform(unseen)
    assert predictions_df.select("score", "predict").distinct().collect() == [(0.01, 0)]


def test_random_forest_is_independent_of_input_partitioning(train, unseen):
    baseline_model, repartitioned_model = (
        learners.fit_purchase_model(
            carts_df, "cart_id", WITH_RFM, learners.random_forest(trees=4, depth=3)
        )
        for carts_df in (train, train.repartition(5, "brand"))
    )
    assert_same_table(
        baseline_model.transform(unseen), repartitioned_model.transform(unseen)
    )
