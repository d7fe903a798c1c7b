"""End-to-end tests for the training jobs: held-out accuracy and consistency of returned and written results."""

import pytest

from cartcast.models.learners import BASE_MODELS
from cartcast.operators.comparison import cross_validation_summary
from cartcast.queries import carts_sql, features, training
from cartcast.schemas import FOLD_SCORES_SCHEMA
from tests.support import (
    assert_same_table,
    collect_by_key,
    compute_pairwise_auc,
    run_sql,
)

MODELS = [*BASE_MODELS, "stacked"]


def compute_auc(rows, score_col="score"):
    return compute_pairwise_auc((row.is_purchased, row[score_col]) for row in rows)


def filter_by_split(rows, split):
    return [row for row in rows if row.split == split]


def read_export(spark, export_dir):
    return spark.read.csv(str(export_dir), header=True, inferSchema=True)


@pytest.mark.parametrize("query", [training.fit_gbm, training.fit_random_forest])
def test_single_model_scores_both_splits(spark, sample_dir, query):
    scored_df = query(spark, sample_dir)
    assert_same_table(
        scored_df.drop("score"), features.train_test_split(spark, sample_dir)
    )
    rows = scored_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert compute_auc(filter_by_split(rows, "test")) > 0.82


def test_out_of_fold_scores_use_shared_fold_assignments(spark, sample_dir):
    scored_df = training.out_of_fold_predictions(spark, sample_dir)
    assert_same_table(
        scored_df.drop(*BASE_MODELS), features.assign_folds(spark, sample_dir)
    )
    rows = scored_df.collect()
    assert all(compute_auc(rows, model) > 0.82 for model in BASE_MODELS)


def test_feature_importance_ranks_activity_above_weekday_and_category(
    spark, sample_dir
):
    ranks = dict(
        training.feature_importance(spark, sample_dir)
        .select("feature", "rank")
        .collect()
    )
    assert sorted(ranks.values()) == [1, 2, 3, 4, 5, 6]
    assert ranks["activity_count"] < min(
        ranks["event_weekday"], ranks["category_code_level1"]
    )


def test_boosted_model_trains_from_raw_events(spark, sample_dir, tmp_path):
    result_df = training.boosted_purchase_model(spark, sample_dir, str(tmp_path))
    expected_labels = run_sql(
        f"SELECT event_seq, is_purchased FROM ({carts_sql.COMPLETE_CARTS})", sample_dir
    )
    assert_same_table(result_df.select("event_seq", "is_purchased"), expected_labels)

    rows = result_df.collect()
    train = filter_by_split(rows, "train")
    test = filter_by_split(rows, "test")
    positives = sum(row.is_purchased for row in rows)
    assert (len(train), len(train + test)) == (positives * 3 // 2, 2 * positives)
    assert sum(row.is_purchased for row in train + test) == positives
    assert all(
        (row.score, row.predict) == (None, None)
        for row in train + filter_by_split(rows, "unused")
    )
    assert all(row.predict == (row.score >= 0.5) for row in test)
    assert compute_auc(test) > 0.6

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name)).collect()

    assert sorted(read_output("class_balance")) == [
        (0, len(rows) - positives, positives),
        (1, positives, positives),
    ]
    assert read_output("test_metrics")[0].accuracy == sum(
        row.predict == row.is_purchased for row in test
    ) / len(test)
    assert sum(row.share for row in read_output("test_confusion")) == pytest.approx(1)
    assert len(read_output("feature_importance")) == 6


def test_boosted_model_returns_empty_result_without_carts(spark, empty_dir):
    assert training.boosted_purchase_model(spark, empty_dir).isEmpty()


def test_model_trained_on_prior_month_predicts_current_month(
    spark, sample_dir, tmp_path
):
    result_df = training.predict_purchases(spark, sample_dir, str(tmp_path))
    expected_labels = run_sql(
        f"SELECT event_seq, is_purchased FROM ({carts_sql.CART_FEATURES})", sample_dir
    )
    assert_same_table(result_df.select("event_seq", "is_purchased"), expected_labels)
    assert_same_table(read_export(spark, tmp_path / "predictions"), result_df)
    assert compute_auc(result_df.collect()) > 0.65


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (training.stacked_model_with_rfm, 0.82),
        (training.stacked_model_without_rfm, 0.7),
    ],
)
def test_stacked_model_meets_auc_threshold_and_writes_reports(
    spark, sample_dir, tmp_path, query, least_auc
):
    rows = query(spark, sample_dir, str(tmp_path)).collect()
    train = filter_by_split(rows, "train")
    test = filter_by_split(rows, "test")
    assert (len(train), len(test)) == (3000, 1000)
    assert {value for row in train for value in row[3:]} == {None}

    aucs = {model: compute_auc(test, f"{model}_score") for model in MODELS}
    assert (
        min(aucs.values()) > least_auc and aucs["stacked"] > max(aucs.values()) - 0.01
    )
    for model in MODELS:
        predictions = [
            row[f"{model}_predict"]
            for row in sorted(test, key=lambda row: row[f"{model}_score"])
        ]
        assert predictions == sorted(predictions) and set(predictions) == {0, 1}

    assert dict(
        spark.read.parquet(str(tmp_path / "test_auc")).select("model", "auc").collect()
    ) == pytest.approx(aucs)
    leaderboard_row = spark.read.parquet(str(tmp_path / "leaderboard")).first()
    assert leaderboard_row.ensemble_gain == pytest.approx(
        aucs["stacked"] - max(aucs[model] for model in BASE_MODELS)
    )
    assert (
        spark.read.parquet(str(tmp_path / "roc_curves"))
        .filter("tpr = 1 AND fpr = 1")
        .count()
        == 4
    )
    exported_df = read_export(spark, tmp_path / "predictions").select(
        "cart_id", "model", "is_purchased", "predict"
    )
    expected = [
        (row.cart_id, model, row.is_purchased, row[f"{model}_predict"])
        for row in test
        for model in MODELS
    ]
    assert sorted(exported_df.collect()) == sorted(expected)


def test_ablation_metrics_match_exported_predictions(spark, sample_dir, tmp_path):
    report = collect_by_key(
        training.feature_ablation(spark, sample_dir, str(tmp_path)),
        "feature_set",
        "model",
    )
    exported_rows = read_export(spark, tmp_path / "predictions").collect()
    assert len(report) == 8
    for (feature_set, model), row in report.items():
        predictions = [
            cart
            for cart in exported_rows
            if (cart.feature_set, cart.model) == (feature_set, model)
        ]
        assert (
            row.test_rows
            == len(predictions)
            == row.tp + row.fp + row.fn + row.tn
            == 1000
        )
        assert row.tp == sum(cart.predict * cart.is_purchased for cart in predictions)
        assert row.auc == pytest.approx(compute_auc(predictions))
        assert row.auc_gain == row.auc - report["without_rfm", model].auc
        assert (row.auc_gain > 0) == (feature_set == "with_rfm")
