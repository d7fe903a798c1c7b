"""Test backtesting, error tracing and recalibration against brute-force references and their written outputs."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from cartcast.models.learners import BASE_MODELS, boosted_trees
from cartcast.plans import monitoring
from cartcast.queries import RETRAINING_DAYS, carts_sql, evaluation, training
from cartcast.sources.tables import load_table
from tests.support import (
    assert_same_table,
    collect_by_key,
    compute_pairwise_auc,
    run_sql,
)


def fit_isotonic_regression(score_label_pairs):
    """Return the sorted distinct scores and their fitted values, using the pool adjacent violators algorithm."""
    cart_counts = Counter(score for score, _ in score_label_pairs)
    purchase_counts = Counter(score for score, label in score_label_pairs if label)
    pools = []
    for score in sorted(cart_counts):
        pools.append(np.array([purchase_counts[score], cart_counts[score], 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return sorted(cart_counts), [
        num_purchases / num_carts
        for num_purchases, num_carts, num_scores in pools
        for _ in range(num_scores)
    ]


def test_backtest_trains_before_each_cutoff_and_scores_next_period(
    spark, sample_dir, tmp_path
):
    result_df = training.backtest_purchase_model(spark, sample_dir, str(tmp_path))
    when_clauses = " ".join(
        f"WHEN event_time >= '{cutoff}' THEN DATE '{cutoff}'"
        for cutoff in reversed(RETRAINING_DAYS)
    )
    expected_sql = f"SELECT event_seq, is_purchased, CASE {when_clauses} END AS cutoff FROM ({carts_sql.CART_FEATURES})"
    assert_same_table(
        result_df.select("event_seq", "is_purchased", "cutoff"),
        run_sql(expected_sql, sample_dir),
    )

    rows = result_df.collect()
    assert {row[3:] for row in rows if row.cutoff is None} == {(None,) * 5}
    assert (
        compute_pairwise_auc(
            (row.is_purchased, row.score) for row in rows if row.cutoff
        )
        > 0.6
    )
    metrics = collect_by_key(spark.read.parquet(str(tmp_path / "metrics")), "cutoff")
    fold_score_counts = dict(
        spark.read.parquet(str(tmp_path / "fold_scores"))
        .groupBy("cutoff")
        .count()
        .collect()
    )
    for cutoff in RETRAINING_DAYS:
        training_sql = carts_sql.CART_FEATURES.replace(
            "shop_events", f"(FROM shop_events WHERE event_time < '{cutoff}')"
        )
        labels = run_sql(training_sql, sample_dir)["is_purchased"].to_pylist()
        cutoff_rows = [row for row in rows if row.cutoff == cutoff]
        assert {row[3:5] for row in cutoff_rows} == {
            (len(labels), sum(labels))
        } and fold_score_counts[cutoff] == len(labels)
        assert all(
            row.predict == (row.score >= row.threshold == cutoff_rows[0].threshold)
            for row in cutoff_rows
        )
        assert metrics[cutoff].auc == pytest.approx(
            compute_pairwise_auc((row.is_purchased, row.score) for row in cutoff_rows)
        )


def test_backtest_does_not_leak_future_purchases_or_score_without_training_data(
    spark, sample_dir, tmp_path
):
    events_df = load_table(spark, sample_dir, "shop_events")
    mask_purchases_expr = "if(event_type = 'purchase' AND event_time >= '2019-10-20', 'view', event_type) AS event_type"
    baseline_df, masked_df = (
        monitoring.backtest(
            df,
            [date(2001, 1, 1), date(2019, 10, 20)],
            str(tmp_path / name),
            boosted_trees(2),
            2,
        )
        for name, df in (
            ("before", events_df),
            (
                "after",
                events_df.selectExpr("* EXCEPT (event_type)", mask_purchases_expr),
            ),
        )
    )
    assert_same_table(baseline_df.drop("is_purchased"), masked_df.drop("is_purchased"))
    unscored_df = baseline_df.filter("cutoff = '2001-01-01'").select(
        "score", "threshold", "predict"
    )
    assert unscored_df.distinct().collect() == [(None, None, None)]


def test_error_report_matches_written_predictions(spark, sample_dir, tmp_path):
    report_df = training.trace_prediction_errors(spark, sample_dir, str(tmp_path))
    expected_sql = f"""
        SELECT dimension, name, count(*) AS carts, count(*) FILTER (is_purchased = 1) AS purchased,
            count(*) FILTER (predict = 1 AND is_purchased = 0) AS fp,
            count(*) FILTER (predict = 0 AND is_purchased = 1) AS fn, (fp + fn) / carts AS error_rate,
            row_number() OVER (PARTITION BY dimension ORDER BY fp + fn DESC, name) AS rank
        FROM (
            SELECT *, unnest(['session', 'brand', 'day']) AS dimension,
                unnest([user_session, brand, strftime(event_time, '%Y-%m-%d')]) AS name
            FROM '{tmp_path}/predictions/*.csv' JOIN shop_events USING (event_seq)
        ) GROUP BY dimension, name"""
    assert_same_table(report_df, run_sql(expected_sql, sample_dir))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_recalibration_matches_reference_isotonic_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result_df = evaluation.recalibrate_scores(spark, data_dir)
    predicate = f"feature_set = 'with_rfm' AND model IN {BASE_MODELS}"
    expected_scores = run_sql(
        f"SELECT DISTINCT cart_id, model, score, is_purchased FROM model_scores WHERE {predicate}",
        data_dir,
    )
    assert_same_table(result_df.drop("calibrated_score"), expected_scores)

    fold_scores_df = load_table(spark, data_dir, "fold_scores").filter(
        "is_purchased IN (0, 1)"
    )
    for model in BASE_MODELS:
        calibration_curve = fit_isotonic_regression(
            fold_scores_df.filter(f"{model} BETWEEN 0 AND 1")
            .select(model, "is_purchased")
            .collect()
        )
        for row in result_df.filter(f"model = '{model}'").collect():
            expected = (
                np.interp(row.score, *calibration_curve)
                if row.score is not None and 0 <= row.score <= 1
                else None
            )
            assert row.calibrated_score == pytest.approx(expected, abs=1e-12)
