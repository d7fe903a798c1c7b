"""Tests that approximate results match exact results within their documented error bounds."""

import numpy as np
import pytest
from cartcast.operators import roc, roc_sketch
from cartcast.operators.traffic import approx_period_visitors
from cartcast.queries import evaluation, traffic, traffic_sql
from tests.support import collect_by_key, run_sql

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def hard_scores(spark):
    """Generate spread-out, clustered, tied and class-imbalanced scores, with enough rows to compact the sketches."""
    base_df = spark.range(0, 120_000, 1, 6).selectExpr(
        "id", "int(id % 3 = 0) AS y", "abs(hash(id)) / 2.2e9 AS noise"
    )
    return base_df.selectExpr("""stack(4,
        'spread', 0.7 * noise + 0.3 * y, y,
        'crowded', 0.5 + 1e-9 * (noise + 0.4 * y), y,
        'tied', if(noise < 0.6, 0.25, round(0.8 * noise + 0.2 * y, 1)), y,
        'rare', if(id % 5000 = 0, sqrt(noise), noise), int(id % 5000 = 0)
    ) AS (model, score, is_purchased)""")


def assert_close_aucs(estimates, exact, key_cols):
    estimates = collect_by_key(estimates, *key_cols)
    exact = collect_by_key(exact, *key_cols)
    assert estimates.keys() == exact.keys()
    for model, row in estimates.items():
        assert row.positives + row.negatives == exact[model].n
        assert row.auc == pytest.approx(exact[model].auc, abs=0.001)


def assert_close_curves(estimates, exact, key_cols):
    estimates = dict(list(estimates.toPandas().sort_values("point").groupby(key_cols)))
    exact = dict(
        list(
            exact.where("tpr IS NOT NULL AND fpr IS NOT NULL")
            .toPandas()
            .groupby(key_cols)
        )
    )
    assert estimates.keys() == exact.keys()
    for model, curve in estimates.items():
        rates = curve[["tpr", "fpr"]].to_numpy()
        assert curve.point.tolist() == list(range(len(curve))) and len(curve) <= 401
        assert (
            np.isnan(curve.threshold.iloc[0])
            and (np.diff(curve.threshold[1:]) < 0).all()
        )
        assert rates[0].tolist() == [0, 0] and rates[-1].tolist() == [1, 1]

        exact_curve = exact[model].set_index("threshold")[["tpr", "fpr"]]
        assert np.array_equal(
            exact_curve.loc[curve.threshold[1:]].to_numpy(), rates[1:]
        )
        preceding_indices = (
            np.searchsorted(rates.sum(axis=1), exact_curve.sum(axis=1), side="right")
            - 1
        )
        assert np.abs(exact_curve.to_numpy() - rates[preceding_indices]).max() <= 0.006


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (traffic.approx_daily_visitors, traffic_sql.EXACT_PERIOD_VISITORS),
        (traffic.approx_brand_visitors, traffic_sql.EXACT_BRAND_VISITORS),
    ],
    ids=["periods", "brands"],
)
def test_approx_visitor_counts_are_within_tolerance(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    exact_table = run_sql(sql, data_dir)
    estimates_df = query(spark, data_dir)
    assert estimates_df.columns == exact_table.column_names
    expected_visitors = {
        row[:-1]: row[-1] for row in zip(*exact_table.to_pydict().values())
    }
    assert {row[:-1]: row.visitors for row in estimates_df.collect()} == pytest.approx(
        expected_visitors, rel=0.05, abs=2
    )


def test_returning_visitors_count_once_per_period(spark):
    events_df = spark.range(600_000).selectExpr(
        "make_timestamp_ntz(2019, 10, 5 + id DIV 200000, 0, 0, 0) AS event_time",
        "id % 300000 AS user_id",
    )
    actual = {
        (row.grain, row.period_start.day): row.visitors
        for row in approx_period_visitors(events_df).collect()
    }
    expected_daily = {("day", day): 200_000 for day in (5, 6, 7)}
    assert actual == pytest.approx(
        expected_daily
        | {("week", 30): 300_000, ("week", 7): 200_000, ("all", 5): 300_000},
        rel=0.05,
    )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_approx_roc_is_within_tolerance_for_stored_predictions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    key_cols = ["feature_set", "model"]
    assert_close_aucs(
        evaluation.approx_roc_auc(spark, data_dir),
        evaluation.roc_auc(spark, data_dir),
        key_cols,
    )
    assert_close_curves(
        evaluation.approx_roc_curve(spark, data_dir),
        evaluation.roc_curve(spark, data_dir),
        key_cols,
    )


def test_approx_roc_is_within_tolerance_for_clustered_and_tied_scores(hard_scores):
    key_cols = ["model"]
    assert_close_aucs(
        roc_sketch.approx_roc_auc(hard_scores, key_cols),
        roc.compute_roc_auc(hard_scores, key_cols),
        key_cols,
    )
    assert_close_curves(
        roc_sketch.approx_roc_curve(hard_scores, key_cols),
        roc.compute_roc_curve(hard_scores, key_cols),
        key_cols,
    )


def test_sketches_from_many_partitions_are_merged_in_shards(hard_scores):
    scores_df = hard_scores.where("model = 'spread'")
    key_cols = ["model"]
    estimates_df = roc_sketch.approx_roc_auc(
        scores_df.repartitionByRange(300, "score"), key_cols
    )
    assert_close_aucs(estimates_df, roc.compute_roc_auc(scores_df, key_cols), key_cols)
