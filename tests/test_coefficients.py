"""Tests for fitted coefficients against small dense reference solvers in NumPy."""

import random

import numpy as np
import pytest
from cartcast.models.features import WEEKDAY_AS_NUMBER
from cartcast.models.learners import BASE_MODELS
from cartcast.queries import training
from cartcast.schemas import FOLD_SCORES_SCHEMA
from cartcast.sources.tables import load_table
from tests.support import collect_by_key, create_df

LASSO, RIDGE = 0.0005, 0.0005


def build_design_matrix(cart_rows):
    """Return the column names and the full design matrix, without dropping any categorical levels."""
    columns = {("intercept", None): np.ones(len(cart_rows))}
    for name in WEEKDAY_AS_NUMBER.numeric:
        values = np.array([row[name] for row in cart_rows], dtype=np.longdouble)
        columns[name, None] = (values - values.mean()) / (
            values.std(ddof=1) if np.ptp(values) else np.inf
        )
    for name in WEEKDAY_AS_NUMBER.categorical:
        values = np.array([row[name] for row in cart_rows], dtype=object)
        columns |= {(name, level): values == level for level in set(values)}
    return list(columns), np.column_stack(list(columns.values())).astype(float)


def compute_objective(features, labels, weights):
    log_loss = np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).mean()
    return (
        log_loss
        + LASSO * np.abs(weights[1:]).sum()
        + RIDGE / 2 * (weights[1:] ** 2).sum()
    )


def minimise(features, labels):
    """Fit elastic net logistic regression using accelerated proximal gradient descent."""
    step_size = 1 / (np.linalg.norm(features, 2) ** 2 / (4 * len(labels)) + RIDGE)
    penalty_mask = np.arange(features.shape[1]) > 0
    weights = lookahead = np.zeros(features.shape[1])
    for iteration in range(1, 1500):
        residuals = 1 / (1 + np.exp(-features @ lookahead)) - labels
        new_weights = lookahead - step_size * (
            residuals @ features / len(labels) + RIDGE * lookahead * penalty_mask
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step_size * LASSO * penalty_mask, 0
        )
        weights, lookahead = new_weights, new_weights + (iteration - 1) / (
            iteration + 2
        ) * (new_weights - weights)
    return weights


def assert_minimises_objective(coefficients_df, carts):
    carts = carts.collect()
    names, features = build_design_matrix(carts)
    labels = np.array([row.is_purchased for row in carts])
    actual = collect_by_key(coefficients_df, "feature", "level")
    assert actual.keys() == set(names)
    objective = compute_objective(
        features, labels, np.array([actual[name].coefficient for name in names])
    )
    assert objective == pytest.approx(
        compute_objective(features, labels, minimise(features, labels)), rel=3e-4
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_elastic_net_fit_minimises_objective(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_minimises_objective(
        training.fit_logistic_regression(spark, data_dir),
        load_table(spark, data_dir, "past_carts"),
    )


def assert_maximises_likelihood(weights_df, fold_scores_df):
    rows = fold_scores_df.select(*BASE_MODELS, "is_purchased").toPandas().to_numpy()
    rows = rows[((rows >= 0) & (rows <= 1)).all(axis=1)]
    features = np.column_stack([np.ones(len(rows)), rows[:, :3]])
    labels = rows[:, 3]
    expected = np.zeros(4)
    for _ in range(60):
        probs = 1 / (1 + np.exp(np.minimum(-features @ expected, 700)))
        expected += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, (labels - probs) @ features
        )

    actual = collect_by_key(weights_df, "term")
    assert [
        actual[term].coefficient for term in ("intercept", *BASE_MODELS)
    ] == pytest.approx(expected, rel=1e-7)
    assert {row.used_rows for row in actual.values()} == {len(rows)}


def create_random_scores_df(spark, row_factory):
    """Create 200 rows of out-of-fold scores by calling ``row_factory`` with three random scores and a random label."""
    rng = random.Random(3)
    rows = [
        row_factory(rng.random(), rng.random(), rng.random(), rng.randrange(2))
        for _ in range(200)
    ]
    return create_df(
        spark, [(index, 0, *row) for index, row in enumerate(rows)], FOLD_SCORES_SCHEMA
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_stacking_weights_maximise_likelihood(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_maximises_likelihood(
        training.fit_stack_weights(spark, data_dir),
        load_table(spark, data_dir, "fold_scores"),
    )


NEAR_DEGENERATE_CASES = {
    "nearly separated": lambda a, b, c, label: (
        a,
        b,
        c,
        label if abs(a - 0.5) < 0.03 else int(a > 0.5),
    ),
    "nearly collinear": lambda a, b, c, label: (a, 0.9999 * a + 0.0001 * b, c, label),
    "crowded": lambda a, b, c, label: (0.5 + 1e-4 * a, b, c, int(a + label > 0.8)),
}
DEGENERATE_CASES = {
    "separated": lambda a, b, c, label: (a, b, c, int(a + b > 1)),
    "separated but for ties": lambda a, b, c, label: (
        float(a > 0.9),
        b,
        c,
        1 if a > 0.9 else label,
    ),
    "separated but for ties at a half": lambda a, b, c, label: (
        max(a, 0.5),
        b,
        c,
        1 if a > 0.5 else label,
    ),
    "collinear": lambda a, b, c, label: (a, b, (a + b) / 2, label),
    "constant": lambda a, b, c, label: (a, b, 0.3, label),
    "one class": lambda a, b, c, label: (a, b, c, 1),
    "nothing usable": lambda a, b, c, label: (a, None, c, label),
}
