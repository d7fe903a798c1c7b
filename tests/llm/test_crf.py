"""Tests for the conditional random field, checked against brute-force enumeration of all label sequences."""

import itertools

import numpy as np
import pytest

from cartcast.llm.arrays import lengths_to_offsets
from cartcast.llm.crf import Crf, SequenceBatch, Features, fit_crf, likelihood_gradient

N_LABELS = 3
BOUNDS = lengths_to_offsets([4, 0, 1, 6, 2])


def make_random_case(seed):
    rng = np.random.default_rng(seed)
    size = BOUNDS[-1]
    model = Crf(
        rng.normal(size=(N_LABELS, size)), rng.normal(size=(N_LABELS, N_LABELS))
    )
    return model, SequenceBatch(
        Features(np.arange(size), np.arange(size), size),
        BOUNDS,
        rng.integers(N_LABELS, size=size),
    )


def enumerate_labellings(model, start, end):
    """Map every possible labelling of one sequence to its probability."""
    weights = {}
    for labels in itertools.product(range(N_LABELS), repeat=end - start):
        emission_score = sum(
            model.weights[label, item] for item, label in enumerate(labels, start)
        )
        weights[labels] = np.exp(
            emission_score
            + sum(model.transitions[pair] for pair in itertools.pairwise(labels))
        )
    total = sum(weights.values())
    return {labels: weight / total for labels, weight in weights.items()}


@pytest.mark.parametrize("seed", range(3))
def test_marginals_and_best_labels_match_brute_force(seed):
    model, batch = make_random_case(seed)
    scores = model.scores(batch.features)
    expected_marginals = np.zeros_like(scores)
    expected_labels = []
    for start, end in itertools.pairwise(BOUNDS):
        probabilities = enumerate_labellings(model, start, end)
        expected_labels += max(probabilities, key=probabilities.get)
        for labels, probability in probabilities.items():
            expected_marginals[
                np.array(labels, int), np.arange(start, end)
            ] += probability
    assert model.marginals(scores, BOUNDS) == pytest.approx(expected_marginals)
    assert model.best_labels(scores, BOUNDS).tolist() == expected_labels


def test_gradient_matches_finite_differences():
    model, batch = make_random_case(0)

    def log_likelihood():
        sequences = itertools.pairwise(BOUNDS)
        return sum(
            np.log(enumerate_labellings(model, a, b)[tuple(batch.labels[a:b])])
            for a, b in sequences
        )

    emission_grad, transition_grad = likelihood_gradient(model, batch)
    for params, grad, index in (
        (model.weights, emission_grad, (1, 7)),
        (model.transitions, transition_grad, (2, 0)),
    ):
        baseline = log_likelihood()
        params[index] += 1e-6
        assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
            grad[index], abs=1e-4
        )


def test_learned_transitions_label_items_without_features():
    labels = np.repeat([0, 1] * 20, 5)
    offsets = lengths_to_offsets([5] * 40)
    first_item_features = Features(offsets[:-1], labels[offsets[:-1]], len(labels))
    model = fit_crf(
        [SequenceBatch(first_item_features, offsets, labels)],
        n_labels=2,
        n_features=2,
        epochs=50,
    )
    assert (
        model.best_labels(model.scores(first_item_features), offsets) == labels
    ).all()


def test_long_sequence_does_not_underflow():
    scores = np.random.default_rng(0).normal(scale=100, size=(2, 300_000))
    marginals = Crf(np.zeros((2, 1)), np.array([[4.0, -4], [-4, 4]])).marginals(
        scores, lengths_to_offsets([300_000])
    )
    assert np.allclose(marginals.sum(0), 1)
