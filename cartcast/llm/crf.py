"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over a batch of sequences.

Score arrays have shape ``(n_labels, n_items)``. Sequences are concatenated and delimited by an array of offsets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np

from cartcast.llm.arrays import narrowed


@dataclass(frozen=True)
class Features:
    """Sparse features for ``n_items`` items in coordinate format: feature ``ids[k]`` is active on ``items[k]``."""

    items: np.ndarray
    ids: np.ndarray
    n_items: int

    def compact(self) -> "Features":
        """Return a copy with downcast indices, to save memory when features are retained throughout training."""
        return Features(narrowed(self.items), narrowed(self.ids), self.n_items)


@dataclass(frozen=True)
class SequenceBatch:
    """A mini-batch of labeled sequences for one training step. ``bounds`` holds the sequence offsets."""

    features: Features
    bounds: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class Crf:
    """``weights`` has shape ``(n_labels, n_features)``. ``transitions[a, b]`` scores label ``b`` following ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        """Compute emission scores by summing the active feature weights for each label and item."""
        return np.stack(
            [
                np.bincount(features.items, row.take(features.ids), features.n_items)
                for row in self.weights
            ]
        )

    def marginals(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each item's marginal label probabilities given its full sequence, using forward-backward."""
        potentials, forward, backward = _forward_backward(
            scores, np.exp(self.transitions), offsets
        )
        return _normalise(forward * potentials * backward)

    def best_labels(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labeling of each sequence using Viterbi decoding. Ties go to the lower label."""
        lengths = np.diff(offsets)
        starts_by_length = offsets[:-1][np.argsort(-lengths)]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        steps = range(1, lengths.max(initial=0))
        best_scores = scores.T.astype(float)
        backpointers = np.zeros(best_scores.shape, np.int16)
        for step in steps:
            items = starts_by_length[: active_counts[step]] + step
            path_scores = best_scores[items - 1, :, None] + self.transitions
            backpointers[items] = path_scores.argmax(1)
            best_scores[items] += path_scores.max(1)
        labels = best_scores.argmax(1)
        for step in reversed(steps):
            items = starts_by_length[: active_counts[step]] + step
            labels[items - 1] = backpointers[items, labels[items]]
        return labels


def fit_crf(
    batches: Sequence[SequenceBatch],
    n_labels: int,
    n_features: int,
    epochs: int,
    rate: float = 0.1,
) -> Crf:
    """Maximize the conditional likelihood with AdaGrad, one step per batch. With no examples, all weights are 0."""
    model = Crf(
        np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
    )
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    active_features = [
        tuple(map(narrowed, np.unique(batch.features.ids, return_inverse=True)))
        for batch in batches
    ]
    for _ in range(epochs):
        for batch, (ids, local_ids) in zip(batches, active_features):
            score_grad, transition_grad = likelihood_gradient(model, batch)
            weight_grad = np.stack(
                [
                    np.bincount(local_ids, row[batch.features.items], len(ids))
                    for row in score_grad
                ]
            )
            weight_grad_sq_sum[:, ids] += weight_grad**2
            transition_grad_sq_sum += transition_grad**2
            model.weights[:, ids] += (
                rate * weight_grad / np.sqrt(weight_grad_sq_sum[:, ids])
            )
            model.transitions[:] += (
                rate * transition_grad / np.sqrt(transition_grad_sq_sum)
            )
    return model


def likelihood_gradient(
    model: Crf, batch: SequenceBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for emission and transition scores."""
    exp_transitions = np.exp(model.transitions)
    potentials, forward, backward = _forward_backward(
        model.scores(batch.features), exp_transitions, batch.bounds
    )
    observed = np.eye(len(exp_transitions))[:, batch.labels]
    successors = np.flatnonzero(~_sequence_start_mask(batch.bounds)[:-1])
    left = (forward * potentials)[:, successors - 1]
    right = (potentials * backward)[:, successors]
    expected = exp_transitions * (
        left / ((exp_transitions.T @ left) * right).sum(0) @ right.T
    )
    transition_grad = observed[:, successors - 1] @ observed[:, successors].T - expected
    return observed - _normalise(forward * potentials * backward), transition_grad


def _forward_backward(
    scores: np.ndarray, exp_transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unary potentials and the incoming forward and backward messages for each item."""
    potentials = np.exp(np.maximum(scores - scores.max(0), -50.0))
    start_mask = _sequence_start_mask(offsets)
    forward = _forward_messages(potentials, exp_transitions, start_mask[:-1])
    backward = _forward_messages(
        potentials[:, ::-1], exp_transitions.T, start_mask[:0:-1]
    )[:, ::-1]
    return potentials, forward, backward


def _forward_messages(
    potentials: np.ndarray, exp_transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Compute exact forward messages with a blocked scan in ``O(sqrt(n_items))`` vectorized steps.

    Items are split into equal-sized blocks. The first pass computes each block's transfer matrix, a short loop
    propagates the message between blocks, and a second pass computes the messages within each block. One very long
    sequence therefore costs no more than many short ones.
    """
    n_labels, n_items = potentials.shape
    block_size = isqrt(n_items) // 2 + 1
    n_blocks = n_items // block_size + 1
    padding = (0, n_blocks * block_size - n_items)
    blocks = np.pad(potentials, ((0, 0), padding), constant_values=1).reshape(
        n_labels, n_blocks, block_size
    )
    blocks = np.ascontiguousarray(blocks.transpose(2, 0, 1))
    reset_indices = [
        np.flatnonzero(mask)
        for mask in np.pad(start_mask, padding).reshape(n_blocks, block_size).T
    ]

    def propagate(belief: np.ndarray, position: int) -> np.ndarray:
        message = exp_transitions.T @ belief
        message[..., reset_indices[position]] = belief[
            ..., reset_indices[position]
        ].sum(-2, keepdims=True)
        return message

    transfer_matrices = np.repeat(np.eye(n_labels)[:, :, None], n_blocks, 2)
    for position in range(block_size):
        transfer_matrices = propagate(transfer_matrices, position)
        transfer_matrices *= blocks[position] / transfer_matrices.sum((0, 1))
    belief = np.ones((n_labels, n_blocks))
    for block in range(1, n_blocks):
        belief[:, block] = _normalise(
            belief[:, block - 1] @ transfer_matrices[:, :, block - 1]
        )
    messages = np.empty_like(blocks)
    for position in range(block_size):
        messages[position] = propagate(belief, position)
        belief = _normalise(messages[position] * blocks[position])
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_items]


def _sequence_start_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of sequence starts, with an extra trailing entry marking the end."""
    mask = np.zeros(offsets[-1] + 1, bool)
    mask[offsets] = True
    return mask


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(0)
