"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized over sequences."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from tabmine.llm.words import sizes_to_offsets, ranges

_LEARNING_RATE = 0.1
_DAMPING = 1.0
_LANE_ITEMS = 1024
_ROUNDING_NOISE = 1e-12


def emission_scores(
    weights: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum each item's feature weights per label. ``counts`` is the number of features per item and must be positive."""
    return np.add.reduceat(
        weights.take(features, axis=0), sizes_to_offsets(counts)[:-1]
    )


class Lattice:
    """Forward-backward inference over sequences of the given ``lengths``. ``scores`` has one row per item."""

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        self._lengths = lengths
        exp_transitions = self._follows = np.exp(transitions - transitions.max())
        max_scores = np.maximum.reduce(list(scores.T))[:, None]
        potentials = self._potentials = np.exp(scores - max_scores).astype(float)
        self._forward = (
            _compute_messages(potentials, lengths, exp_transitions) * potentials
        )
        self._backward = _compute_messages(
            potentials[::-1].copy(), lengths[::-1], exp_transitions.T
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each item."""
        return _normalize_rows(self._forward * self._backward)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        target_idx = np.flatnonzero(ranges(0, self._lengths))
        sources = self._forward.take(target_idx - 1, axis=0)
        targets = (self._potentials * self._backward).take(target_idx, axis=0)
        totals = (sources.dot(self._follows) * targets).sum(axis=1, keepdims=True)
        return (sources / totals).T.dot(targets) * self._follows


def train(
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]],
    n_features: int,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights with AdaGrad on the conditional likelihood, starting from ``transitions``.

    Each batch is ``(features, feature counts, labels, sequence lengths)``.
    """
    weights = np.zeros((n_features, len(transitions)), np.float32)
    transitions = transitions.copy()
    weight_sq_grads = np.full_like(weights, _DAMPING)
    transition_sq_grads = np.full_like(transitions, _DAMPING)
    for features, counts, labels, lengths in batches:
        lattice = Lattice(
            emission_scores(weights, features, counts), lengths, transitions
        )
        emission_grad, transition_grad = (
            lattice.marginals(),
            lattice.expected_transitions(),
        )
        target_idx = np.flatnonzero(ranges(0, lengths))
        emission_grad[np.arange(len(labels)), labels] -= 1
        np.subtract.at(transition_grad, (labels[target_idx - 1], labels[target_idx]), 1)
        feature_ids, inverse = np.unique(features, return_inverse=True)
        weight_grad = np.column_stack(
            [
                np.bincount(inverse, np.repeat(column, counts))
                for column in emission_grad.T
            ]
        )
        weight_sq_grads[feature_ids] += weight_grad**2
        weights[feature_ids] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads[feature_ids])
        )
        transition_sq_grads += transition_grad**2
        transitions -= _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads)
    return weights, transitions


def _compute_messages(
    potentials: np.ndarray, lengths: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute each item's incoming forward message, up to a scale factor.

    Sequences are split into chunks (lanes) processed in lockstep. A continuation chunk starts from an initial guess and
    is recomputed until its first message matches the previous chunk's output. At least one more chunk per sequence
    converges each iteration, and since the guess's influence decays quickly, two iterations nearly always suffice.
    """
    chunk_counts = -(-lengths // _LANE_ITEMS)
    offsets = ranges(0, chunk_counts) * _LANE_ITEMS
    starts = np.repeat(sizes_to_offsets(lengths)[:-1], chunk_counts) + offsets
    sizes = np.minimum(np.repeat(lengths, chunk_counts) - offsets, _LANE_ITEMS)
    messages = np.ones_like(potentials)
    stale_chunks = np.arange(len(starts))
    continuation_chunks = np.flatnonzero(offsets)
    boundaries = starts[continuation_chunks]
    while len(stale_chunks):
        _propagate_messages(
            messages,
            potentials,
            starts[stale_chunks],
            sizes[stale_chunks],
            exp_transitions,
        )
        incoming = _normalize_rows(
            (messages[boundaries - 1] * potentials[boundaries - 1]).dot(exp_transitions)
        )
        changed = (
            np.abs(incoming - messages[boundaries]) > _ROUNDING_NOISE * incoming
        ).any(axis=1)
        messages[boundaries[changed]] = incoming[changed]
        stale_chunks = continuation_chunks[changed]
    return messages


def _propagate_messages(
    messages: np.ndarray,
    potentials: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    exp_transitions: np.ndarray,
) -> None:
    """Propagate each chunk's first message through the chunk, in place.

    Items are arranged in time-major order, longest chunk first, so one matrix product advances all active chunks.
    """
    n_active = np.bincount(ranges(0, sizes))
    items = starts[np.argsort(-sizes, kind="stable")][ranges(0, n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    step_messages = messages.take(items, axis=0)
    weights = potentials.take(items, axis=0)
    row_sums = exp_transitions.sum(axis=1, keepdims=True)
    for (prev_start, _), (start, end) in pairwise(
        pairwise(sizes_to_offsets(n_active).tolist())
    ):
        beliefs = (
            step_messages[prev_start : prev_start + end - start]
            * weights[prev_start : prev_start + end - start]
        )
        step_messages[start:end] = beliefs.dot(exp_transitions) / beliefs.dot(row_sums)
    messages[items] = step_messages


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.dot(np.ones((weights.shape[1], 1)))
