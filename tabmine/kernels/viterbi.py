"""Viterbi decoding, vectorized over a batch of sequences."""

import numpy as np

TIE_TOLERANCE = 1e-8


def max_and_argmax(scores: np.ndarray, axis: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum along an axis and the index of the first score within ``TIE_TOLERANCE`` of it."""
    max_scores = scores.max(axis=axis, keepdims=True)
    return max_scores.squeeze(axis), (scores >= max_scores - TIE_TOLERANCE).argmax(
        axis=axis
    )


def viterbi_decode(
    symbols: np.ndarray,
    lengths: np.ndarray,
    initial: np.ndarray,
    transition: np.ndarray,
    emission: np.ndarray,
    end_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode concatenated non-empty sequences, each with its own log-probability model.

    ``initial[sequence, state]`` is the score of starting in a state, before the first emission;
    ``transition`` is indexed by ``[sequence, from, to]`` and ``emission`` by ``[sequence, state, symbol]``.
    Returns the best score for each final state, and the state paths that end in ``end_states``, where
    -1 selects the highest-scoring final state.
    """
    # Sort by descending length so that the active sequences at any step form a prefix.
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    transition = transition[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max()), side="left"
    )
    emission_scores = emission[np.repeat(np.arange(len(lengths)), lengths), :, symbols]
    backpointers = np.zeros(emission_scores.shape, np.int16)
    scores = initial[order] + emission_scores[starts]
    score_offsets = np.zeros((len(lengths), 1))
    for step, count in enumerate(active_counts[1:], start=1):
        positions = starts[:count] + step
        best_scores, backpointers[positions] = max_and_argmax(
            scores[:count, :, None] + transition[:count], axis=1
        )
        scores[:count] = best_scores + emission_scores[positions]
        if step % 64 == 0:
            # Renormalize scores to near 0 so that rounding errors stay well below the tie tolerance.
            max_scores = scores[:count].max(axis=1, keepdims=True)
            scores[:count] -= max_scores
            score_offsets[:count] += max_scores

    states = np.where(
        end_states[order] < 0, max_and_argmax(scores, axis=1)[1], end_states[order]
    )
    paths = np.empty_like(symbols)
    for step, count in reversed(list(enumerate(active_counts))):
        positions = starts[:count] + step
        paths[positions] = states[:count]
        states[:count] = backpointers[positions, states[:count]]
    return (scores + score_offsets)[np.argsort(order)], paths
