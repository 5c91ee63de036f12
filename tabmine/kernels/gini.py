"""Gini split selection from class counts, and subtree construction for a node of bounded size.

Count arrays are indexed by class along the first axis. A set's *purity* is the sum of its squared class counts
divided by its size, so maximizing a split's total purity minimizes its row-weighted Gini impurity.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tabmine.kernels.arrow import group_indices

NEAR_TIE_RATIO = 1 - 1e-12
# Up to this row count, distinct purities have distinct floating-point values.
_FLOAT_EXACT_ROWS = 1_000


def purity(counts: np.ndarray) -> np.ndarray:
    """Return the purity of each set, or 0 for an empty set."""
    return np.square(counts, dtype=float).sum(axis=0) / np.maximum(
        counts.sum(axis=0), 1
    )


def split_purity(left_counts: np.ndarray, right_counts: np.ndarray) -> np.ndarray:
    """Return the total purity of both children, using a single division so that exact ties stay equal as floats."""
    (left_rows, left_squares), (right_rows, right_squares) = (
        (side.sum(axis=0, dtype=float), np.einsum("cn,cn->n", side, side, dtype=float))
        for side in (left_counts, right_counts)
    )
    return (left_squares * right_rows + right_squares * left_rows) / np.maximum(
        left_rows * right_rows, 1
    )


def exact_purity(*sides: np.ndarray) -> Fraction:
    """Return the total purity of non-empty sets as an exact fraction, for tie-breaking."""
    numerator = 0
    denominator = 1
    for counts in (side.tolist() for side in sides):
        numerator = (
            numerator * sum(counts)
            + sum(count * count for count in counts) * denominator
        )
        denominator *= sum(counts)
    return Fraction(numerator, denominator)


def find_best_split(
    left_counts: np.ndarray, total_counts: np.ndarray, allowed: np.ndarray | bool = True
) -> tuple[int, Fraction] | None:
    """Return the index and purity of the best ``allowed`` split (first on ties), or ``None`` if none improves purity."""
    scores = split_purity(left_counts, total_counts[:, None] - left_counts) * allowed
    if not scores.any():
        return None
    candidates = np.flatnonzero(scores >= scores.max() * NEAR_TIE_RATIO).tolist()
    exact_scores = {
        split: exact_purity(left_counts[:, split], total_counts - left_counts[:, split])
        for split in candidates
    }
    best = max(exact_scores, key=exact_scores.get)
    return (
        (best, exact_scores[best])
        if exact_scores[best] > exact_purity(total_counts)
        else None
    )


def purity_upper_bound(
    counts_before: np.ndarray,
    counts_inside: np.ndarray,
    total_counts: np.ndarray,
    min_leaf: int,
) -> np.ndarray:
    """Return an upper bound on split purity within a value range, given the class counts before and inside it.

    Uses the tighter of two bounds. First, excluding the range's rows from both children cannot increase their
    impurity. Second, a split's gain is the squared excess of each class in the left child, scaled by the child
    sizes, and both quantities have known extremes within the range.
    """
    n_rows = total_counts.sum()
    proportions = (total_counts / total_counts.sum())[:, None]
    size_before = counts_before.sum(axis=0)
    size_inside = counts_inside.sum(axis=0)
    exclusion_bound = (
        purity(counts_before)
        + purity(total_counts[:, None] - counts_before - counts_inside)
        + size_inside
    )
    excess = counts_before - proportions * size_before
    max_excess = np.maximum(
        np.abs(excess + (1 - proportions) * counts_inside),
        np.abs(excess - proportions * (size_inside - counts_inside)),
    )
    size_limits = np.clip(
        [size_before, size_before + size_inside], min_leaf, n_rows - min_leaf
    ).astype(float)
    gain_bound = purity(total_counts) + (max_excess**2).sum(axis=0) * n_rows / (
        size_limits * (n_rows - size_limits)
    ).min(axis=0)
    is_splittable = (size_before + size_inside > min_leaf) & (
        size_before < n_rows - min_leaf
    )
    return np.minimum(exclusion_bound, gain_bound) * is_splittable


def midpoint(lower: float, upper: float) -> float:
    """Return the split threshold between two adjacent values, rounding off floating-point noise where possible."""
    threshold = float(f"{lower / 2 + upper / 2:.15g}")
    return threshold if lower <= threshold < upper else float(lower)


def can_split(
    counts: np.ndarray, depth: int, max_depth: float, min_leaf: int
) -> np.ndarray:
    """Return whether each node is below the depth limit, has enough rows for two leaves and has multiple classes."""
    return (
        (depth < max_depth)
        & (counts.sum(axis=0) >= 2 * min_leaf)
        & (np.count_nonzero(counts, axis=0) > 1)
    )


def grow_tree(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    is_train: np.ndarray,
    n_classes: int,
    path: str,
    max_depth: float,
    min_leaf: int,
) -> Iterator[tuple[str, int | None, float | None, list[int], list[int]]]:
    """Yield ``(path, feature, threshold, counts, held_out_counts)`` for a node and all its descendants.

    Rows are sorted once per feature, and the tree is grown level by level. Rows that have reached a leaf are
    assigned node id -1.
    """
    values = np.ascontiguousarray(feature_matrix.T)
    node_by_row = np.zeros(len(feature_matrix), int)
    paths = [path]
    rows = np.arange(len(feature_matrix))
    train_rows = np.flatnonzero(is_train)
    sort_orders = [train_rows[np.argsort(column[train_rows])] for column in values]
    label_codes = ~is_train * n_classes + labels
    while paths:
        nodes = node_by_row[rows]
        histogram = np.bincount(
            nodes * (2 * n_classes) + label_codes[rows],
            minlength=len(paths) * 2 * n_classes,
        )
        counts, held_out_counts = histogram.reshape(len(paths), 2, n_classes).transpose(
            1, 2, 0
        )
        is_active = can_split(counts, len(paths[0]), max_depth, min_leaf)
        splits = {}
        if is_active.any():
            sort_orders = [
                _group_by_active_node(order, node_by_row[order], is_active)
                for order in sort_orders
            ]
            splits = _find_level_splits(
                values, labels, sort_orders, counts * is_active, min_leaf
            )
        for node, (path, *node_counts) in enumerate(
            zip(paths, counts.T.tolist(), held_out_counts.T.tolist())
        ):
            yield path, *splits.get(node, (None, None)), *node_counts
        if not splits:
            return

        left_child = np.full(len(paths), -1)
        features = np.zeros(len(paths), int)
        thresholds = np.full(len(paths), np.inf)
        left_child[list(splits)] = range(0, 2 * len(splits), 2)
        features[list(splits)], thresholds[list(splits)] = zip(*splits.values())
        children = left_child[nodes] + (
            values[features[nodes], rows] > thresholds[nodes]
        )
        node_by_row[rows] = children
        rows = rows[children >= 0]
        paths = [paths[node] + side for node in splits for side in "01"]


def _group_by_active_node(
    rows: np.ndarray, nodes: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Return the rows of active nodes grouped by node, preserving their order within each node."""
    sentinel = len(is_active)
    # The smallest dtype lets NumPy use a radix sort. The appended sentinel handles node id -1.
    keys = np.append(
        np.where(is_active, np.arange(sentinel), sentinel), sentinel
    ).astype(np.min_scalar_type(sentinel))[nodes]
    return rows[np.argsort(keys, kind="stable")[: np.count_nonzero(keys < sentinel)]]


def _find_level_splits(
    values: np.ndarray,
    labels: np.ndarray,
    sort_orders: list[np.ndarray],
    counts: np.ndarray,
    min_leaf: int,
) -> dict[int, tuple[int, float]]:
    """Return the best feature and threshold for each node where a split improves purity.

    ``sort_orders`` holds each feature's row indices, sorted by node and then by value.
    """
    sizes = counts.sum(axis=0)
    node_by_position = np.repeat(np.arange(len(sizes)), sizes)
    right_rows = np.repeat(sizes.cumsum(), sizes) - np.arange(
        1, len(node_by_position) + 1
    )
    meets_min_leaf = (right_rows >= min_leaf) & (
        np.repeat(sizes, sizes) - right_rows >= min_leaf
    )
    candidates_by_feature = [
        _candidate_splits(
            column[order], labels[order], node_by_position, meets_min_leaf, len(counts)
        )
        for column, order in zip(values, sort_orders)
    ]
    positions, cumulative_counts = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*candidates_by_feature)
    )
    features = np.repeat(
        np.arange(len(values)),
        [len(split_positions) for split_positions, _ in candidates_by_feature],
    )

    nodes = node_by_position[positions]
    right_counts = counts.cumsum(axis=1).take(nodes, axis=1) - cumulative_counts
    left_counts = counts.take(nodes, axis=1) - right_counts
    scores = split_purity(left_counts, right_counts)
    best_scores = purity(counts)
    np.maximum.at(best_scores, nodes, scores)
    resolved_by_floats = (best_scores > purity(counts)) & (sizes <= _FLOAT_EXACT_ROWS)
    best_candidates = np.flatnonzero(
        (scores == best_scores[nodes]) & resolved_by_floats[nodes]
    )
    selected = best_candidates[
        np.unique(nodes[best_candidates], return_index=True)[1]
    ].tolist()
    near_ties = np.flatnonzero(
        (scores >= best_scores[nodes] * NEAR_TIE_RATIO)
        & (sizes > _FLOAT_EXACT_ROWS)[nodes]
    )
    for node, indices in group_indices(nodes[near_ties]):
        if split := find_best_split(
            left_counts[:, near_ties[indices]], counts[:, node]
        ):
            selected.append(near_ties[indices[split[0]]])
    return {
        node: (
            feature,
            midpoint(
                *values[feature][sort_orders[feature][position : position + 2]].tolist()
            ),
        )
        for node, feature, position in zip(
            nodes[selected].tolist(),
            features[selected].tolist(),
            positions[selected].tolist(),
        )
    }


def _candidate_splits(
    values: np.ndarray,
    labels: np.ndarray,
    nodes: np.ndarray,
    meets_min_leaf: np.ndarray,
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions for one sorted feature and the cumulative class counts at each.

    A position is the last row of the left child. A split inside a single-class run is never better than the splits
    at the run's boundaries (Fayyad and Irani, 1992).
    """
    positions = np.flatnonzero(meets_min_leaf[:-1] & (values[:-1] < values[1:]))
    run_ids = np.append(0, np.cumsum(labels[:-1] != labels[1:]))
    is_boundary = np.ones(len(positions), bool)
    is_boundary[1:-1] = (run_ids[positions[:-2] + 1] != run_ids[positions[2:]]) | (
        nodes[positions[:-2]] != nodes[positions[2:]]
    )
    positions = positions[is_boundary]
    return positions, np.array(
        [np.cumsum(labels == label)[positions] for label in range(n_classes)]
    )
