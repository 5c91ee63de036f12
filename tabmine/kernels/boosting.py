"""Gradient-boosted regression trees (Friedman, 2001) on the binned features of one block of rows."""

import numpy as np

_BINS = 32
_DEPTH = 4
_LEARNING_RATE = 0.3
# Equivalent to adding this many zero-residual rows to each leaf, which keeps small leaves from overfitting.
_L2_REGULARIZATION = 10


def fit_predict_boosted_trees(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, trees: int
) -> np.ndarray:
    """Fit boosted trees to the weighted rows and predict every row. Zero-weight rows do not contribute to the loss."""
    quantiles = np.arange(1, _BINS) / _BINS
    bins = np.array(
        [
            np.searchsorted(np.quantile(column, quantiles), column)
            for column in features.T
        ]
    )
    rows = np.arange(len(targets))
    predictions = np.zeros(len(targets))
    for _ in range(trees):
        residuals = weights * (targets - predictions)
        nodes = np.zeros(len(targets), np.int64)
        for depth in range(_DEPTH):
            split_features, split_bins = _find_best_splits(
                *(
                    _cumulative_histograms(bins, nodes, 2**depth, values)
                    for values in (residuals, weights)
                )
            )
            nodes = 2 * nodes + (bins[split_features[nodes], rows] > split_bins[nodes])
        leaf_values = np.bincount(nodes, residuals) / (
            np.bincount(nodes, weights) + _L2_REGULARIZATION
        )
        predictions += _LEARNING_RATE * leaf_values[nodes]
    return predictions


def _cumulative_histograms(
    bins: np.ndarray, nodes: np.ndarray, n_nodes: int, values: np.ndarray
) -> np.ndarray:
    """Return cumulative sums of ``values`` over the bins, indexed by node, feature and bin."""
    histograms = [
        np.bincount(nodes * _BINS + column, values, n_nodes * _BINS).reshape(-1, _BINS)
        for column in bins
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)


def _find_best_splits(
    residual_sums: np.ndarray, weight_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the highest bin of its left child. The final bin means no split."""
    left_score = residual_sums**2 / (weight_sums + _L2_REGULARIZATION)
    right_score = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        weight_sums[..., -1:] - weight_sums + _L2_REGULARIZATION
    )
    return np.divmod(
        (left_score + right_score).reshape(len(residual_sums), -1).argmax(axis=1), _BINS
    )
