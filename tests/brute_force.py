"""Naive single-machine reference implementations of the library's algorithms, not optimized for performance."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pandas as pd


def shuffle_rank(
    df: pd.DataFrame, key: str, seed: int = 42, within: str | None = None
) -> pd.Series:
    hashes = (
        df[key]
        .map(lambda value: hashlib.md5(f"{seed}:{value}".encode()).hexdigest())
        .sort_values()
    )
    return (
        hashes.groupby(df[within] if within else lambda _: 0)
        .cumcount()
        .reindex(df.index)
    )


def is_held_out(
    df: pd.DataFrame, key: str, one_in: int, within: str | None = None
) -> pd.Series:
    sizes = df.groupby(within)[key].transform("size") if within else len(df)
    return shuffle_rank(df, key, within=within) * one_in < sizes


def assign_stratified_folds(df: pd.DataFrame, key: str, label: str) -> np.ndarray:
    classes = df.groupby(label)[key]
    return (
        5 * (classes.rank(method="first") - 1) // classes.transform("size")
    ).to_numpy(int)


def z_scores(points, train=None, ddof: int = 0) -> np.ndarray:
    points = np.asarray(points, float)
    train = points if train is None else np.asarray(train, float)
    return (points - train.mean(axis=0)) / np.where(
        np.ptp(train, axis=0) > 0, train.std(axis=0, ddof=ddof), np.inf
    )


def distances(left, right, power: int = 2) -> np.ndarray:
    left = np.asarray(left, float)
    right = np.asarray(right, float)
    return sum(np.abs(a[:, None] - b) ** power for a, b in zip(left.T, right.T)) ** (
        1 / power
    )


def nearest(queries, train, k: int, exclude_mask=None) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest training rows, breaking ties by lowest index."""
    dists = distances(queries, train).round(9)
    if exclude_mask is not None:
        dists[exclude_mask] = np.inf
    indices = np.argsort(dists, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(dists, indices, axis=1)


def vote_shares(
    queries, train, labels, k: int, weights: str = "uniform"
) -> tuple[np.ndarray, np.ndarray]:
    indices, dists = nearest(queries, train, k)
    votes = np.ones(dists.shape)
    classes = np.unique(labels)
    if weights == "distance":
        votes = np.where(dists[:, :1] == 0, dists == 0, 1 / np.maximum(dists, 1e-300))
    totals = np.column_stack(
        [
            (votes * (np.asarray(labels)[indices] == label)).sum(axis=1)
            for label in classes
        ]
    )
    return classes, totals / totals.sum(axis=1, keepdims=True)


def knn_predict(queries, train, labels, k: int, weights: str = "uniform") -> np.ndarray:
    classes, shares = vote_shares(queries, train, labels, k, weights)
    return classes[shares.argmax(axis=1)]


def cross_validate_accuracy(points, labels, folds, predict) -> list[Fraction]:
    """Return the accuracy of each fold, calling ``predict(queries, train, train_labels)`` once per fold."""
    points = np.asarray(points, float)
    labels = np.asarray(labels)
    scores = []
    for test_mask in (np.asarray(folds) == fold for fold in np.unique(folds)):
        is_correct = (
            predict(points[test_mask], points[~test_mask], labels[~test_mask])
            == labels[test_mask]
        )
        scores.append(Fraction(int(is_correct.sum()), len(is_correct)))
    return scores


def greedy_feature_selection(
    points, labels, folds, forward: bool, steps: int
) -> list[tuple[int, list[int], Fraction]]:
    def score_subset(subset):
        scores = cross_validate_accuracy(
            points[:, subset], labels, folds, lambda *data: knn_predict(*data, 9)
        )
        return sum(scores) / len(scores)

    columns = range(points.shape[1])
    selected = [] if forward else list(columns)
    history = [] if forward else [(None, selected, score_subset(selected))]
    for _ in range(steps):
        candidates = [
            (column, sorted(set(selected) ^ {column}))
            for column in columns
            if (column in selected) != forward
        ]
        history.append(
            max(
                ((*candidate, score_subset(candidate[1])) for candidate in candidates),
                key=lambda step: step[2],
            )
        )
        selected = history[-1][1]
    return history


def gaussian_posteriors(queries, train, labels) -> tuple[np.ndarray, np.ndarray]:
    queries = np.asarray(queries, float)
    train = np.asarray(train, float)
    labels = np.asarray(labels)
    scores = []
    for label in np.unique(labels):
        samples = train[labels == label]
        variance = samples.var(axis=0) + 1e-9 * train.var(axis=0).max()
        scores.append(
            np.log(len(samples))
            - (np.log(variance) + (queries - samples.mean(axis=0)) ** 2 / variance).sum(
                axis=1
            )
            / 2
        )
    unnormalized = np.exp(scores - np.max(scores, axis=0))
    return np.unique(labels), (unnormalized / unnormalized.sum(axis=0)).T


def gaussian_predict(queries, train, labels) -> np.ndarray:
    classes, posteriors = gaussian_posteriors(queries, train, labels)
    return classes[posteriors.argmax(axis=1)]


def least_squares(points, targets) -> tuple[np.ndarray, float]:
    points = np.asarray(points, float)
    targets = np.asarray(targets, float)
    coefficients = np.linalg.lstsq(
        points - points.mean(axis=0), targets - targets.mean()
    )[0]
    return coefficients, targets.mean() - points.mean(axis=0) @ coefficients


def principal_axes(points) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes as columns, along with their explained variances."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return axes.T * signs, singular_values**2 / (len(points) - 1)


def discriminant_axes(points, labels) -> np.ndarray:
    classes = [
        points[np.asarray(labels) == label] - points.mean(axis=0)
        for label in np.unique(labels)
    ]
    within_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in classes
    ) / (len(points) - len(classes))
    between_scatter = sum(
        len(samples) * np.outer(samples.mean(axis=0), samples.mean(axis=0))
        for samples in classes
    )
    eigenvalues, eigenvectors = np.linalg.eig(
        np.linalg.solve(within_cov, between_scatter)
    )
    axes = eigenvectors.real[:, np.argsort(-eigenvalues.real)[: len(classes) - 1]]
    return (
        axes
        / np.sqrt(np.diag(axes.T @ within_cov @ axes))
        * np.sign(classes[-1].mean(axis=0) @ axes)
    )


def lloyd_kmeans(points, centers) -> tuple[np.ndarray, np.ndarray]:
    centers = np.array(centers, float)
    clusters = None
    while not np.array_equal(
        clusters, clusters := distances(points, centers).round(9).argmin(axis=1)
    ):
        for cluster in np.unique(clusters):
            centers[cluster] = points[clusters == cluster].mean(axis=0)
    return centers, clusters


def best_kmeans(points, k: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the inertia, centers and cluster assignments from the best of ten k-means++ initializations."""
    rng = np.random.default_rng(k)
    fits = []
    for _ in range(10):
        initial_centers = [rng.choice(points)]
        while len(initial_centers) < k:
            weights = distances(points, initial_centers).min(axis=1) ** 2
            initial_centers.append(rng.choice(points, p=weights / weights.sum()))
        centers, clusters = lloyd_kmeans(points, initial_centers)
        fits.append((((points - centers[clusters]) ** 2).sum(), centers, clusters))
    return min(fits, key=lambda fit: fit[0])


def cluster_means(points, clusters) -> np.ndarray:
    return pd.DataFrame(points).groupby(np.asarray(clusters)).mean().to_numpy()


def silhouette_scores(points, clusters) -> np.ndarray:
    membership = pd.get_dummies(np.asarray(clusters)).to_numpy()
    distance_sums = distances(points, points) @ membership
    sizes = membership.sum(axis=0)
    own_size = membership @ sizes
    a = distance_sums[membership] / np.maximum(own_size - 1, 1)
    b = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        (own_size > 1) & (np.maximum(a, b) > 0),
        (b - a) / np.maximum(np.maximum(a, b), 1e-300),
        0,
    )


def components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels,
        labels := np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        ),
    ):
        labels = labels[labels]
    return labels


def dbscan(points, ids, eps: float, min_samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster ID and role (core, border or noise). ``ids`` must be in ascending order."""
    neighbors = distances(points, points).round(9) <= eps
    is_core = neighbors.sum(axis=1) >= min_samples
    labels = np.where(
        neighbors & is_core,
        components(neighbors & is_core & is_core[:, None]),
        len(points),
    ).min(axis=1)
    roles = np.where(is_core, "core", np.where(labels < len(points), "border", "noise"))
    return np.append(ids, -1)[labels], roles


def spanning_tree_heights(points) -> np.ndarray:
    dists = distances(points, points)
    heights = []
    dist_to_tree = dists[0].copy()
    unvisited = np.arange(1, len(points))
    while len(unvisited):
        next_node = unvisited[dist_to_tree[unvisited].argmin()]
        heights.append(dist_to_tree[next_node])
        dist_to_tree = np.minimum(dist_to_tree, dists[next_node])
        unvisited = unvisited[unvisited != next_node]
    return np.sort(heights)


def weighted_gini_impurity(counts) -> Fraction:
    """Return the Gini impurity multiplied by the row count."""
    size = int(sum(counts))
    return size - Fraction(sum(int(count) ** 2 for count in counts), size)


def fit_gini_tree(
    points,
    labels,
    max_depth=math.inf,
    min_leaf=1,
    min_split=2,
    min_decrease=0.0,
    alpha=0.0,
) -> dict[str, tuple]:
    """Fit a decision tree by exhaustive split search and return ``{path: (counts, feature, threshold)}``."""
    points = np.asarray(points, float)
    one_hot = pd.get_dummies(np.asarray(labels)).to_numpy(int)

    def build_subtree(rows, path):
        counts = one_hot[rows].sum(axis=0)
        candidates = []
        leaf = weighted_gini_impurity(counts) / len(points) + Fraction(str(alpha)), {
            path: (counts.tolist(), None, None)
        }
        for feature in (
            range(points.shape[1])
            if len(path) < max_depth and len(rows) >= min_split
            else ()
        ):
            values = np.unique(points[rows, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                left = one_hot[rows[points[rows, feature] <= threshold]].sum(axis=0)
                if min_leaf <= left.sum() <= len(rows) - min_leaf:
                    candidates.append(
                        (
                            weighted_gini_impurity(left)
                            + weighted_gini_impurity(counts - left),
                            feature,
                            threshold,
                        )
                    )
        split_impurity, feature, threshold = min(
            candidates, default=(weighted_gini_impurity(counts), 0, 0)
        )
        if split_impurity >= weighted_gini_impurity(counts) or (
            weighted_gini_impurity(counts) - split_impurity
        ) / len(points) < Fraction(str(min_decrease)):
            return leaf
        left_mask = points[rows, feature] <= threshold
        left_cost, left = build_subtree(rows[left_mask], path + "0")
        right_cost, right = build_subtree(rows[~left_mask], path + "1")
        split = (
            left_cost + right_cost,
            {path: (counts.tolist(), feature, threshold)} | left | right,
        )
        return split if split[0] < leaf[0] else leaf

    return build_subtree(np.arange(len(points)), "")[1]


def find_leaf_path(tree: dict, point) -> str:
    path = ""
    while tree[path][1] is not None:
        path += "0" if point[tree[path][1]] <= tree[path][2] else "1"
    return path


def tree_predict(tree: dict, points) -> np.ndarray:
    return np.array(
        [
            np.argmax(tree[find_leaf_path(tree, point)][0])
            for point in np.asarray(points, float)
        ]
    )


def viterbi(symbols, initial, transition, emission) -> tuple[list[int], float]:
    """Return the Viterbi path and best log probability; ties within 1e-8 go to the smallest path compared from the end."""
    initial, transition, emission = (
        np.log(np.maximum(probs, 1e-12)) for probs in (initial, transition, emission)
    )
    forward = [initial + emission[:, symbols[0]]]
    for symbol in symbols[1:]:
        forward.append(
            (forward[-1][:, None] + transition).max(axis=0) + emission[:, symbol]
        )
    path = []
    tolerance = 1e-8
    transition_scores = 0.0
    for scores in reversed(forward):
        losses = (scores + transition_scores).max() - (scores + transition_scores)
        path.append(int(np.argmax(losses <= tolerance)))
        tolerance = tolerance - losses[path[-1]]
        transition_scores = transition[:, path[-1]]
    return path[::-1], forward[-1].max()


def stationary_distribution(transitions: np.ndarray) -> np.ndarray:
    """Project the uniform distribution onto the chain's stationary subspace, removing transient and periodic components."""
    left, singular_values, right = np.linalg.svd(np.eye(len(transitions)) - transitions)
    stationary_basis = left[:, singular_values < 1e-10].T
    absorption_basis = right[singular_values < 1e-10].T
    return (
        absorption_basis
        @ np.linalg.solve(stationary_basis @ absorption_basis, stationary_basis)
    ).mean(axis=0)


def kraskov_mutual_information(x, y, k: int = 3) -> float:
    dists_x = np.abs(x[:, None] - x)
    dists_y = np.abs(y[:, None] - y)
    radii = np.sort(np.maximum(dists_x, dists_y), axis=1)[:, k : k + 1]
    harmonic = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(x)))])
    marginals = (
        harmonic[(dists_x < radii).sum(axis=1)]
        + harmonic[(dists_y < radii).sum(axis=1)]
    )
    return max(0.0, harmonic[len(x)] + harmonic[k] - marginals.mean())


def is_within_outlier_bounds(values: pd.DataFrame | pd.Series, method: str = "linear"):
    q1, q3 = np.nanquantile(values, [0.25, 0.75], axis=0, method=method)
    return (values >= np.round(q1 - 1.5 * (q3 - q1), 9)) & (
        values <= np.round(q3 + 1.5 * (q3 - q1), 9)
    )


def impute_chained_linear(values: np.ndarray, n_iterations: int) -> np.ndarray:
    missing = np.isnan(values)
    imputed = np.where(missing, np.nanmedian(values, axis=0), values)
    for target in list(range(values.shape[1])) * n_iterations:
        predictors = np.delete(imputed, target, axis=1)
        target_missing = missing[:, target]
        coefficients, intercept = least_squares(
            predictors[~target_missing], imputed[~target_missing, target]
        )
        imputed[target_missing, target] = (
            predictors[target_missing] @ coefficients + intercept
        )
    return imputed
