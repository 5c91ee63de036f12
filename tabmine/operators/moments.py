"""Single-pass means and scatter matrices for regression, principal component analysis and discriminant analysis."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabmine.functions import sql
from tabmine.kernels.arrow import group_indices, to_matrix
from tabmine.operators.summaries import aggregate_blocks, merge_by_key

_RANK_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Row count, mean vector and scatter matrix (the sum of outer products of deviations from the mean)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def least_squares(
        self, predictors: Sequence[int], target: int
    ) -> tuple[np.ndarray, float]:
        """Regress ``target`` on ``predictors`` and return the slopes (minimum-norm if not unique) and intercept."""
        predictors = list(predictors)
        whitening, null_space = whiten(self.scatter[np.ix_(predictors, predictors)])
        slopes = whitening @ (whitening.T @ self.scatter[predictors, target])
        if null_space.size:
            slopes -= null_space @ np.linalg.lstsq(null_space, slopes)[0]
        return slopes, float(self.mean[target] - self.mean[predictors] @ slopes)


def whiten(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a whitening matrix ``W`` with ``W.T @ scatter @ W = I``, and a basis for the null space of ``scatter``.

    The rank is determined from the correlation matrix, so it does not depend on the columns' units.
    """
    scale = np.sqrt(np.diag(scatter))
    scale = np.where(scale > 0, scale, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(scale, scale))
    directions = eigenvectors / scale[:, None]
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
    return (
        directions[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]),
        directions[:, ~is_nonzero],
    )


def pool_moments(group_moments: Iterable[Moments]) -> Moments:
    """Merge the moments of several groups into the moments of all their rows."""
    return Moments(*reduce(_merge_moments, group_moments))


def compute_moments(df: DataFrame, features: str | Sequence[str]) -> Moments | None:
    """Return the moments of the rows whose features are all finite, or ``None`` if there are no such rows."""
    return compute_grouped_moments(df, features, "0").get(0)


def compute_grouped_moments(
    df: DataFrame, features: str | Sequence[str], group: str
) -> dict[int, Moments]:
    """Return the moments of each group, using only rows whose features are all finite.

    ``group`` is an integer SQL expression whose cardinality must be low enough for the results to fit on the driver.
    """

    def summarize(block):
        points = to_matrix(block["point"])
        keys = block["key"].to_numpy()
        is_finite = np.isfinite(points).all(axis=1)
        points = points[is_finite]
        return {
            key: _compute_block_moments(points[indices])
            for key, indices in group_indices(keys[is_finite])
        }

    keyed = df.selectExpr(
        f"BIGINT({group}) AS key", f"{sql.feature_array(features)} AS point"
    ).dropna()
    return {
        key: Moments(*stats)
        for key, stats in (
            aggregate_blocks(keyed, summarize, merge_by_key(_merge_moments)) or {}
        ).items()
    }


def _compute_block_moments(points: np.ndarray) -> tuple:
    # Subtract the first row before centering so that a constant column has a scatter of exactly 0.
    shifted = points - points[0]
    shift = shifted.mean(axis=0)
    shifted -= shift
    return len(points), points[0] + shift, shifted.T @ shifted


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque, which avoids subtracting large sums."""
    left_count, left_mean, left_scatter = left
    right_count, right_mean, right_scatter = right
    count = left_count + right_count
    delta = right_mean - left_mean
    between_scatter = np.outer(delta, delta) * (left_count * right_count / count)
    return (
        count,
        left_mean + delta * (right_count / count),
        left_scatter + right_scatter + between_scatter,
    )
