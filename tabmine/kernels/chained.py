"""Numerical routines for imputation by chained equations on one block of rows."""

from collections.abc import Iterator, Sequence
from copy import copy
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tabmine.kernels.arrow import to_list_array, to_matrix
from tabmine.kernels.boosting import fit_predict_boosted_trees

_BUCKETS = 512
_BUCKETED_DEVIATIONS = 6
_ENTRY_COLUMNS = ["part", "prediction", "id", "ties", "chance"]


class RegressionStep(NamedTuple):
    """A regression of one column on the others.

    ``donors`` has two rows: predictions in ascending order and their corresponding observed values. Without
    donors, the prediction itself is used as the imputed value.
    """

    target: int
    slopes: np.ndarray
    intercept: float
    donors: np.ndarray | None = None


class FixedEffectsStep(NamedTuple):
    """The regression at position ``number`` in a chain, with one intercept per category level."""

    number: int
    target: int
    slopes: np.ndarray
    intercepts: np.ndarray


class Shard:
    """A block of weighted, consecutively numbered rows and their current imputed values."""

    def __init__(
        self,
        block: pa.Table,
        origin: np.ndarray,
        levels: int,
        donors: int,
        trees: int = 0,
    ):
        self._values = np.hstack(
            [to_matrix(block["current"]), to_matrix(block["predictors"])]
        )
        self._missing = np.isnan(to_matrix(block["given"]))
        self._seeds, self._levels, self._weights = (
            block[name].to_numpy() for name in ("seed", "level", "weight")
        )
        self._origin = np.pad(origin, (0, self._values.shape[1] - len(origin)))
        self.first_row = block["row"][0].as_py()
        self._level_count = levels
        self._donors = donors
        self._trees = trees

    @property
    def current(self) -> np.ndarray:
        """The current values of the columns being imputed."""
        return self._values[:, : self._missing.shape[1]]

    def sums(self, target: int) -> np.ndarray:
        """Return the weighted Gram matrix stacked on per-level sums and counts, for rows with an observed target."""
        design = np.column_stack(
            [self._values - self._origin, np.ones(len(self._values))]
        )
        weighted = design.T * (self._weights * ~self._missing[:, target])
        level_sums = np.column_stack(
            [
                np.bincount(self._levels, column, self._level_count)
                for column in weighted
            ]
        )
        return np.vstack([weighted[:-1] @ design, level_sums])

    def fill(self, step: FixedEffectsStep) -> None:
        """Re-impute the step's target column in place. Assumes this shard holds the entire table."""
        predictions, is_missing, donor_rows = self._predict(step)
        donor_pool = np.stack(
            [predictions[donor_rows], self._values[donor_rows, step.target]]
        )
        draws = _hashed_uniform(self._seeds[is_missing], step.number)
        self._values[is_missing, step.target] = _match_donors(
            predictions[is_missing], donor_pool, draws, self._donors
        )

    def sample(self, n_rows: int) -> Self:
        """Return the first ``n_rows`` rows as a shard. Rows are ordered by hash, so this is a random sample."""
        sample = copy(self)
        for name in ("_values", "_missing", "_seeds", "_levels", "_weights"):
            setattr(sample, name, getattr(self, name)[:n_rows])
        return sample

    def cuts(self, step: FixedEffectsStep, n_partitions: int) -> np.ndarray:
        """Return the prediction quantiles that split these rows into equal-sized range partitions."""
        return np.quantile(
            self._predictions(step),
            np.arange(1, n_partitions) / n_partitions,
            method="lower",
        )

    def donations(self, step: FixedEffectsStep, donor_ids: np.ndarray) -> np.ndarray:
        """Return the given donors' observed values. Ids start at ``first_row`` and are ordered by prediction."""
        _, _, donor_rows = self._predict(step)
        return self._values[donor_rows[donor_ids - self.first_row], step.target]

    def put(self, target: int, row_ids: np.ndarray, imputed_values: np.ndarray) -> None:
        """Write imputed values to the target column for the given rows of this shard."""
        self._values[row_ids - self.first_row, target] = imputed_values

    def completed(self) -> pa.Table:
        """Return ``(row, current)`` for the rows that originally had missing values."""
        rows = np.flatnonzero(self._missing.any(axis=1))
        return pa.table(
            {"row": self.first_row + rows, "current": to_list_array(self.current[rows])}
        )

    def entries(
        self, step: FixedEffectsStep, boundaries: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield this shard's input to ``choose_donors``, with ``part`` as the range partition of each prediction.

        A recipient (a row missing the target) has its row number as ``id`` and ``ties`` set to 0. Donors with equal
        predictions collapse into one entry with the first donor's id. Each partition also receives the nearest
        donors outside its range, so that matches across a boundary are not missed.
        """
        predictions = self._predictions(step)
        is_missing = self._missing[:, step.target]
        recipient_preds = predictions[is_missing]
        draws = _hashed_uniform(self._seeds[is_missing], step.number)
        # If a frequent prediction spans several boundaries, spread its recipients over those partitions to limit skew.
        low, high = (
            np.searchsorted(boundaries, recipient_preds, side)
            for side in ("left", "right")
        )
        recipient_partitions = low + (draws * (high - low + 1)).astype(np.int64)
        row_ids = self.first_row + np.flatnonzero(is_missing)
        yield pa.record_batch(
            [
                recipient_partitions,
                recipient_preds,
                row_ids,
                np.zeros_like(recipient_partitions),
                draws,
            ],
            _ENTRY_COLUMNS,
        )

        sorted_preds = np.sort(predictions[~is_missing])
        run_starts = np.flatnonzero(
            np.r_[True, sorted_preds[1:] != sorted_preds[:-1]][: len(sorted_preds)]
        )
        donor_preds = sorted_preds[run_starts]
        tie_counts = np.diff(run_starts, append=len(sorted_preds))
        starts = np.maximum(
            np.searchsorted(donor_preds, [-np.inf, *boundaries]) - self._donors, 0
        )
        ends = np.minimum(
            np.searchsorted(donor_preds, [*boundaries, np.inf], "right") + self._donors,
            len(donor_preds),
        )
        run_indices = np.concatenate(list(map(np.arange, starts, ends)))
        donor_partitions = np.repeat(np.arange(len(starts)), ends - starts)
        columns = [
            donor_partitions,
            donor_preds[run_indices],
            self.first_row + run_starts[run_indices],
            tie_counts[run_indices],
            np.zeros(len(run_indices)),
        ]
        yield pa.record_batch(columns, _ENTRY_COLUMNS)

    def _predict(
        self, step: FixedEffectsStep
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all predictions, the missing-value mask, and the donor row indices sorted by prediction."""
        predictions = self._predictions(step)
        is_missing = self._missing[:, step.target]
        donor_rows = np.flatnonzero(~is_missing)
        return (
            predictions,
            is_missing,
            donor_rows[_argsort_by_prediction(predictions[donor_rows], donor_rows)],
        )

    def _predictions(self, step: FixedEffectsStep) -> np.ndarray:
        _, target, slopes, intercepts = step
        is_missing = self._missing[:, target]
        donor_rows = np.flatnonzero(~is_missing)
        predictions = (self._values * slopes).sum(axis=1) + intercepts[self._levels]
        if self._trees and len(donor_rows):
            features = np.column_stack(
                [np.delete(self._values, target, axis=1), predictions]
            )
            residuals = self._values[:, target] - predictions
            residuals -= residuals[donor_rows].mean()
            predictions += fit_predict_boosted_trees(
                features, residuals, self._weights * ~is_missing, self._trees
            )
        return predictions


def choose_donors(entries: pa.Table, n_donors: int) -> pa.Table:
    """Return ``(row, donor)`` for the recipients in one partition of ``Shard.entries``.

    The selection is equivalent to running ``_match_donors`` over all rows.
    """
    predictions, ids, tie_counts, draws = (
        entries[name].to_numpy() for name in _ENTRY_COLUMNS[1:]
    )
    is_recipient = tie_counts == 0
    donor_runs = np.flatnonzero(tie_counts)
    donor_runs = donor_runs[
        _argsort_by_prediction(predictions[donor_runs], ids[donor_runs])
    ]
    donor_preds = predictions[donor_runs]
    run_offsets = np.append(0, tie_counts[donor_runs].cumsum())
    candidate_preds = np.repeat(
        donor_preds, np.minimum(tie_counts[donor_runs], n_donors)
    )
    matched_preds, tiebreak_draws = _sample_nearest_prediction(
        predictions[is_recipient], candidate_preds, draws[is_recipient], n_donors
    )
    low, high = (
        run_offsets[np.searchsorted(donor_preds, matched_preds, side)]
        for side in ("left", "right")
    )
    ranks = low + (tiebreak_draws * (high - low)).astype(int)
    run_indices = np.searchsorted(run_offsets, ranks, "right") - 1
    return pa.table(
        {
            "row": ids[is_recipient],
            "donor": ids[donor_runs[run_indices]] + ranks - run_offsets[run_indices],
        }
    )


def fit_fixed_effects_step(
    sums: np.ndarray, target: int, step_number: int
) -> FixedEffectsStep:
    """Fit least squares from ``Shard.sums``. Predictions share a constant offset, which does not affect matching."""
    gram, level_sums = np.split(sums[:, :-1], [sums.shape[1] - 1])
    counts = sums[len(gram) :, -1:]
    means = np.where(
        counts > 0,
        level_sums / np.maximum(counts, 1),
        level_sums.sum(axis=0) / counts.sum(),
    )
    slopes = _solve_slopes(gram - means.T @ level_sums, np.diag(gram), target)
    return FixedEffectsStep(
        step_number, target, slopes, means[:, target] - means @ slopes
    )


def apply_steps(
    values: np.ndarray,
    seeds: np.ndarray,
    initial_values: np.ndarray,
    steps: Sequence[RegressionStep],
    donors: int,
) -> np.ndarray:
    """Apply all steps to a copy of ``values``. Only the first ``len(initial_values)`` columns are imputed."""
    current = values.copy()
    is_missing = ~np.isfinite(values[:, : len(initial_values)])
    np.copyto(current[:, : len(initial_values)], initial_values, where=is_missing)
    missing_rows = [np.flatnonzero(column) for column in is_missing.T]
    for step_number, step in enumerate(steps):
        rows = missing_rows[step.target]
        imputed_values = (current[rows] * step.slopes).sum(axis=1) + step.intercept
        if step.donors is not None:
            imputed_values = _match_donors(
                imputed_values,
                step.donors,
                _hashed_uniform(seeds[rows], 2 * step_number),
                donors,
            )
        current[rows, step.target] = imputed_values
    return current


def observed_gram_matrices(
    current: np.ndarray, is_observed: np.ndarray, origin: np.ndarray
) -> np.ndarray:
    """Return each imputed column's Gram matrix of ``(row - origin, 1)`` over the rows where it is observed."""
    design = np.column_stack([current, np.ones(len(current))])
    design[:, : len(origin)] -= origin
    full_gram = design.T @ design
    return np.stack(
        [full_gram - design[~mask].T @ design[~mask] for mask in is_observed.T]
    )


def fit_regression_step(
    gram: np.ndarray, origin: np.ndarray, target: int
) -> tuple[RegressionStep, tuple[float, float]]:
    """Fit least squares from one of the ``observed_gram_matrices``; return the step and its typical prediction range."""
    count = gram[-1, -1]
    mean = gram[-1, :-1] / count
    covariance = gram[:-1, :-1] / count - np.outer(mean, mean)
    slopes = _solve_slopes(covariance, np.diag(gram)[:-1] / count, target)
    mean += origin
    half_width = _BUCKETED_DEVIATIONS * np.sqrt(abs(slopes @ covariance @ slopes))
    return RegressionStep(target, slopes, float(mean[target] - mean @ slopes)), (
        mean[target] - half_width,
        mean[target] + half_width,
    )


def sample_donors(
    current: np.ndarray,
    seeds: np.ndarray,
    is_observed: np.ndarray,
    step: RegressionStep,
    bounds: tuple[float, float],
    step_number: int,
    n_per_bucket: int,
) -> np.ndarray:
    """Sample up to ``n_per_bucket`` observed rows per prediction bucket, as ``(prediction, value, bucket + draw)``."""
    predictions = (current @ step.slopes)[is_observed] + step.intercept
    draws = _hashed_uniform(seeds[is_observed], 2 * step_number + 1)
    # With constant predictions all rows are equally good donors, so assign buckets at random.
    positions = (
        (predictions - bounds[0]) / (bounds[1] - bounds[0])
        if bounds[1] > bounds[0]
        else draws
    )
    buckets = np.floor(np.clip(positions, 0, 1) * _BUCKETS)
    return merge_donors(
        [np.stack([predictions, current[is_observed, step.target], buckets + draws])],
        n_per_bucket,
    )


def merge_donors(samples: Sequence[np.ndarray], n_per_bucket: int) -> np.ndarray:
    """Merge donor samples, keeping the ``n_per_bucket`` donors with the smallest random draws in each bucket."""
    donors = np.concatenate(samples, axis=1)
    order = np.argsort(donors[2])
    buckets = np.floor(donors[2, order])
    return donors[
        :,
        order[np.arange(len(order)) - np.searchsorted(buckets, buckets) < n_per_bucket],
    ]


def _argsort_by_prediction(predictions: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort by prediction, then id. The much slower two-key sort is applied only to ties."""
    order = np.argsort(predictions)
    sorted_preds = predictions[order]
    tie_positions = np.flatnonzero(~(sorted_preds[:-1] < sorted_preds[1:]))
    is_tied = np.zeros(len(order), bool)
    is_tied[tie_positions] = is_tied[tie_positions + 1] = True
    tied_indices = order[is_tied]
    order[is_tied] = tied_indices[
        np.lexsort((ids[tied_indices], predictions[tied_indices]))
    ]
    return order


def _solve_slopes(
    covariance: np.ndarray, second_moments: np.ndarray, target: int
) -> np.ndarray:
    """Solve for the slopes of the target on the other columns.

    A column gets slope 0 if its variance is only rounding error relative to its second moment.
    """
    has_variance = np.diag(covariance) > 1e-12 * second_moments
    predictors = np.flatnonzero(
        has_variance & (np.arange(len(second_moments)) != target)
    )
    scale = np.sqrt(np.diag(covariance)[predictors])
    slopes = np.zeros(len(second_moments))
    correlation = covariance[np.ix_(predictors, predictors)] / np.outer(scale, scale)
    slopes[predictors] = (
        np.linalg.lstsq(
            correlation, covariance[predictors, target] / scale, rcond=1e-9
        )[0]
        / scale
    )
    return slopes


def _match_donors(
    predictions: np.ndarray, donors: np.ndarray, draws: np.ndarray, n_donors: int
) -> np.ndarray:
    """Sample an observed value from the ``n_donors`` nearest donors, including ties (predictive mean matching)."""
    donor_preds, donor_values = donors
    matched_preds, tiebreak_draws = _sample_nearest_prediction(
        predictions, donor_preds, draws, n_donors
    )
    low = np.searchsorted(donor_preds, matched_preds, "left")
    high = np.searchsorted(donor_preds, matched_preds, "right")
    return donor_values[low + (tiebreak_draws * (high - low)).astype(int)]


def _sample_nearest_prediction(
    predictions: np.ndarray, donor_preds: np.ndarray, draws: np.ndarray, n_donors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one of the ``n_donors`` nearest values in sorted ``donor_preds``; also return a draw for breaking ties."""
    n_donors = min(n_donors, len(donor_preds))
    # The nearest donors form a contiguous window that advances each time the prediction crosses one of these midpoints.
    window_starts = np.searchsorted(
        (donor_preds[:-n_donors] + donor_preds[n_donors:]) / 2, predictions
    )
    offsets, tiebreak_draws = np.divmod(draws * n_donors, 1)
    return donor_preds[window_starts + offsets.astype(int)], tiebreak_draws


def _hashed_uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    """Return a uniform value in [0, 1) per hashed seed, different for each stream (multiply-shift hashing)."""
    multiplier = np.random.default_rng(stream).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    return (seeds.view(np.uint64) * multiplier >> np.uint64(24)) / 2.0**40
