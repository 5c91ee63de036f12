"""L1-regularized logistic regression, fitted by coordinate descent (Friedman, Hastie and Tibshirani, 2010)."""

import numpy as np

_MAX_NEWTON_STEPS = 50
_MAX_SWEEPS = 200
_MAX_HALVINGS = 20
_TOLERANCE = 1e-8


def fit_lasso_logistic(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the mean log loss plus ``penalty`` times the weights' L1 norm.

    Each row of ``features`` represents ``totals`` examples, of which ``positives`` have the label 1.
    """
    design = np.column_stack([np.ones(len(features)), features])
    penalties = np.append(0, np.full(features.shape[1], penalty))
    sample_weights = totals / totals.sum()
    positive_weights = positives / totals.sum()

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            sample_weights @ np.logaddexp(0, logits)
            - positive_weights @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (sample_weights * probabilities - positive_weights)
        hessian = (
            design.T * (sample_weights * probabilities * (1 - probabilities)) @ design
        )
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        previous_loss = objective(weights)
        line_search_trials = (
            weights + step / 2**halvings for halvings in range(_MAX_HALVINGS)
        )
        weights = next(
            (
                trial
                for trial in line_search_trials
                if objective(trial) <= previous_loss
            ),
            weights,
        )
        if previous_loss - objective(weights) < _TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize the penalized quadratic approximation around ``initial_weights``, one coordinate at a time."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    diagonal = hessian.diagonal() + _TOLERANCE
    for _ in range(_MAX_SWEEPS):
        improvement = 0
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            residual_corr = diagonal[index] * weights[index] - gradient[index]
            delta = (
                np.sign(residual_corr)
                * max(abs(residual_corr) - penalties[index], 0)
                / diagonal[index]
                - weights[index]
            )
            weights[index] += delta
            gradient += delta * hessian[index]
            improvement += diagonal[index] * delta**2
        if improvement < _TOLERANCE**1.5:
            break
    return weights
