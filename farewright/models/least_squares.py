"""Ordinary least squares with an intercept, plus fit metrics and feature selection from the same moments."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from farewright.models.linear import LinearModel
from farewright.models.moments import Moments, measure

# Standardised features are treated as collinear along any direction with variance below this threshold.
COLLINEAR_VARIANCE = 1e-10

_TIE_TOLERANCE = 1e-12


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a linear model in one pass over the rows, which may be pre-aggregated or weighted."""
    return least_squares(measure(df, [*features, label]), features, label)


def least_squares(moments: Moments, features: Sequence[str], label: str) -> LinearModel:
    """Return the least-squares model, with minimum-norm coefficients if the solution is not unique."""
    coefficients, _ = solve_min_norm(
        moments.covariance(features, features),
        moments.covariance(features, [label])[:, 0],
        moments.deviation(features),
    )
    return model_from_slopes(moments, features, label, coefficients)


def model_from_slopes(
    moments: Moments, features: Sequence[str], label: str, slopes: np.ndarray
) -> LinearModel:
    """Build a model from the given slopes, choosing the intercept so that the mean residual is zero."""
    intercept = moments.mean([label])[0] - moments.mean(features) @ slopes
    return LinearModel(float(intercept), dict(zip(features, (slopes + 0.0).tolist())))


def solve_min_norm(
    matrix: np.ndarray, rhs: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-norm solution of the normal equations and an orthonormal basis of the null space.

    Collinearity is detected after dividing by `scale`, so it is independent of feature units, while the
    norm is measured in the original units. A feature with a scale of 0 gets a coefficient of exactly 0.
    """
    active = np.flatnonzero(scale > 0)
    eigvals, eigvecs = np.linalg.eigh(
        matrix[np.ix_(active, active)] / np.outer(scale[active], scale[active])
    )
    eigvecs = eigvecs / scale[active, None]
    above_cutoff = eigvals > COLLINEAR_VARIANCE
    solution = np.zeros(len(scale))
    null_space = np.zeros((len(scale), int((~above_cutoff).sum())))
    solution[active] = eigvecs[:, above_cutoff] @ (
        eigvecs[:, above_cutoff].T @ rhs[active] / eigvals[above_cutoff]
    )
    null_space[active] = np.linalg.qr(eigvecs[:, ~above_cutoff])[0]
    return solution - null_space @ (null_space.T @ solution), null_space


def mean_squared_error(model: LinearModel, moments: Moments, label: str) -> float:
    """Compute the model's mean squared error from the moments of a dataset."""
    columns = [*model.features, label]
    weights = np.array([*model.coefficients.values(), -1.0])
    bias = model.intercept + moments.mean(columns) @ weights
    return float(
        max(weights @ moments.covariance(columns, columns) @ weights, 0) + bias**2
    )


def r2_from_moments(
    moments: Moments, features: Sequence[str], target: str
) -> float | None:
    """Return the in-sample R squared of the least-squares fit of `target`, or None if `target` is constant."""
    variance = moments.deviation([target])[0] ** 2
    if variance == 0:
        return None
    return float(
        1
        - mean_squared_error(least_squares(moments, features, target), moments, target)
        / variance
    )


def select_forward(
    moments: Moments, features: Sequence[str], label: str
) -> list[tuple[str, float]]:
    """Rank features by greedy forward selection, returning each with the cumulative R squared.

    Ties go to the feature listed first. A constant label is treated as fully explained (R squared of 1).
    """
    selected, best_r2 = {}, 0.0
    while remaining := [name for name in features if name not in selected]:
        r2_scores = [
            r2_from_moments(moments, [*selected, name], label) for name in remaining
        ]
        r2_scores = [1.0 if r2 is None else r2 for r2 in r2_scores]
        name, r2 = next(
            pair
            for pair in zip(remaining, r2_scores)
            if pair[1] >= max(r2_scores) - _TIE_TOLERANCE
        )
        selected[name] = best_r2 = max(best_r2, r2)
    return list(selected.items())
