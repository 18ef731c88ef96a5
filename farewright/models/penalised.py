"""Ridge and lasso regression. The moments from a single pass over the data can be reused for any number of penalties.

Penalties apply to standardised coefficients, that is, coefficients times their feature's population standard
deviation. The intercept isn't penalised, the label isn't scaled, and constant features get a coefficient of 0.
"""

from collections.abc import Callable, Sequence

import numpy as np

from farewright.errors import NotConvergedError
from farewright.models.least_squares import model_from_slopes
from farewright.models.linear import LinearModel
from farewright.models.moments import Moments

_LASSO_CONVERGENCE_TOLERANCE = 1e-13


def ridge(
    moments: Moments, features: Sequence[str], label: str, penalty: float
) -> LinearModel:
    """Minimise the mean squared error plus `penalty` times the sum of squared standardised coefficients."""

    def solve(correlations: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.linalg.solve(correlations + penalty * np.eye(len(target)), target)

    return _fit_standardised(moments, features, label, solve)


def lasso(
    moments: Moments,
    features: Sequence[str],
    label: str,
    penalty: float,
    max_sweeps: int = 100_000,
) -> LinearModel:
    """Minimise half the mean squared error plus `penalty` times the sum of absolute standardised coefficients.

    Uses coordinate descent on the covariances (Friedman, Hastie and Tibshirani, 2010), so unselected
    features have a coefficient of exactly 0.
    """

    def solve(correlations: np.ndarray, target: np.ndarray) -> np.ndarray:
        slopes = np.zeros(len(target))
        for _ in range(max_sweeps):
            previous_slopes = slopes.copy()
            for i in range(len(slopes)):
                unpenalised_slope = target[i] - correlations[i] @ slopes + slopes[i]
                slopes[i] = np.sign(unpenalised_slope) * max(
                    abs(unpenalised_slope) - penalty, 0
                )
            if (
                np.abs(slopes - previous_slopes).sum()
                <= _LASSO_CONVERGENCE_TOLERANCE * np.abs(target).sum()
            ):
                return slopes
        raise NotConvergedError(
            f"The lasso fit at penalty {penalty} didn't settle in {max_sweeps} sweeps"
        )

    return _fit_standardised(moments, features, label, solve)


def _fit_standardised(
    moments: Moments,
    features: Sequence[str],
    label: str,
    solve: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> LinearModel:
    has_variance = moments.deviation(features) > 0
    active_features = [
        name for name, is_active in zip(features, has_variance) if is_active
    ]
    scale = moments.deviation(active_features)
    correlations = moments.covariance(active_features, active_features) / np.outer(
        scale, scale
    )
    slopes = np.zeros(len(features))
    slopes[has_variance] = (
        solve(correlations, moments.covariance(active_features, [label])[:, 0] / scale)
        / scale
    )
    return model_from_slopes(moments, features, label, slopes)
