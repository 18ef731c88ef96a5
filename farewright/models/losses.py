"""Losses for `newton.minimise`: robust regression, quantile regression and logistic classification."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from farewright.errors import NotConvergedError
from farewright.models.newton import TrialResult, Trial

# The smoothing width starts at this fraction of the least-squares RMSE, then decays geometrically.
_INITIAL_SMOOTHING_WIDTH = 0.3
_SMOOTHING_DECAY = 0.3
# Errors below this fraction of the fitted values are floating-point noise, so the fit is treated as exact.
_EXACT_FIT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Huber:
    """Huber loss: half the squared error up to `threshold` and linear beyond it, limiting the influence of outliers."""

    threshold: float
    width: float = field(default=0.0, repr=False)

    def rows(self, fitted: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
        error = fitted - label
        true_grad, grad = (
            np.clip(error, -delta, delta) for delta in (self.threshold, self.width)
        )
        magnitude = np.maximum(np.abs(error), self.width)
        # A small curvature in the linear regions keeps the Hessian invertible.
        curvature = np.where(magnitude > self.width, 1e-4 * self.width / magnitude, 1.0)
        return (
            true_grad * (error - true_grad / 2),
            grad * (error - grad / 2),
            grad,
            curvature,
        )

    def start(self, least_squares_point: np.ndarray, rmse: float) -> Trial:
        return Trial(
            replace(self, width=max(self.threshold, _INITIAL_SMOOTHING_WIDTH * rmse)),
            least_squares_point,
        )

    def sharpened(self, result: TrialResult) -> Huber:
        near_minimum = result.promised_gain <= 0.1 * self.width**2
        return (
            replace(self, width=max(self.threshold, _SMOOTHING_DECAY * self.width))
            if near_minimum
            else self
        )

    def is_minimised(self, result: TrialResult) -> bool:
        tolerance = max(1e-12 * result.value, _noise_floor(result) ** 2)
        return self.width == self.threshold and result.promised_gain <= tolerance


@dataclass(frozen=True)
class Pinball:
    """Pinball loss for quantile regression, minimised to within a relative `tolerance`.

    The kink at zero is smoothed with a hyperbola. At a smoothed minimum the derivatives solve the dual problem,
    so `TrialResult.pull` is a lower bound on the minimum true loss and provides the stopping criterion.
    """

    quantile: float
    tolerance: float = 2e-4
    width: float = field(default=0.0, repr=False)

    def rows(self, fitted: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
        error, skew = fitted - label, 0.5 - self.quantile
        squared = error * error + self.width**2
        smooth_abs = np.sqrt(squared)
        linear_term = skew * error
        grad_scale = 0.5 / smooth_abs
        curvature = self.width**2 * grad_scale / squared
        return (
            linear_term + 0.5 * np.abs(error),
            linear_term + 0.5 * smooth_abs,
            skew + error * grad_scale,
            curvature,
        )

    def start(self, least_squares_point: np.ndarray, rmse: float) -> Trial:
        return Trial(
            replace(self, width=_INITIAL_SMOOTHING_WIDTH * rmse or 1.0),
            least_squares_point,
        )

    def sharpened(self, result: TrialResult) -> Pinball:
        near_minimum = result.promised_gain <= 3 * (result.true_value - result.pull)
        return (
            replace(self, width=_SMOOTHING_DECAY * self.width) if near_minimum else self
        )

    def is_minimised(self, result: TrialResult) -> bool:
        duality_gap = result.true_value - result.pull + result.promised_gain
        return (
            duality_gap <= self.tolerance * result.true_value
            or result.true_value <= _noise_floor(result)
        )


@dataclass(frozen=True)
class Logistic:
    """Negative log-likelihood of binary (0/1) labels. The fitted value is the log-odds of the positive class."""

    def rows(self, fitted: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
        negative_margin = (1 - 2 * label) * fitted
        odds = np.exp(-np.abs(fitted))
        min_prob = odds / (1 + odds)
        loss = np.maximum(negative_margin, 0) + np.log1p(odds)
        grad = (1 - 2 * label) * np.where(negative_margin > 0, 1 - min_prob, min_prob)
        return loss, loss, grad, min_prob * (1 - min_prob)

    def start(self, least_squares_point: np.ndarray, rmse: float) -> Trial:
        # The first Newton step from zero log-odds is the rescaled least-squares fit.
        return Trial(
            self, 4 * least_squares_point - 2 * np.eye(len(least_squares_point))[0]
        )

    def sharpened(self, result: TrialResult) -> Logistic:
        return self

    def is_minimised(self, result: TrialResult) -> bool:
        if np.linalg.eigvalsh(result.hessian)[0] < 1e-12:
            raise NotConvergedError(
                "The likelihood has no maximum: the features separate the classes"
            )
        return bool(
            np.abs(result.step).max() <= 1e-9 * max(1, np.abs(result.trial.point).max())
        )

    @staticmethod
    def probability(log_odds: Column) -> Column:
        """Convert log-odds to the probability of the positive class."""
        return 1 / (1 + F.exp(-log_odds))


def _noise_floor(result: TrialResult) -> float:
    return _EXACT_FIT_TOLERANCE * float(np.linalg.norm(result.trial.point))
