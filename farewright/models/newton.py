"""Linear models for losses other than squared error, fitted by Newton's method over cached blocks of rows.

The rows are whitened and packed into small matrices once. Each pass then aggregates the loss, gradient and
Hessian of every unconverged fit across the cluster, so several fits need no more passes than the slowest one.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farewright.errors import NotConvergedError
from farewright.functions.sql import as_double
from farewright.models.least_squares import (
    COLLINEAR_VARIANCE,
    least_squares,
    mean_squared_error,
)
from farewright.models.linear import LinearModel
from farewright.models.moments import Moments, measure
from farewright.operators.columns import select_columns
from farewright.session import cached

MAX_PASSES = 200

_BACKTRACKING_STEPS = (0.5, 0.25, 0.1, 0.03, 0.01, 0.001)
_SUFFICIENT_DECREASE = 0.1
_SUMMATION_NOISE = 1e-13


class Loss(Protocol):
    """A convex loss of a fitted value against a label, possibly a smoothed approximation of the true loss."""

    def rows(self, fitted: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each row's true loss, smoothed loss, and the latter's first and second derivatives in `fitted`."""

    def start(self, least_squares_point: np.ndarray, rmse: float) -> Trial:
        """Return the initial trial, which sets the starting point and smoothing width."""

    def sharpened(self, result: TrialResult) -> Loss:
        """Return the loss for the next iteration, reducing the smoothing only when close to the current minimum."""

    def is_minimised(self, result: TrialResult) -> bool:
        """Return whether the true loss has converged."""


class Trial(NamedTuple):
    """A loss and the point to evaluate it at: the intercept and the coefficients of the whitened features."""

    loss: Loss
    point: np.ndarray


@dataclass(frozen=True)
class TrialResult:
    """A trial's losses and derivatives, averaged over all rows. `pull` is the mean of derivative times error."""

    trial: Trial
    true_value: float
    value: float
    pull: float
    gradient: np.ndarray
    hessian: np.ndarray

    @cached_property
    def step(self) -> np.ndarray:
        return -np.linalg.lstsq(self.hessian, self.gradient)[0]

    @property
    def promised_gain(self) -> float:
        """The squared Newton decrement: twice the decrease in loss predicted by the quadratic approximation."""
        return float(-self.gradient @ self.step)


class FitResult(NamedTuple):
    """A fitted model and its mean loss."""

    model: LinearModel
    mean_loss: float


def minimise(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    losses: Sequence[Loss],
    max_passes: int = MAX_PASSES,
) -> list[FitResult]:
    """Fit one unregularised linear model per loss, starting from the least-squares fit."""
    with cached(select_columns(df, [*features, label])) as train_df:
        moments = measure(train_df, [*features, label])
        means = moments.mean(features)
        whitening = _whitening_matrix(moments, features)
        ols_point = np.append(
            moments.mean([label]), whitening @ moments.covariance(features, [label])
        )
        rmse = (
            mean_squared_error(least_squares(moments, features, label), moments, label)
            ** 0.5
        )
        with cached(_pack_blocks(train_df, means, whitening)) as blocks_df:
            minima = _run_batched_searches(
                blocks_df, [loss.start(ols_point, rmse) for loss in losses], max_passes
            )

    fits = []
    for minimum in minima:
        slopes = minimum.trial.point[1:] @ whitening
        intercept = float(minimum.trial.point[0] - means @ slopes)
        fits.append(
            FitResult(
                LinearModel(intercept, dict(zip(features, slopes.tolist()))),
                minimum.true_value,
            )
        )
    return fits


def _run_batched_searches(
    blocks_df: DataFrame, initial_trials: list[Trial], max_passes: int
) -> list[TrialResult]:
    """Run one Newton search per initial trial, evaluating the pending trials of all searches in the same pass."""
    searches = [
        _damped_newton_search(initial_trial) for initial_trial in initial_trials
    ]
    pending = {search: next(search) for search in searches}
    minima = {}
    for _ in range(max_passes):
        results = iter(
            _evaluate_trials(
                blocks_df, [trial for trials in pending.values() for trial in trials]
            )
        )
        for search, trials in list(pending.items()):
            try:
                pending[search] = search.send([next(results) for _ in trials])
            except StopIteration as stop:
                minima[search] = stop.value
                del pending[search]
        if not pending:
            return [minima[search] for search in searches]
    raise NotConvergedError(
        f"No minimum in {max_passes} passes for {[trials[0].loss for trials in pending.values()]}"
    )


def _damped_newton_search(
    initial_trial: Trial,
) -> Generator[list[Trial], list[TrialResult], TrialResult]:
    """Run a damped Newton search, yielding the trials to evaluate and receiving their results through `send`."""
    (current,) = yield [initial_trial]
    while not current.trial.loss.is_minimised(current):
        (loss, point), step = current.trial, current.step
        full_steps = yield [
            Trial(variant, point + step)
            for variant in dict.fromkeys([loss, loss.sharpened(current)])
        ]
        decrease = current.value * (1 + _SUMMATION_NOISE) - full_steps[0].value
        if decrease >= _SUFFICIENT_DECREASE * current.promised_gain:
            current = full_steps[-1]
            continue
        while True:
            damped_steps = yield [
                Trial(loss, point + step_size * step)
                for step_size in _BACKTRACKING_STEPS
            ]
            best = min([*damped_steps, full_steps[0]], key=lambda result: result.value)
            if best.value <= current.value:
                break
            step = step * _BACKTRACKING_STEPS[-1]
        current = best
    return current


def _whitening_matrix(moments: Moments, features: Sequence[str]) -> np.ndarray:
    """Return the matrix mapping centred features to uncorrelated, unit-variance ones, dropping collinear directions."""
    std = moments.deviation(features)
    inv_std = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.covariance(features, features) * np.outer(inv_std, inv_std)
    )
    has_variance = eigenvalues > COLLINEAR_VARIANCE
    return (
        eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
    ).T * inv_std


def _pack_blocks(df: DataFrame, means: np.ndarray, whitening: np.ndarray) -> DataFrame:
    """Pack each Arrow batch into a `block` matrix: a row of ones, a row per whitened feature and a row of labels."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([values.to_numpy() for values in batch.columns])
            block = np.vstack(
                [
                    np.ones(len(batch)),
                    whitening @ (values[:-1] - means[:, None]),
                    values[-1],
                ]
            )
            yield pa.record_batch({"block": [block.tobytes()]})

    return df.selectExpr(*map(as_double, df.columns)).mapInArrow(pack, "block binary")


def _evaluate_trials(blocks_df: DataFrame, trials: list[Trial]) -> list[TrialResult]:
    """Evaluate all trials in one pass, summing within each partition and then across partitions."""
    num_params = len(trials[0].point)

    def sum_block(block: pa.Buffer) -> Iterator[np.ndarray]:
        matrix = np.frombuffer(block).reshape(num_params + 1, -1)
        design, label = matrix[:-1], matrix[-1]
        for loss, point in trials:
            fitted = point @ design
            true_loss, smoothed_loss, grad, curvature = loss.rows(fitted, label)
            yield np.array(
                [
                    len(label),
                    true_loss.sum(),
                    smoothed_loss.sum(),
                    (grad * (fitted - label)).sum(),
                ]
            )
            yield design @ grad
            yield ((design * curvature) @ design.T).ravel()

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(trials) * (4 + num_params + num_params**2))
        for batch in batches:
            for block in batch["block"]:
                sums += np.concatenate(list(sum_block(block.as_buffer())))
        yield pa.record_batch({"slot": np.arange(len(sums)), "amount": sums})

    totals = (
        blocks_df.mapInArrow(sum_partition, "slot bigint, amount double")
        .groupBy("slot")
        .sum("amount")
        .collect()
    )
    results = []
    for trial, sums in zip(
        trials,
        np.array([total for _, total in sorted(totals)]).reshape(len(trials), -1),
    ):
        scalars, gradient, hessian = np.split(sums[1:] / sums[0], [3, 3 + num_params])
        results.append(
            TrialResult(
                trial,
                *scalars.tolist(),
                gradient,
                hessian.reshape(num_params, num_params),
            )
        )
    return results
