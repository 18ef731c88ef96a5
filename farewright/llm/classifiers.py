"""Linear classifiers, fitted on samples of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np


def fit_softmax(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression and return its weights and biases.

    Each row of `targets` holds class probabilities. The objective is the summed log loss plus an L2 term of
    `penalty` times half the sum of squared weights.
    """
    shape = (features.shape[1] + 1, targets.shape[1])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(shape)[:-1]
        biases = params.reshape(shape)[-1]
        logits = features @ weights.astype(features.dtype) + biases
        logits -= logits.max(axis=1, keepdims=True)
        exp_logits = np.exp(logits)
        totals = exp_logits.sum(axis=1, keepdims=True)
        errors = (exp_logits / totals - targets).astype(features.dtype)
        loss = (
            np.log(totals).sum()
            - (targets * logits).sum()
            + penalty * (weights**2).sum() / 2
        )
        return (
            loss,
            np.vstack(
                [features.T @ errors + penalty * weights, errors.sum(axis=0)]
            ).ravel(),
        )

    fitted_params = _minimise(loss_and_gradient, np.zeros(shape).ravel()).reshape(shape)
    return fitted_params[:-1], fitted_params[-1]


def _minimise(
    objective: Callable,
    params: np.ndarray,
    max_iter: int = 150,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth convex objective returning (value, gradient), using L-BFGS with backtracking line search."""
    (value, grad), history = objective(params), deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction *= (
            np.dot(*history[-1]) / (history[-1][1] ** 2).sum()
            if history
            else 1 / (1 + np.abs(grad).sum())
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        for _ in range(30):
            new_value, new_grad = objective(params + direction)
            if new_value <= value + 1e-4 * grad @ direction:
                break
            direction /= 2
        if value - new_value <= tolerance * max(value, 1):
            break
        if direction @ (new_grad - grad) > 0:
            history.append((direction, new_grad - grad))
        params = params + direction
        value = new_value
        grad = new_grad
    return params


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 10.0, epochs: int = 15
) -> np.ndarray:
    """Fit a linear SVM without an intercept on the rows labelled 1 or -1, and return its weights.

    Minimises the hinge loss by dual coordinate descent (Hsieh et al., 2008). Both classes get the same total
    cost to compensate for class imbalance. Feature rows must be L2-normalised.
    """
    rows = np.flatnonzero(labels)
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(labels))
    upper_bounds = {
        label: cost * len(rows) / (2 * np.count_nonzero(labels == label))
        for label in (1, -1)
    }
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for row in rng.permutation(rows):
            label, dual = int(labels[row]), float(duals[row])
            step = (
                min(
                    max(dual + 1 - label * float(features[row] @ weights), 0.0),
                    upper_bounds[label],
                )
                - dual
            )
            if step:
                duals[row] += step
                weights += step * label * features[row]
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return weights
