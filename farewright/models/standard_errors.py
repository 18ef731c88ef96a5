"""Standard errors of least-squares coefficients."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions.sql import as_double, column, number, quoted
from farewright.models.least_squares import (
    COLLINEAR_VARIANCE,
    least_squares,
    mean_squared_error,
)
from farewright.models.linear import LinearModel
from farewright.models.moments import Moments, measure
from farewright.operators.condense import (
    select_with_weights,
    variance_name,
    get_weight_expr,
)
from farewright.session import cached


class CoefficientEstimate(NamedTuple):
    """A coefficient with its classical and cluster-robust standard errors."""

    term: str
    coefficient: float
    std_error: float | None = None
    clustered_std_error: float | None = None


def fit_with_standard_errors(
    df: DataFrame, features: Sequence[str], label: str, cluster_col: str
) -> list[CoefficientEstimate]:
    """Fit by least squares, with classical and cluster-robust (Liang and Zeger, 1986) standard errors.

    No small-sample correction is applied. The standard errors are None if the features are collinear or there
    are no residual degrees of freedom. The input may be pre-aggregated.
    """
    with cached(select_with_weights(df, [cluster_col, *features, label])) as train_df:
        moments = measure(train_df, [*features, label])
        model = least_squares(moments, features, label)
        residual_dof = moments.weight - len(features) - 1
        if residual_dof < 1 or _is_singular(moments, features):
            return [CoefficientEstimate(*term) for term in model.terms()]
        score_covariance = _compute_cluster_score_covariance(
            train_df, model, moments, label, cluster_col
        )

    # Compute the sandwich estimator on centred features, where it is well conditioned, then transform back.
    inverse = np.eye(len(features) + 1)
    uncentre = np.eye(len(features) + 1)
    inverse[1:, 1:] = np.linalg.inv(moments.covariance(features, features))
    uncentre[0, 1:] = -moments.mean(features)
    bread = uncentre @ inverse / moments.weight
    error_variance = (
        mean_squared_error(model, moments, label) * moments.weight / residual_dof
    )
    classical = np.sqrt(np.diag(bread @ uncentre.T) * error_variance)
    clustered = np.sqrt(np.maximum(np.diag(bread @ score_covariance @ bread.T), 0))
    return [
        CoefficientEstimate(*term, *errors)
        for term, *errors in zip(model.terms(), classical.tolist(), clustered.tolist())
    ]


def _is_singular(moments: Moments, features: Sequence[str]) -> bool:
    scale = moments.deviation(features)
    if (scale == 0).any():
        return True
    correlations = moments.covariance(features, features) / np.outer(scale, scale)
    return bool((np.linalg.eigvalsh(correlations) <= COLLINEAR_VARIANCE).any())


def _compute_cluster_score_covariance(
    df: DataFrame, model: LinearModel, moments: Moments, label: str, cluster_col: str
) -> np.ndarray:
    """Sum gg' over clusters, where the score g is a cluster's sum of residual * [1, centred features]."""
    scores = ["_residual"]
    for (name, slope), mean in zip(
        model.coefficients.items(), moments.mean(model.features).tolist()
    ):
        score = f"_residual * ({as_double(name)} - {number(mean)})"
        if variance_name(name) in df.columns:
            score += f" - {number(slope)} * {quoted(variance_name(name))}"
        scores.append(score)
    sums = [
        F.expr(f"sum({get_weight_expr(df)} * ({score})) AS _g{i}")
        for i, score in enumerate(scores)
    ]
    residuals_df = df.withColumn(
        "_residual", F.expr(as_double(label)) - model.formula()
    )
    cluster_scores_df = residuals_df.groupBy(column(cluster_col)).agg(*sums)
    score_moments = measure(cluster_scores_df, cluster_scores_df.columns[1:])
    return score_moments.weight * (
        score_moments.covariances + np.outer(score_moments.means, score_moments.means)
    )
