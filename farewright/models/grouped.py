"""Linear models with per-group parameters. Groups stay distributed, so this scales to any number of groups."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from farewright.functions.sql import as_double, column, quoted
from farewright.models.least_squares import (
    least_squares,
    solve_min_norm,
    model_from_slopes,
)
from farewright.models.linear import INTERCEPT, LinearModel
from farewright.models.moments import Moments, measure, moment_sums
from farewright.operators.columns import require_columns
from farewright.operators.condense import (
    WEIGHT,
    select_with_weights,
    compute_weighted_means,
)
from farewright.operators.joins import balanced_join
from farewright.session import cached, run_concurrently
from farewright.sources.scratch import materialize


def fit_per_group(
    df: DataFrame, group_col: str, features: Sequence[str], label: str
) -> DataFrame:
    """Fit least squares per non-null group, returning `group`, `intercept` and `coefficients` (in feature order).

    Rows are centred on their group's means and summed before any shuffle, so one group's size and values
    never affect another's model, and only one row of sums per group is sent to Python.
    """
    columns = [*features, label]
    with cached(select_with_weights(df, [group_col, *columns])) as weighted_df:
        means = compute_weighted_means(weighted_df, [group_col], columns)
        origins = materialize(
            means.select(
                column(group_col).alias("_key"),
                F.array(*map(column, columns)).alias("_origin"),
            )
        )
        joined = balanced_join(weighted_df, origins, group_col, "_key")
        sums = moment_sums(
            joined,
            columns,
            F.col("_key"),
            [f"_origin[{i}]" for i in range(len(columns))],
        )
        sums = sums.join(origins, F.col("group") == F.col("_key")).select(
            "group", "sums", "_origin"
        )

        def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = zip(batch["sums"].to_pylist(), batch["_origin"].to_pylist())
                models = [
                    least_squares(Moments.from_sums(columns, *group), features, label)
                    for group in groups
                ]
                slopes = [list(model.coefficients.values()) for model in models]
                yield pa.record_batch(
                    {
                        "group": batch["group"],
                        "intercept": pa.array(
                            [model.intercept for model in models], pa.float64()
                        ),
                        "coefficients": pa.array(slopes, pa.list_(pa.float64())),
                    }
                )

        schema = StructType([sums.schema["group"]])
        schema.add("intercept", DoubleType()).add(
            "coefficients", ArrayType(DoubleType())
        )
        return materialize(sums.mapInArrow(fit_batches, schema))


def group_terms(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode the output of `fit_per_group` into one row per `group` and `term`, with its `coefficient`."""
    exploded = models.selectExpr(
        "group",
        "posexplode(array_prepend(coefficients, intercept)) AS (place, coefficient)",
    )
    return exploded.select(
        "group",
        F.lit([INTERCEPT, *features])[F.col("place")].alias("term"),
        "coefficient",
    )


def predict_per_group(
    models: DataFrame, df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Add a `prediction` from each row's group model, dropping rows whose group has no model."""
    require_columns(df, [group_col, *features])
    models = models.selectExpr(
        "group AS _key", "intercept AS _intercept", "coefficients AS _slopes"
    )
    products = (
        f"_slopes[{index}] * {as_double(name)}" for index, name in enumerate(features)
    )
    prediction = F.expr(" + ".join(["_intercept", *products]))
    return (
        balanced_join(df, models, group_col, "_key")
        .withColumn("prediction", prediction)
        .drop(*models.columns)
    )


@dataclass(frozen=True)
class GroupEffects:
    """A fixed-effects model: shared slopes, plus a table of each group's weight, means and `effect`.

    A row's prediction is the `shared` prediction plus its group's effect. `overall` holds the moments of all rows.
    """

    shared: LinearModel
    groups: DataFrame
    overall: Moments


def fit_group_intercepts(
    df: DataFrame, group_col: str, features: Sequence[str], label: str
) -> GroupEffects:
    """Fit least squares with one intercept per group (its effect) and minimum-norm slopes."""
    overall, means, slopes, _ = _fit_within_groups(df, group_col, features, label)
    return _with_effects(
        LinearModel(0.0, dict(zip(features, slopes.tolist()))), means, label, overall
    )


def fit_group_indicators(
    df: DataFrame, group_col: str, features: Sequence[str], label: str
) -> GroupEffects:
    """Fit least squares with a global intercept and one-hot group indicators, whose coefficients are the effects.

    The indicators are collinear with the intercept. The solution has the minimum joint norm of slopes and
    effects, so the effects sum to 0. No group-by-group matrix is ever built.
    """
    overall, means, slopes, null_space = _fit_within_groups(
        df, group_col, features, label
    )
    between_moments = measure(means.drop(WEIGHT), [*features, label])
    # Underdetermined slopes trade off against the effects, as in a ridge regression on the group means.
    ridge_matrix = np.eye(
        len(features)
    ) + between_moments.weight * between_moments.covariance(features, features)
    residual = (
        between_moments.weight * between_moments.covariance(features, [label])[:, 0]
        - ridge_matrix @ slopes
    )
    slopes = slopes + null_space @ np.linalg.solve(
        null_space.T @ ridge_matrix @ null_space, null_space.T @ residual
    )
    return _with_effects(
        model_from_slopes(between_moments, features, label, slopes),
        means,
        label,
        overall,
    )


def _fit_within_groups(
    df: DataFrame, group_col: str, features: Sequence[str], label: str
) -> tuple[Moments, DataFrame, np.ndarray, np.ndarray]:
    """Fit the slopes on the within-group covariance, which is the overall minus the between-group covariance."""
    columns = [*features, label]
    with cached(select_with_weights(df, [group_col, *columns])) as weighted_df:
        overall, means = run_concurrently(
            df.sparkSession,
            lambda: measure(weighted_df, columns),
            lambda: materialize(
                compute_weighted_means(weighted_df, [group_col], columns)
            ),
        )
    within_cov = overall.covariances - measure(means, columns).covariances
    return (
        overall,
        means,
        *solve_min_norm(
            within_cov[:-1, :-1], within_cov[:-1, -1], overall.deviation(features)
        ),
    )


def _with_effects(
    shared: LinearModel, means: DataFrame, label: str, overall: Moments
) -> GroupEffects:
    return GroupEffects(
        shared,
        means.withColumn("effect", F.col(quoted(label)) - shared.formula()),
        overall,
    )
