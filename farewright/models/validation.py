"""Model evaluation on held-out data."""

import logging
import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.errors import BadInputError
from farewright.functions import metrics
from farewright.functions.sql import column, quoted
from farewright.models.grouped import predict_per_group
from farewright.models.least_squares import least_squares
from farewright.models.linear import LinearModel, predict, apply_models_in_batches
from farewright.models.moments import Moments, compute_group_moments
from farewright.operators.columns import require_columns, select_columns
from farewright.session import cached
from farewright.sources.tables import create_small_table

logger = logging.getLogger(__name__)


class RegressionMetrics(NamedTuple):
    """The row count and regression metrics of an evaluation."""

    rows: int
    r2_score: float
    mae: float
    max_error: float


def evaluate(model: LinearModel, df: DataFrame, label: str) -> RegressionMetrics:
    """Evaluate a model on a DataFrame containing its features and the label."""
    return score_predictions(predict(model, df), label)


def score_predictions(df: DataFrame, label: str) -> RegressionMetrics:
    """Evaluate the `prediction` column in one pass and log R squared. Raise on empty input or a missing label."""
    require_columns(df, [label, "prediction"])
    scores = RegressionMetrics(
        *df.agg(F.count("*"), *metrics.scores(label)).collect()[0]
    )
    if scores.rows == 0:
        raise BadInputError("There are no rows to score")
    if not math.isfinite(scores.mae):
        raise BadInputError(f"Missing or infinite values in {label}")
    logger.info("R squared is %.3f on %d unseen rows", scores.r2_score, scores.rows)
    return scores


def evaluate_models(
    models: Sequence[LinearModel], df: DataFrame, label: str
) -> DataFrame:
    """Return the `rows` count and metrics per `model_index` on the same data. Empty input gives an empty result."""

    def evaluate_batch(
        predictions_df: DataFrame, prediction_cols: list[str]
    ) -> DataFrame:
        model_metrics = F.array(
            *(F.struct(*metrics.scores(label, name)) for name in prediction_cols)
        )
        totals_df = predictions_df.agg(
            F.count("*").alias("rows"), model_metrics.alias("each")
        ).filter("rows > 0")
        per_model_df = totals_df.selectExpr(
            "rows", "posexplode(each) AS (model_index, own)"
        )
        return per_model_df.select("model_index", "rows", "own.*")

    return apply_models_in_batches(models, df, evaluate_batch)


def cross_validate(
    df: DataFrame, fold_col: str, features: Sequence[str], label: str
) -> DataFrame:
    """Evaluate each fold with a model trained on the other folds. Return `train_rows`, `test_rows` and the metrics."""

    def merge_other_folds(folds: list[Moments]) -> list[Moments]:
        if len(folds) < 2:
            raise BadInputError("Cross-validation needs rows in two folds at least")
        return [
            reduce(Moments.merge, folds[:i] + folds[i + 1 :]) for i in range(len(folds))
        ]

    return _evaluate_splits(df, fold_col, features, label, merge_other_folds)


def backtest(
    df: DataFrame, period_col: str, features: Sequence[str], label: str
) -> DataFrame:
    """Evaluate each period after the first with a model trained on all earlier ones. Columns match `cross_validate`."""

    def merge_earlier_periods(periods: list[Moments]) -> list[Moments | None]:
        return [None, *accumulate(periods[:-1], Moments.merge)]

    return _evaluate_splits(df, period_col, features, label, merge_earlier_periods)


def _evaluate_splits(
    df: DataFrame,
    split_col: str,
    features: Sequence[str],
    label: str,
    merge_splits: Callable[[list[Moments]], Sequence[Moments | None]],
) -> DataFrame:
    """Fit all models in one pass by merging per-split moments, then evaluate all splits in a second pass."""
    spark = df.sparkSession
    key_type = df.schema[split_col].dataType.simpleString()
    with cached(
        select_columns(df, [split_col, *features, label]).filter(
            column(split_col).isNotNull()
        )
    ) as input_df:
        by_split = compute_group_moments(
            input_df, [*features, label], column(split_col)
        )
        keys = sorted(by_split)
        training = {
            key: moments
            for key, moments in zip(keys, merge_splits([by_split[key] for key in keys]))
            if moments
        }
        models = {
            key: least_squares(moments, features, label)
            for key, moments in training.items()
        }
        models_df = create_small_table(
            spark,
            [
                (key, model.intercept, list(model.coefficients.values()))
                for key, model in models.items()
            ],
            f"group {key_type}, intercept double, coefficients array<double>",
        )
        predictions_df = predict_per_group(models_df, input_df, split_col, features)
        scores = (
            predictions_df.groupBy(column(split_col))
            .agg(F.count("*"), *metrics.scores(label))
            .collect()
        )
    return create_small_table(
        spark,
        [
            (key, round(training[key].weight), *split_metrics)
            for key, *split_metrics in sorted(scores)
        ],
        f"{quoted(split_col)} {key_type}, train_rows bigint, test_rows bigint, {metrics.SCORE_SCHEMA}",
    )
