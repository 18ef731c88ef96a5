"""The retraining job: refit on all data, and promote the result only if it outperforms the current model."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from farewright.errors import BadInputError
from farewright.market.offers import complete_offers
from farewright.market.schemas import PRICE
from farewright.models.least_squares import fit_linear
from farewright.models.validation import RegressionMetrics, evaluate_models
from farewright.sources.model_store import ModelStore

logger = logging.getLogger(__name__)


class PromotionResult(NamedTuple):
    """Both models' metrics on the same offers, and whether the candidate was promoted to the latest version."""

    candidate: RegressionMetrics
    current: RegressionMetrics
    promoted: bool


def retrain_and_promote(
    models: ModelStore, train_df: DataFrame, offers: DataFrame, features: Sequence[str]
) -> PromotionResult:
    """Fit a candidate on all training rows and save it if its mean absolute error on the complete offers
    is lower than the latest model's. A tie keeps the current model; earlier versions are always retained.
    """
    current = models.load()
    candidate = fit_linear(train_df, features, PRICE)
    results = sorted(
        evaluate_models([candidate, current], complete_offers(offers), PRICE).collect()
    )
    if not results:
        raise BadInputError("There are no complete offers to compare the models on")
    candidate_metrics, current_metrics = (
        RegressionMetrics(*metrics) for _, *metrics in results
    )
    promoted = candidate_metrics.mae < current_metrics.mae
    if promoted:
        models.save(
            candidate, notes={"replaces": current.version, "mae": candidate_metrics.mae}
        )
    outcome = "promoted" if promoted else "dropped"
    logger.info(
        "Candidate %s: mean error %.2f against %.2f",
        outcome,
        candidate_metrics.mae,
        current_metrics.mae,
    )
    return PromotionResult(candidate_metrics, current_metrics, promoted)
