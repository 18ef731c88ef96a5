"""Tests for point-in-time pricing with the latest model version as of each row's timestamp."""

import pytest
from pyspark.sql import functions as F

from farewright.market.registry import Registry
from tests.support.compare import assert_same_rows

SAVED_MODEL_SCHEMA = "model_version string, saved_at bigint, finished boolean, intercept double, coef_crew double"
SAVED_MODELS = [
    ("d", 40, True, 4.0, None),
    ("a", 30, True, 1.0, None),
    ("z", 20, False, 9.0, None),
    ("y", None, True, 9.0, None),
    ("b", 10, True, 2.0, 10.0),
    (None, 5, True, 9.0, None),
    ("c", 40, True, 3.0, None),
]


@pytest.fixture
def priced(table):
    def predict_prices(
        saved_models: list[tuple], epoch_seconds: list[int | None], **options
    ):
        registry = Registry(
            table(SAVED_MODEL_SCHEMA, saved_models).withColumn(
                "saved_at", F.timestamp_seconds("saved_at")
            )
        )
        offers = table("second bigint", zip(epoch_seconds)).selectExpr(
            "*", "timestamp_seconds(second) AS made", "3 AS crew"
        )
        return registry.predict_as_of(offers, "made", **options).select(
            "second", "model_version", "prediction"
        )

    return predict_prices


@pytest.mark.parametrize("saves_per_pass", [1, 3, 100])
def test_uses_highest_version_as_of_row_time_for_any_batch_size(priced, saves_per_pass):
    expected = [
        (None, None, None),
        (9, None, None),
        (10, "b", 32.0),
        (35, "b", 32.0),
        (40, "d", 4.0),
    ]
    assert_same_rows(
        priced(
            SAVED_MODELS, [row[0] for row in expected], saves_per_pass=saves_per_pass
        ),
        expected,
    )


def test_empty_registry_returns_null_predictions(priced):
    assert_same_rows(priced([], [10]), [(10, None, None)])
