"""Tests for robust, quantile and logistic regression on problems with a known solution or no solution."""

import math
from itertools import combinations

import numpy as np
import pytest

from farewright.errors import NotConvergedError
from farewright.models.forest import ForestStore, fit_forest
from farewright.models.losses import Huber, Logistic, Pinball
from farewright.models.newton import minimise
from tests.support.compare import assert_same_rows

XY_SCHEMA = "x double, y double"


def find_min_pinball_loss(x: np.ndarray, y: np.ndarray, quantile: float) -> float:
    """Find the minimum mean pinball loss by trying every pair of points, as some optimal line passes through two."""
    pairs = combinations(set(zip(x, y)), 2)
    residuals = np.array(
        [y - y0 - (x - x0) * (y1 - y0) / (x1 - x0) for (x0, y0), (x1, y1) in pairs]
    )
    return (
        np.maximum(quantile * residuals, (quantile - 1) * residuals).mean(axis=1).min()
    )


@pytest.fixture(params=[1e-6, 1.0, 1e9])
def points(request) -> tuple[np.ndarray, np.ndarray]:
    """Generate linear data with heavy-tailed noise at several scales. One repeated point is a third of the rows."""
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, 80)
    return np.append(x, [4] * 40), request.param * np.append(
        5 * x + rng.standard_cauchy(80), [21] * 40
    )


def test_quantile_fits_reach_minimum_loss(table, points):
    quantiles = [0.1, 0.5, 0.9]
    fits = minimise(
        table(XY_SCHEMA, zip(*points)),
        ["x"],
        "y",
        [Pinball(quantile) for quantile in quantiles],
    )
    for quantile, fit in zip(quantiles, fits):
        assert (
            1 - 1e-9
            <= fit.mean_loss / find_min_pinball_loss(*points, quantile)
            <= 1.0005
        )


def test_huber_fit_with_small_threshold_matches_median_regression(table, points):
    min_loss = find_min_pinball_loss(*points, 0.5)
    (fit,) = minimise(
        table(XY_SCHEMA, zip(*points)), ["x"], "y", [Huber(1e-5 * min_loss)]
    )
    assert fit.mean_loss / (1e-5 * min_loss) / (2 * min_loss) == pytest.approx(
        1, rel=1e-4
    )


def test_huber_fit_is_robust_to_extreme_outlier(table):
    df = table(XY_SCHEMA, [*((x, 100 * x) for x in range(200)), (7, 1e15)])
    (fit,) = minimise(df, ["x"], "y", [Huber(10.0)])
    assert fit.model.coefficients["x"] == pytest.approx(100, abs=0.01)


@pytest.mark.parametrize("slope", [0.0, 0.3])
def test_exact_fits_with_collinear_features_converge_in_one_pass(table, slope):
    df = table(
        "x double, twice double, same double, y double",
        [(x, 2 * x, 1, slope * x) for x in range(9)],
    )
    for fit in minimise(
        df, ["x", "twice", "same"], "y", [Huber(1.0), Pinball(0.9)], max_passes=1
    ):
        assert (
            fit.mean_loss == pytest.approx(0, abs=1e-12)
            and fit.model.coefficients["same"] == 0
        )


def test_logistic_fit_recovers_group_log_odds(table):
    df = table(XY_SCHEMA, [(0, 1)] + [(0, 0)] * 999 + [(1, 1)] * 3 + [(1, 0)])
    (fit,) = minimise(df, ["x"], "y", [Logistic()])
    assert [value for _, value in fit.model.terms()] == pytest.approx(
        [math.log(1 / 999), math.log(3 * 999)]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(0, 0), (1, 0), (2, 1), (3, 1)],
        [(0, 0), (0, 1), (1, 1), (1, 1)],
        [(0, 0), (1, 0)],
    ],
)
def test_logistic_fit_raises_on_separable_classes(table, rows):
    with pytest.raises(NotConvergedError, match="no maximum"):
        minimise(table(XY_SCHEMA, rows), ["x"], "y", [Logistic()])


def test_minimise_raises_when_max_passes_exceeded(table):
    with pytest.raises(NotConvergedError, match="2 passes"):
        minimise(
            table(XY_SCHEMA, [(x, x**3) for x in range(30)]),
            ["x"],
            "y",
            [Pinball(0.1)],
            max_passes=2,
        )


def test_forest_fits_nonlinear_target_and_predicts_identically_after_reload(
    spark, tmp_path
):
    df = spark.range(2000).selectExpr(
        "id", "id % 20 AS a", "id % 3 = 0 AS flag", "abs(id % 20 - 10.0D) AS y"
    )
    forest = fit_forest(df.filter("id < 1500"), ["a"], "y", seed=3)
    store = ForestStore(spark, str(tmp_path))
    store.save(forest)
    expected_df, actual_df = (
        model.transform(df.filter("id >= 1500")).drop("_features")
        for model in (forest, store.load())
    )
    assert_same_rows(actual_df, expected_df, tolerance=0)
    assert actual_df.selectExpr("avg(abs(y - tree_prediction))").first()[0] < 0.2
