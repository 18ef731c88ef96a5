"""Tests for least squares and related models on synthetic, collinear, poorly scaled and invalid data."""

import math

import numpy as np
import pandas as pd
import pytest

from farewright.errors import BadInputError, NotConvergedError
from farewright.models import grouped
from farewright.models.least_squares import r2_from_moments, fit_linear, select_forward
from farewright.models.linear import LinearModel, predict
from farewright.models.moments import measure
from farewright.models.penalised import lasso, ridge
from farewright.models.standard_errors import fit_with_standard_errors
from farewright.models.validation import (
    backtest,
    cross_validate,
    evaluate,
    evaluate_models,
)
from farewright.operators.condense import aggregate_by_key
from tests.support.brute_force import fit
from tests.support.compare import assert_same_rows

ABY_SCHEMA = "a double, b double, y double"


def terms(model: LinearModel) -> list[float]:
    return [value for _, value in model.terms()]


@pytest.fixture
def collinear(table):
    return table(
        f"{ABY_SCHEMA}, same double", [(a, 2 * a, 5 * a + 1, 0.1) for a in range(1, 8)]
    )


def test_fit_recovers_known_coefficients(table):
    df = table(
        ABY_SCHEMA,
        [
            (a, b, 10 + 2 * a - 3 * b)
            for a, b in [(0, 0), (1, 0), (0, 1), (2, 1), (3, 4)]
        ],
    )
    assert terms(fit_linear(df, ["a", "b"], "y")) == pytest.approx([10, 2, -3])


def test_collinear_fit_has_minimum_norm_and_zeroes_constant_features(collinear):
    model = fit_linear(collinear, ["a", "b", "same"], "y")
    assert (
        terms(model) == pytest.approx([1, 1, 2, 0]) and model.coefficients["same"] == 0
    )


def test_fit_on_wide_aggregated_table_matches_row_level_fit(spark):
    feature_exprs = [f"sin(key * {i}) AS x{i}" for i in range(40)]
    source_df = spark.range(3000).selectExpr(
        "id % 500 AS key", "cos(id) + sin(id % 500) AS score"
    )
    full_df, agg_df = (
        df.selectExpr("*", *feature_exprs, "sqrt(key) AS y")
        for df in (source_df, aggregate_by_key(source_df, "key", "score"))
    )
    features = full_df.columns[1:-1]
    assert terms(fit_linear(agg_df, features, "y")) == pytest.approx(
        fit(full_df.toPandas(), features, "y"), abs=1e-9
    )
    with pytest.raises(BadInputError, match="no rows"):
        fit_linear(full_df.where("key < 0"), features, "y")


def test_single_row_fits_intercept_only(table):
    assert terms(fit_linear(table(ABY_SCHEMA, [(1, 2, 30)]), ["a", "b"], "y")) == [
        30,
        0,
        0,
    ]


def test_fit_preserves_precision_with_poorly_scaled_features(spark):
    df = spark.range(5000).selectExpr(
        "1.7e12 + id % 7 AS a", "id % 11 * 1e-9 AS b", "3 * (id % 7) + id % 11 AS y"
    )
    assert terms(fit_linear(df, ["a", "b"], "y")) == pytest.approx(
        [-5.1e12, 3, 1e9], rel=1e-9
    )


@pytest.mark.parametrize(
    "rows",
    [[], *([(1, 1, 1), (2, invalid, 2)] for invalid in (None, math.nan, math.inf))],
)
def test_fit_rejects_empty_input_and_invalid_values(table, rows):
    with pytest.raises(BadInputError, match="in b" if rows else "no rows"):
        fit_linear(table(ABY_SCHEMA, rows), ["a", "b"], "y")


def test_aggregation_preserves_moments_and_constant_columns(spark):
    df = spark.range(999).selectExpr("id % 13 AS key", "sqrt(id) AS x", "0.1D AS same")
    full_moments = measure(df, ["key", "x"])
    agg_moments = measure(aggregate_by_key(df, "key", "x"), ["key", "x"])
    assert agg_moments.weight == 999 and agg_moments.covariances == pytest.approx(
        full_moments.covariances
    )
    assert (
        measure(aggregate_by_key(df, "key", "same"), ["same"]).covariances.item() == 0
    )


def test_diagnostics_handle_collinear_and_constant_columns(collinear):
    moments = measure(collinear, collinear.columns)
    assert r2_from_moments(moments, ["a"], "b") == pytest.approx(1)
    assert (
        r2_from_moments(moments, ["a"], "same") is None
        and moments.correlation("a", "same") is None
    )
    assert [name for name, _ in select_forward(moments, ["same", "b", "a"], "y")] == [
        "b",
        "same",
        "a",
    ]
    assert select_forward(moments, ["b", "a"], "same") == [("b", 1.0), ("a", 1.0)]
    assert {
        estimate[2:]
        for estimate in fit_with_standard_errors(collinear, ["a", "b"], "y", "a")
    } == {(None, None)}


def test_penalised_fits_handle_collinear_and_constant_features(collinear):
    moments = measure(collinear, collinear.columns)
    features = ["a", "b", "same"]
    assert terms(ridge(moments, features, "y", 2.0)) == pytest.approx(
        [11, 1.25, 0.625, 0]
    )
    assert terms(lasso(moments, features, "y", 4.0)) == pytest.approx([9, 3, 0, 0])
    assert terms(lasso(moments, features, "y", 11.0)) == [21, 0, 0, 0]
    with pytest.raises(NotConvergedError):
        lasso(moments, features, "y", 4.0, max_sweeps=1)


def test_predict_resolves_features_by_name_and_rejects_missing_data(table):
    model = LinearModel(1.0, {"a": 2.0, "flag": 10.0})
    assert (
        predict(model, table("flag boolean, a bigint", [(True, 3)])).first().prediction
        == 17
    )
    with pytest.raises(KeyError, match="flag"):
        predict(model, table("a bigint"))
    with pytest.raises(Exception, match="missing or infinite flag"):
        predict(model, table("flag boolean, a bigint", [(None, 3)])).collect()


def test_evaluate_logs_r_squared_and_requires_labelled_rows(table, caplog):
    model = LinearModel(0.0, {"a": 1.0})
    with caplog.at_level("INFO", "farewright"):
        evaluate(
            model,
            table("y bigint, a bigint", [(10, 12), (20, 18), (30, 33), (40, 39)]),
            "y",
        )
    assert "R squared is 0.964 " in caplog.text
    for rows in ([], [(None, 1)]):
        with pytest.raises(BadInputError):
            evaluate(model, table("y bigint, a bigint", rows), "y")


@pytest.mark.parametrize("count", [0, 70])
def test_evaluate_models_handles_zero_or_many_models(table, count):
    models = [LinearModel(float(i), {"a": 1.0}) for i in range(count)]
    metrics_df = evaluate_models(models, table(ABY_SCHEMA, [(1, 0, 1), (2, 0, 2)]), "y")
    assert_same_rows(
        metrics_df.select("model_index", "mae"), [(i, float(i)) for i in range(count)]
    )


def test_validation_requires_training_data(collinear):
    with pytest.raises(BadInputError, match="two folds"):
        cross_validate(collinear, "same", ["a"], "y")
    assert backtest(collinear, "same", ["a"], "y").count() == 0


@pytest.fixture
def groups() -> pd.DataFrame:
    """Build groups with skewed sizes. Within each group, `level` is constant and `twin` is collinear with `a`."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"g": np.append(rng.choice(6, 400, p=[0.7, 0.1, 0.1, 0.05, 0.03, 0.02]), 6)}
    )
    pdf = pdf.assign(a=rng.normal(size=len(pdf)), level=0.1 * pdf.g**2)
    return pdf.assign(twin=3 * pdf.a + pdf.g, y=pdf.a * (2 + pdf.g) + 7 * np.sin(pdf.g))


def test_group_indicators_match_one_hot_fit_with_group_level_feature(spark, groups):
    features = ["a", "level", "twin"]
    indicators = pd.get_dummies(groups.g)
    result = grouped.fit_group_indicators(
        spark.createDataFrame(groups), "g", features, "y"
    )
    effects = [row.effect for row in result.groups.orderBy("g").collect()]
    assert terms(result.shared) + effects == pytest.approx(
        fit(groups.join(indicators), [*features, *indicators], "y")
    )


def test_group_intercepts_absorb_group_level_feature(spark, groups):
    features = ["a", "level", "twin"]
    result = grouped.fit_group_intercepts(
        spark.createDataFrame(groups), "g", features, "y"
    )
    demeaned_pdf = groups - groups.groupby("g").transform("mean")
    assert terms(result.shared) == pytest.approx(
        fit(demeaned_pdf, features, "y"), abs=1e-9
    )


def test_fit_per_group_handles_large_feature_offsets(spark, groups, as_if_large):
    groups = groups.assign(a=groups.a + 1e7 * groups.g)
    models = (
        grouped.fit_per_group(spark.createDataFrame(groups), "g", ["a", "level"], "y")
        .orderBy("group")
        .collect()
    )
    assert [model.coefficients[0] for model in models] == pytest.approx(
        [2, 3, 4, 5, 6, 7, 0]
    )
    assert {model.coefficients[1] for model in models} == {0}
