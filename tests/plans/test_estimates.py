"""Tests that approximate aggregates stay within their documented error bounds."""

import numpy as np

from farewright.plans import evaluation, quality, reports
from farewright.plans.inputs_sql import PREDICTION
from tests.support.brute_force import compute_derived_table
from tests.support.compare import assert_same_rows


def assert_quantiles(estimates, groups, quantiles):
    values = {name: np.sort(group) for name, group in groups}
    assert sorted(row[:2] for row in estimates) == [
        (name, q) for name in sorted(values) for q in quantiles
    ]
    for name, quantile, count, estimate in estimates:
        lower_rank, upper_rank = np.searchsorted(
            values[name], [estimate - 1e-7, estimate + 1e-7]
        )
        rank_tolerance = 0.001 * count + 1
        assert count == len(values[name]) and lower_rank < upper_rank
        assert (
            lower_rank + 1 - rank_tolerance
            <= quantile * count
            <= upper_rank + rank_tolerance
        )


def test_price_quantiles(spark, data_dir):
    prices = (
        compute_derived_table(data_dir, "clean_shuttles")
        .dropna(subset="price")
        .groupby("shuttle_type")
        .price
    )
    assert_quantiles(
        reports.approx_price_quantiles(spark, data_dir).collect(),
        prices,
        [0.05, 0.25, 0.5, 0.75, 0.95],
    )


def test_error_quantiles(spark, data_dir):
    subquery = f"(SELECT *, abs(price - ({PREDICTION})) AS error FROM complete_offers, saved_models WHERE finished)"
    errors = compute_derived_table(data_dir, subquery).groupby("model_version").error
    assert_quantiles(
        evaluation.approx_error_quantiles(spark, data_dir).collect(),
        errors,
        [0.5, 0.9, 0.99],
    )


def test_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    groups = compute_derived_table(data_dir, "model_input").groupby("shuttle_type")
    expected = [
        (name, len(group), group.shuttle_id.nunique(), group.company_id.nunique())
        for name, group in groups
    ]
    assert_same_rows(quality.approx_distinct_counts(spark, data_dir), expected)
