"""Tests for group means, confusion matrices, profiles, drift and sketches against hand-computed results."""

import math

import pytest

from farewright.operators.confusion import (
    compute_class_metrics,
    confusion_matrix,
    count_pairs,
    pivot_confusion_matrix,
)
from farewright.operators.drift import measure_drift
from farewright.operators.means import build_bar_series, group_means
from farewright.operators.profile import audit_join_keys, profile_columns
from farewright.operators.sketches import (
    approximate_distinct,
    approximate_quantiles,
    find_heavy_hitters,
)
from tests.support.compare import assert_same_rows

LABEL_SCHEMA = "actual bigint, predicted bigint"


def test_group_means_ignore_missing_values_and_null_keys(table):
    rows = [
        ("a", 1.0, True, "x"),
        ("a", math.nan, False, "y"),
        ("b", None, True, "z"),
        (None, 9.0, True, ""),
    ]
    means_df = group_means(
        table("key string, value double, flag boolean, note string", rows), "key"
    )
    assert_same_rows(means_df, [("a", 1.0, 0.5), ("b", None, 1.0)])
    assert_same_rows(
        build_bar_series(means_df, "key", "value"), [("a", 1.0, 1), ("b", None, 2)]
    )


def test_confusion_matrix_counts_label_pairs(table):
    labels_df = table(LABEL_SCHEMA, [(0, 0)] * 2 + [(0, 1), (1, 0), (1, 1)] * 3)
    assert_same_rows(
        confusion_matrix(labels_df), [(0, 0, 2), (0, 1, 3), (1, 0, 3), (1, 1, 3)]
    )


def test_pivoted_confusion_matrix_fills_missing_pairs_and_sorts_by_value(table):
    pivoted_df = pivot_confusion_matrix(
        table(LABEL_SCHEMA, [(10, 10), (2, 10), (2, 2), (None, 5)])
    )
    assert (pivoted_df.columns, pivoted_df.collect()) == (
        ["actual", "2", "10"],
        [(2, 1, 1), (10, 0, 1)],
    )


def test_confusion_matrix_with_high_cardinality_labels(spark):
    matrix_df = confusion_matrix(
        spark.range(2500).selectExpr("id % 3 AS truth", "id"), "truth", "id"
    )
    counts_df = matrix_df.selectExpr(
        "count(*)", "count(DISTINCT actual, predicted)", "sum(pair_count)"
    )
    assert counts_df.first() == (7500, 7500, 2500)


def test_class_metrics_are_null_when_denominator_is_zero(table):
    metrics = compute_class_metrics(
        count_pairs(table(LABEL_SCHEMA, [(0, 0), (0, 1), (2, 0)]))
    )
    assert_same_rows(
        metrics,
        [
            (0, 2, 2, 1, 0.5, 0.5, 0.5),
            (1, 0, 1, 0, 0.0, None, 0.0),
            (2, 1, 0, 0, None, 0.0, 0.0),
        ],
    )


def test_profile_distinguishes_large_ids_and_treats_signed_zeros_as_equal(table):
    rows = [
        (2**62, 0.0, "a"),
        (2**62 + 1, -0.0, "A"),
        (None, math.inf, ""),
        (None, math.nan, None),
    ]
    assert_same_rows(
        profile_columns(table("id bigint, x double, s string", rows)),
        [
            ("id", 4, 2, 2, *[2.0**62] * 3),
            ("x", 4, 1, 2, 0.0, 0.0, 0.0),
            ("s", 4, 1, 3, None, None, None),
        ],
    )


def test_profile_counts_hot_values_once_in_high_cardinality_columns(spark, as_if_large):
    def build_skewed_expr(hot_values: str, default_expr: str) -> str:
        return f"IF(id % 2 = 0, array({hot_values})[INT(id % 10 / 2)], {default_expr})"

    df = spark.range(0, 2_000_000, 1, 4).selectExpr(
        build_skewed_expr("0, 0, 0, 1, NULL", "id") + f" + {2**62} AS `large.id`",
        build_skewed_expr(
            "0D, DOUBLE('-0.0'), DOUBLE('inf'), DOUBLE('nan'), NULL", "id"
        )
        + " AS value",
        build_skewed_expr("'a', 'A', 'a ', '', NULL", "STRING(id)") + " AS slice",
        "timestamp_seconds(id) AS count",
        "id % 4 = 0 AS flag",
    )
    expected = [
        (
            "large.id",
            2_000_000,
            200_000,
            1_000_001,
            2.0**62,
            2.0**62 + 1_999_999,
            2.0**62 + 1e12 / 1_800_000,
        ),
        ("value", 2_000_000, 400_000, 1_000_002, 0.0, 1_999_999.0, 1e12 / 1_400_000),
        ("slice", 2_000_000, 200_000, 1_000_004, None, None, None),
        ("count", 2_000_000, 0, 2_000_000, None, None, None),
        ("flag", 2_000_000, 0, 2, 0.0, 1.0, 0.25),
    ]
    assert_same_rows(profile_columns(df), expected)


def test_join_key_audit(table):
    left = table("a bigint", zip([1, 1, 2, None]))
    right = table("b bigint", zip([1, 1, 1, 3, 3]))
    assert audit_join_keys(left, right, "a", "b").collect() == [
        (4, 5, 1, 0, 1, 2, 6, 6)
    ]


def test_drift_is_detected_in_both_directions(table):
    baseline_df = table("x bigint", zip([1, 2, 3, 4]))
    recent_df = table(
        "month string, x bigint", [("low", 0), ("high", 4), ("", 2), ("", 4), (None, 9)]
    )
    drift_df = measure_drift(baseline_df, recent_df, ["x"], "month")
    assert_same_rows(
        drift_df.select("month", "distance"), [("low", 1.0), ("high", 0.75), ("", 0.25)]
    )


def test_sketches_are_accurate_on_large_group(spark):
    df = spark.range(1, 400_001, 1, 16).selectExpr("'all' AS part", "id")
    for _, quantile, count, value in approximate_quantiles(
        df, "part", "id", [0.05, 0.5, 0.99]
    ).collect():
        assert abs(value - quantile * count) <= 0.001 * count
    (estimate,) = df.agg(approximate_distinct("id")).first()
    assert estimate == pytest.approx(400_000, rel=0.03)
    for repartitioned_df in (df.union(df).repartition(3), df.coalesce(1)):
        assert repartitioned_df.agg(approximate_distinct("id")).first() == (estimate,)


def test_heavy_hitters_are_found_regardless_of_row_position(spark):
    keys_df = spark.range(100_000).selectExpr(
        "CASE WHEN id < 1000 THEN -1 WHEN id > 99000 THEN -2 ELSE id END AS k"
    )
    assert find_heavy_hitters(keys_df, "k", 0.01).collect() == [(-1, 1000, 100_000)]
