"""Tests for regression metrics, including degenerate cases."""

import math

import pytest

from farewright.functions import metrics
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 12), (20, 18), (30, 33), (40, 39)], (0.964, 2.0, 3.0)),
        ([(1, 3), (3, 1)], (-3.0, 2.0, 2.0)),
        ([(5, 4)], (math.nan, 1.0, 1.0)),
        ([(0.1, 0.1)] * 7, (1.0, 0.0, 0.0)),
        ([(0.1, 0.1)] * 6 + [(0.1, 7.1)], (0.0, 1.0, 7.0)),
        ([(1, 1), (2, None), (3, 3)], (math.nan,) * 3),
        ([(1, 1), (None, 2), (1, 1)], (math.nan,) * 3),
    ],
)
def test_regression_metrics(table, pairs, expected):
    assert_same_rows(
        table("y double, prediction double", pairs).agg(*metrics.scores("y")),
        [expected],
    )
