"""Tests for validated column selection and incomplete row filtering."""

import math

import pytest

from farewright.operators.columns import complete_rows, drop_columns, select_features


def test_complete_rows_drops_only_rows_with_null_or_nan(table):
    complete = [(math.inf, 1.0, "a"), (-math.inf, math.inf, ""), (0.0, 0.0, "NA")]
    incomplete = [
        (None, 1.0, "a"),
        (math.nan, 1.0, "a"),
        (1.0, math.nan, "a"),
        (1.0, 1.0, None),
    ]
    assert (
        complete_rows(
            table("`a.b` double, `c``` float, d string", complete + incomplete)
        ).collect()
        == complete
    )


def test_select_features_preserves_configured_order(table):
    df = table("price double, b bigint, other string, a bigint, id bigint")
    assert select_features(df, ["a", "b"], "price", keep=["id"]).columns == [
        "id",
        "a",
        "b",
        "price",
    ]


def test_missing_columns_raise_with_column_names(table):
    with pytest.raises(KeyError, match="crew, price"):
        select_features(
            table("engines bigint, Price double"), ["engines", "crew"], "price"
        )
    with pytest.raises(KeyError, match="shuttle"):
        drop_columns(table("id bigint"), "shuttle")
