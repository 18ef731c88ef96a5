"""Tests that distributed ranks and running totals match an in-memory sort."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farewright.errors import BadInputError
from farewright.operators.ranking import (
    RunningTotal,
    find_keys_at_ranks,
    with_row_number,
    with_running_totals,
    with_asof_value,
)
from tests.support.compare import assert_same_rows

VALUES = st.sampled_from([0.0, -0.0, 1.0, math.nextafter(1, 2), 5e-324]) | st.floats(
    -1e300, 1e300
)
IDS = st.sampled_from([-(2**63), 2**63 - 1, 2**63 - 2, 0]) | st.integers(
    -(2**63), 2**63 - 1
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(keys=st.lists(st.tuples(VALUES, IDS), min_size=12, max_size=60))
def test_keys_at_ranks_with_ties_and_extreme_values(table, keys):
    ranks = [1, len(keys) // 2, len(keys)]
    actual = find_keys_at_ranks(
        table("value double, id bigint", keys), ["value", "id"], lambda _: ranks, bins=4
    )
    assert actual == (len(keys), [sorted(keys)[rank - 1] for rank in ranks])


def test_keys_at_ranks_with_skewed_values(spark):
    keys_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 500.5D, sqrt(id * 9)) AS value", "id"
    )
    expected = sorted(keys_df.collect())
    _, actual = find_keys_at_ranks(
        keys_df, ["value", "id"], lambda count: range(1, count, 10_000)
    )
    assert actual == expected[::10_000]


def test_keys_at_ranks_handles_empty_input_and_rejects_infinity(table):
    assert find_keys_at_ranks(table("value double"), ["value"], lambda _: [1]) == (
        0,
        [],
    )
    with pytest.raises(BadInputError):
        find_keys_at_ranks(
            table("value double", zip([1.0, math.inf])), ["value"], lambda _: [1]
        )


def test_running_totals_accumulate_across_range_partitions(table, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), rng.randrange(60), rng.randrange(9)) for _ in range(300)
    ]

    def sum_up_to(group: str, max_key: float) -> int:
        return sum(
            amount
            for row_group, sort_key, amount in rows
            if row_group == group and sort_key <= max_key
        )

    total_spec = RunningTotal("sum", F.col("n"), ["g"])
    totals_df = with_running_totals(
        table("g string, k int, n bigint", rows), ["k"], total_spec
    )
    expected = [
        (g, k, sum_up_to(g, k), sum_up_to(g, k - 1), sum_up_to(g, math.inf))
        for g, k, _ in rows
    ]
    assert_same_rows(
        totals_df.select("g", "k", "sum", "sum_before", "sum_total"), expected
    )


def test_row_numbers_follow_code_point_order(table, as_if_large):
    names = ["", " ", "B", "a", "é", "é", "Ａ", "\U0001f680"]
    ranked_df = with_row_number(
        table("name string", zip(reversed(names))), "name", "place"
    )
    assert dict(ranked_df.collect()) == {
        name: row_number for row_number, name in enumerate(names, 1)
    }


@pytest.mark.parametrize("count", [0, 1, 8, 1000])
def test_asof_lookup_returns_latest_value_at_or_before_position(table, count):
    lookup = {10 * i: str(i) for i in range(count)}
    positions = [None, *range(-5, 10 * count + 20, 5)]
    actual_df = with_asof_value(
        table("at bigint", zip(positions)), F.col("at"), lookup, "step"
    )
    candidates = [
        [value for start, value in lookup.items() if pos is not None and start <= pos]
        for pos in positions
    ]
    assert_same_rows(
        actual_df,
        [
            (pos, values[-1] if values else None)
            for pos, values in zip(positions, candidates)
        ],
    )
