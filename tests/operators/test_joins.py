"""Tests for join semantics and for salting hot keys without changing results."""

import pytest
from pyspark.sql import functions as F

from farewright.operators.joins import balanced_join, inner_join
from tests.support.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(0, 6000, 1, 24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("side", ["left", "right"])
@pytest.mark.parametrize("match_nulls", [True, False])
def test_duplicate_keys_fan_out_and_null_matching_is_optional(table, side, match_nulls):
    left = table("a bigint", zip([1, 1, 2, None]))
    right = table("b bigint", zip([1, 1, 3, None]))
    assert_same_rows(
        inner_join(left, right, "a", "b", match_nulls, side),
        [(1, 1)] * 4 + [(None, None)] * match_nulls,
    )


def test_overlapping_column_names_get_suffixes(table):
    left = table("id bigint, name string", [(1, "l")])
    right = table("name string, id bigint", [("r", 1)])
    joined_row = inner_join(left, right, "id", "id", skewed="right").first()
    assert list(joined_row.asDict().items()) == [
        ("id_x", 1),
        ("name_x", "l"),
        ("name_y", "r"),
        ("id_y", 1),
    ]


def test_missing_join_key_raises_with_column_name(table):
    with pytest.raises(KeyError, match="owner"):
        inner_join(table("id bigint"), table("id bigint"), "id", "owner")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [True, False])
def test_salted_join_matches_plain_join(table, skewed, as_if_large, how, match_nulls):
    lookup_df = table(
        "partner bigint, note string",
        [(7, "a"), (7, "b"), (None, "c"), (4, "d"), (-1, "e")],
    )
    expected_df = skewed.join(
        lookup_df, F.expr("key <=> partner" if match_nulls else "key = partner"), how
    )
    assert_same_rows(
        balanced_join(skewed, lookup_df, "key", "partner", how, match_nulls),
        expected_df,
    )


def test_salted_join_matches_string_keys_to_numeric_keys(table, skewed, as_if_large):
    joined_df = balanced_join(
        skewed, table("partner string", zip(["7", "about 7"])), "key", "partner"
    )
    assert_same_rows(joined_df, [(7, "7")] * 2001)


def test_hot_key_is_spread_across_partitions(spark, skewed, as_if_large, settings):
    settings({"spark.sql.shuffle.partitions": "24"})
    joined_df = balanced_join(skewed, spark.range(6000), "key", "id", "left")
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 6000 / 6


def test_join_with_empty_table_returns_no_rows(spark, skewed, as_if_large):
    assert (
        balanced_join(skewed.filter("key < 0"), spark.range(9), "key", "id").count()
        == 0
    )


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_string_keys_match_numeric_keys_by_value(table, kind):
    string_keys_df = table(
        "text string", zip(["7", "7.0", "007", "12345678", "unknown", None])
    )
    joined_df = inner_join(
        string_keys_df,
        table(f"number {kind}", zip([7, 12345678, None])),
        "text",
        "number",
    )
    assert_same_rows(
        joined_df,
        [("7", 7), ("7.0", 7), ("007", 7), ("12345678", 12345678), (None, None)],
    )


@pytest.mark.parametrize("hot", ["7L", "BIGINT(NULL)"])
def test_right_side_hot_key_is_spread_across_partitions(
    spark, as_if_large, settings, hot
):
    settings({"spark.sql.shuffle.partitions": "24"})
    unique_df = spark.range(0, 6000, 1, 24).selectExpr(f"IF(id = 7, {hot}, id) AS key")
    skewed_df = spark.range(0, 6000, 1, 24).selectExpr(
        f"IF(id % 3 = 1, {hot}, id) AS partner"
    )
    sizes = (
        inner_join(unique_df, skewed_df, "key", "partner")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in sizes) == 6000
        and max(row["count"] for row in sizes) < 6000 / 6
    )


def test_hot_key_on_both_sides_yields_each_pair_once(spark, as_if_large):
    left, right = (
        spark.range(0, 90, 1, 9).selectExpr(
            f"id AS {n}", f"IF(id % 3 = 0, 0, id) AS {n}_key"
        )
        for n in "ab"
    )
    assert_same_rows(
        balanced_join(left, right, "a_key", "b_key"),
        left.join(right, F.expr("a_key = b_key")),
    )
