"""Tests that the train/test split has exact sizes, keeps all rows, is seeded and is independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from farewright.errors import BadInputError
from farewright.operators.split import split
from tests.support.compare import assert_same_rows, to_sorted_rows


@pytest.mark.parametrize(
    ("rows", "test_size", "held_out"),
    [(3, 0.2, 1), (10, 0.2, 2), (11, 0.2, 3), (9, 4, 4)],
)
def test_split_sizes_are_exact(spark, rows, test_size, held_out):
    result = split(spark.range(rows), test_size, seed=3)
    assert (result.train_rows, result.test_rows) == (
        result.train.count(),
        result.test.count(),
    )
    assert (result.train_rows, result.test_rows) == (rows - held_out, held_out)


@pytest.mark.parametrize(("rows", "test_size"), [(0, 0.2), (1, 0.2), (3, 0.9), (3, 3)])
def test_empty_train_or_test_set_raises(spark, rows, test_size):
    with pytest.raises(BadInputError, match="empty"):
        split(spark.range(rows), test_size, seed=3)


@pytest.mark.parametrize("test_size", [0, 0.0, 1.0, -2, 2.5])
def test_invalid_test_size_raises(spark, test_size):
    with pytest.raises(ValueError, match="test_size"):
        split(spark.range(9), test_size, seed=3)


def test_split_depends_only_on_data_and_seed(spark):
    df = spark.range(9000).selectExpr(
        "id % 4000 AS a", "IF(id % 5 = 0, NULL, id % 2) AS b"
    )
    split_df = split(df, 0.2, seed=3).rows
    assert_same_rows(split_df.drop("side"), df)
    assert_same_rows(
        split(df.repartition(5).sortWithinPartitions(F.desc("a")), 0.2, seed=3).rows,
        split_df,
    )
    assert to_sorted_rows(split(df, 0.2, seed=4).rows) != to_sorted_rows(split_df)


def test_split_distinguishes_rows_by_null_position(table):
    assert (
        split(
            table("a bigint, b bigint", [(1, None), (None, 1)]), 1, seed=3
        ).test.count()
        == 1
    )


def test_heavily_duplicated_rows_are_split_across_train_and_test(spark):
    result = split(
        spark.range(750_003).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS a"),
        0.2,
        seed=3,
    )
    counts = {
        (is_hot, side): n
        for is_hot, side, n in result.rows.groupBy(F.col("a") < 0, "side")
        .count()
        .collect()
    }
    assert counts[True, "test"] + counts[True, "train"] == 250_001
    assert counts[True, "test"] + counts[False, "test"] == 150_001
    assert counts[True, "test"] == pytest.approx(50_000, rel=0.02)
