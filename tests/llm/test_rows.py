"""Tests for joining group-level columns back to rows without partition skew."""

from collections import Counter

from pyspark.sql import functions as F

from farewright.llm.rows import join_group_columns


def test_skewed_null_key_bypasses_shuffle(spark, as_if_large):
    df = spark.range(0, 6000, 1, 8).selectExpr("IF(id % 3 = 0, NULL, id DIV 4) AS key")
    group_counts = df.groupBy("key").count()
    joined_rows = (
        join_group_columns(df, group_counts, ["key"], "count")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected_counts = Counter(row.key for row in joined_rows)
    assert len(joined_rows) == 6000 and all(
        row["count"] == expected_counts[row.key] for row in joined_rows
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 750
