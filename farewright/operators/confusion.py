"""Confusion matrices and classification metrics for any two label columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions.sql import column
from farewright.operators.columns import complete_rows, require_columns
from farewright.operators.sizes import estimate_partition_count
from farewright.sources.scratch import materialize, materialize_with_totals

_LABELS_PER_BLOCK = 1000


def count_pairs(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Return the `pair_count` of each observed (`actual`, `predicted`) pair, excluding rows missing either label."""
    require_columns(df, [actual, predicted])
    pairs = complete_rows(
        df.select(column(actual).alias("actual"), column(predicted).alias("predicted"))
    )
    return pairs.groupBy("actual", "predicted").agg(F.count("*").alias("pair_count"))


def confusion_matrix(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Return one row per combination of observed actual and predicted labels, with a count of 0 for absent pairs."""
    counts, totals = materialize_with_totals(
        count_pairs(df, actual, predicted), n="approx_count_distinct(predicted)"
    )
    # Hash the predicted labels into blocks to distribute the cross join, however many classes there are.
    num_blocks = totals.n // _LABELS_PER_BLOCK + 1
    counts = counts.coalesce(max(estimate_partition_count(counts), num_blocks))
    actual_df = (
        counts.select("actual")
        .distinct()
        .withColumn("block", F.expr(f"explode(sequence(0, {num_blocks - 1}))"))
    )
    predicted_df = (
        counts.select("predicted")
        .distinct()
        .withColumn("block", F.pmod(F.hash("predicted"), num_blocks))
    )
    matrix_df = actual_df.join(predicted_df, "block").join(
        counts, ["actual", "predicted"], "left"
    )
    return matrix_df.select(
        "actual", "predicted", F.coalesce("pair_count", F.lit(0)).alias("pair_count")
    )


def pivot_confusion_matrix(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Return one row per actual label and one count column per predicted label, both in ascending order.

    `spark.sql.pivotMaxValues` limits the number of columns; increase it to allow more labels.
    """
    counts = materialize(count_pairs(df, actual, predicted))
    pivoted_df = counts.groupBy("actual").pivot("predicted").sum("pair_count")
    count_cols = (
        F.coalesce(column(name), F.lit(0)).alias(name)
        for name in pivoted_df.columns[1:]
    )
    return pivoted_df.select("actual", *count_cols).orderBy("actual")


def compute_class_metrics(counts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per label from pair counts. A metric is null if its denominator is 0."""
    stacked_df = counts.selectExpr(
        """stack(2, actual, pair_count, 0L, IF(actual = predicted, pair_count, 0L),
                    predicted, 0L, pair_count, 0L) AS (label, actual_count, predicted_count, correct_count)"""
    )
    totals_df = stacked_df.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in stacked_df.columns[1:])
    )
    return totals_df.selectExpr(
        "*",
        "try_divide(correct_count, predicted_count) AS precision",
        "try_divide(correct_count, actual_count) AS recall",
        "try_divide(2 * correct_count, actual_count + predicted_count) AS f1",
    )
