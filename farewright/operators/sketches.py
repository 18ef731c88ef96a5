"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.functions.sql import column, quoted
from farewright.operators.columns import require_columns
from farewright.sources.tables import create_small_table


def approximate_quantiles(
    df: DataFrame,
    by: str,
    measure: str,
    quantiles: Sequence[float],
    rank_error: float = 5e-4,
) -> DataFrame:
    """Compute approximate quantiles, one row per group and `quantile`. Each result is an observed value whose
    rank is off by at most `rank_error` times `value_count`, the group's exact number of non-null values.
    """
    require_columns(df, [by, measure])
    sketch = F.percentile_approx(
        column(measure), list(quantiles), round(1 / rank_error)
    )
    grouped_df = df.groupBy(column(by)).agg(
        F.count(column(measure)).alias("value_count"), sketch.alias("_values")
    )
    exploded_df = grouped_df.select(
        "*", F.posexplode("_values").alias("_place", measure)
    )
    quantile = F.lit(list(quantiles))[F.col("_place")].alias("quantile")
    return exploded_df.select(column(by), quantile, "value_count", column(measure))


def approximate_distinct(name: str) -> Column:
    """Return a distinct count aggregate that is exact up to 16,384 values, with a 0.8% standard error above that.

    A theta sketch keeps the smallest hashes, so duplicates and row order don't affect the estimate.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(column(name), 14))


def find_heavy_hitters(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return each `key_value` making up at least `min_support` of non-null keys, with `row_count` and `total_rows`.

    A frequent-items sketch finds at most 2 / min_support candidates, and a second scan counts them exactly.
    Neither pass shuffles the raw keys.
    """
    require_columns(df, [key])
    keys_df = df.selectExpr(f"{quoted(key)} AS key_value").filter(
        "key_value IS NOT NULL"
    )
    candidates = keys_df.freqItems(["key_value"], min_support / 2).collect()[0][0]
    candidate_key = F.when(F.col("key_value").isin(candidates), F.col("key_value"))
    counts = dict(keys_df.groupBy(candidate_key).count().collect())
    total = sum(counts.values())
    heavy_hitters = [
        (value, count, total)
        for value, count in counts.items()
        if value is not None and count / total >= min_support
    ]
    key_type = keys_df.schema["key_value"].dataType.simpleString()
    return create_small_table(
        df.sparkSession,
        heavy_hitters,
        f"key_value {key_type}, row_count bigint, total_rows bigint",
    )
