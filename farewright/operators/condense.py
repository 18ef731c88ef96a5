"""Pre-aggregated (condensed) tables, where each row summarises many rows that differ in one numeric column.

Each row holds that column's mean and variance, and the row count. These are sufficient statistics for means,
covariances and least squares, which give the same results on the pre-aggregated table as on the full one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions.sql import as_double, quoted
from farewright.operators.columns import select_columns
from farewright.operators.joins import balanced_join

WEIGHT = "_weight"


def variance_name(name: str) -> str:
    """Return the name of the column holding the population variance of `name` for each pre-aggregated row."""
    return f"_variance_{name}"


def get_weight_expr(df: DataFrame) -> str:
    """Return SQL for the row weight, which is 1 unless `df` is pre-aggregated or weighted."""
    return WEIGHT if WEIGHT in df.columns else "1L"


def select_with_weights(df: DataFrame, names: list[str]) -> DataFrame:
    """Select the named columns, along with the weight and variance columns if present."""
    stats_cols = [
        name for name in [WEIGHT, *map(variance_name, names)] if name in df.columns
    ]
    return select_columns(df, [*names, *stats_cols])


def aggregate_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the mean, variance and row count per key. Partial aggregation reduces hot keys before the shuffle."""
    value = as_double(value_col)
    # Summing equal values can introduce rounding error, which would make a constant column appear to vary.
    is_constant = f"min({value}) = max({value})"
    return df.groupBy(quoted(key)).agg(
        F.expr(f"IF({is_constant}, min({value}), avg({value}))").alias(value_col),
        F.expr(f"IF({is_constant}, 0D, var_pop({value}))").alias(
            variance_name(value_col)
        ),
        F.count("*").alias(WEIGHT),
    )


def compute_weighted_means(
    df: DataFrame, group_cols: list[str], value_cols: list[str]
) -> DataFrame:
    """Compute the total weight and each value column's weighted mean per group. Any null makes that mean NaN."""
    weight = get_weight_expr(df)
    means = (
        f"sum({weight} * coalesce({as_double(name)}, DOUBLE('nan'))) / sum({weight}) AS {quoted(name)}"
        for name in value_cols
    )
    return df.groupBy(*map(quoted, group_cols)).agg(
        *map(F.expr, means), F.expr(f"sum({weight}) AS {WEIGHT}")
    )


def normalise_weights(df: DataFrame, group_col: str) -> DataFrame:
    """Scale the weights to sum to 1 within each non-null group."""
    weight = get_weight_expr(df)
    totals_df = df.groupBy(F.expr(f"{quoted(group_col)} AS _key")).agg(
        F.expr(f"sum({weight}) AS _total")
    )
    scaled_df = balanced_join(df, totals_df, group_col, "_key").withColumn(
        WEIGHT, F.expr(f"{weight} / _total")
    )
    return scaled_df.drop(*totals_df.columns)
