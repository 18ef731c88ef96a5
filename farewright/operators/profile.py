"""Column and join key profiling, using aggregations that never shuffle all rows of a hot value to one task."""

import math
from collections.abc import Iterable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from farewright.functions.missing import all_present, is_floating
from farewright.functions.sql import column, is_finite, quoted
from farewright.operators.columns import require_columns
from farewright.operators.sizes import get_shuffle_partitions, estimate_partition_count
from farewright.sources.tables import create_small_table

# Per-task memory budget for counting distinct values; each value costs a fixed entry overhead plus its length.
_TASK_BYTES = 64 * 2**20
_ENTRY_BYTES = 100
_SAMPLED_ROWS = 50_000
_HOT_VALUE_SAMPLE_THRESHOLD = 25
# Types, besides plain strings, for which equal values are guaranteed to have equal hashes.
_HASHED_BY_VALUE = (NumericType, BinaryType, DateType, TimestampType, TimestampNTZType)


def union_tables(label: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, prepending a `label` column that holds the source table's name."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label), "*") for name, df in tables.items()),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, missing count, exact distinct count, min, max and mean.

    Min, max and mean cover the finite values of numeric and boolean columns. Low-cardinality columns are
    profiled together in one scan. Each high-cardinality column is repartitioned so that per-task memory
    doesn't grow with the table. Sampling affects only the execution plan, never the result.
    """
    high_cardinality = _find_high_cardinality_columns(df)
    profiles = [
        _profile_high_cardinality_column(df, index, partitions, hot_hashes)
        for index, (partitions, hot_hashes) in high_cardinality.items()
    ]
    if low_cardinality := {
        index: field
        for index, field in enumerate(df.schema)
        if index not in high_cardinality
    }:
        profiles.append(_profile_low_cardinality_columns(df, low_cardinality))
    summary_df = reduce(DataFrame.union, profiles)
    return summary_df.select(
        F.lit(df.columns)[F.col("place")].alias("column_name"), *summary_df.columns[1:]
    )


def _find_high_cardinality_columns(df: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Map column index to (partition count, hot value hashes) for columns that don't fit the task memory budget."""
    stack_args = [
        f"{index}, xxhash64({_value(field)}), {_build_entry_size_expr(field)}"
        for index, field in enumerate(df.schema)
        if field.dataType == StringType()
        or isinstance(field.dataType, _HASHED_BY_VALUE)
    ]
    if not stack_args or estimate_partition_count(df) == 1:
        return {}
    fraction = min(_SAMPLED_ROWS / (df.count() + 1), 1.0)
    sample_df = df.sample(fraction, seed=0).selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, hash, bytes)"
    )
    # Values that occur once in the sample bound the expected number of unseen values in the rest of the table.
    sizes_df = (
        sample_df.groupBy(sample_df.columns)
        .count()
        .groupBy("place")
        .agg(
            (F.expr("sum(IF(count = 1, bytes, 0))") / fraction).alias("bytes"),
            F.expr(
                f"sort_array(collect_list(hash) FILTER (WHERE count >= {_HOT_VALUE_SAMPLE_THRESHOLD})) AS hot"
            ),
        )
    )
    sorted_sizes = sorted(sizes_df.collect(), key=lambda size: (size.bytes, size.place))
    return {
        size.place: (
            max(math.ceil(size.bytes / _TASK_BYTES), get_shuffle_partitions(df)),
            size.hot,
        )
        for size, cumulative_bytes in zip(
            sorted_sizes, accumulate(size.bytes for size in sorted_sizes)
        )
        if cumulative_bytes > _TASK_BYTES
    }


def _profile_low_cardinality_columns(
    df: DataFrame, fields: dict[int, StructField]
) -> DataFrame:
    """Profile columns in one scan by unpivoting them into one value column per data type and counting by value."""
    dtypes = dict.fromkeys(field.dataType for field in fields.values())
    value_cols = {f"slot{index}": dtype for index, dtype in enumerate(dtypes)}

    def build_stack_row(index: int, field: StructField) -> str:
        return ", ".join(
            [
                str(index),
                *(
                    _value(field) if dtype == field.dataType else "NULL"
                    for dtype in dtypes
                ),
            ]
        )

    stack_args = ", ".join(
        build_stack_row(index, field) for index, field in fields.items()
    )
    stacked_df = df.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (place, {', '.join(value_cols)})"
    )
    values_df = (
        stacked_df.groupBy(stacked_df.columns)
        .count()
        .selectExpr("place", "count", *_build_presence_and_numeric_exprs(value_cols))
    )
    zero_counts_df = create_small_table(
        df.sparkSession, [(index, 0, False, None) for index in fields], values_df.schema
    )
    return (
        values_df.union(zero_counts_df)
        .groupBy("place")
        .agg(*_build_profile_aggregates("count_if(present)"))
    )


def _profile_high_cardinality_column(
    df: DataFrame, index: int, partitions: int, hot_hashes: list[int]
) -> DataFrame:
    """Profile one column, repartitioning first because map-side aggregation would hold most values in memory.

    Hot values are salted by source partition ID, and only they need a second aggregation.
    """
    field = df.schema[index]
    is_hot = (
        f"xxhash64(value) IN ({', '.join(map(str, hot_hashes))})"
        if hot_hashes
        else "false"
    )
    column_df = df.selectExpr(f"{_value(field)} AS value")
    salted_df = column_df.selectExpr(
        "value", f"IF({is_hot}, spark_partition_id(), NULL) AS slice"
    )
    # Spark drops a constant salt from the grouping keys but not the partitioning, which would cause a second shuffle.
    partition_cols = salted_df.columns if hot_hashes else column_df.columns
    counts_df = (
        salted_df.repartition(partitions, *partition_cols)
        .groupBy(salted_df.columns)
        .count()
    )
    values_df = counts_df.selectExpr(
        "*", *_build_presence_and_numeric_exprs({"value": field.dataType})
    )
    distinct_count_expr = "count_if(present AND slice IS NULL) + count(DISTINCT IF(slice IS NULL, NULL, value))"
    return values_df.select(
        F.lit(index).alias("place"), *_build_profile_aggregates(distinct_count_expr)
    )


def _value(field: StructField) -> str:
    """Build a SQL expression for the column with NaN replaced by null."""
    return (
        f"nanvl({quoted(field.name)}, NULL)"
        if is_floating(field)
        else quoted(field.name)
    )


def _build_entry_size_expr(field: StructField) -> str:
    """Build a SQL expression that estimates the aggregation memory for one value, in bytes."""
    has_length = isinstance(field.dataType, (StringType, BinaryType))
    return f"{_ENTRY_BYTES}L" + (
        f" + coalesce(octet_length({quoted(field.name)}), 0)" if has_length else ""
    )


def _build_presence_and_numeric_exprs(value_cols: dict[str, DataType]) -> list[str]:
    """Build SQL for `present` (any value column is non-null) and `number` (the value, if a finite number or boolean)."""
    casts = [
        f"DOUBLE({name})"
        for name, dtype in value_cols.items()
        if isinstance(dtype, (NumericType, BooleanType))
    ]
    numeric_expr = f"coalesce({', '.join([*casts, 'DOUBLE(NULL)'])})"
    return [
        f"{' OR '.join(f'{name} IS NOT NULL' for name in value_cols)} AS present",
        f"IF({is_finite(numeric_expr)}, {numeric_expr}, NULL) AS number",
    ]


def _build_profile_aggregates(distinct_count_expr: str) -> list[Column]:
    """Build the aggregates that compute a column's profile from its value counts."""
    return [
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(present, 0, count)) AS missing_count"),
        F.expr(f"{distinct_count_expr} AS distinct_count"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
        F.expr(
            "try_divide(sum(number * count), sum(IF(number IS NULL, 0, count))) AS mean_value"
        ),
    ]


def audit_join_keys(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Return one row of inner join statistics without running the join. Null keys never match."""
    require_columns(left, [left_on], "The left table")
    require_columns(right, [right_on], "The right table")
    left_keys_df = left.selectExpr(f"{quoted(left_on)} AS key", "true AS is_left")
    keys_df = left_keys_df.union(right.selectExpr(quoted(right_on), "false"))
    counts_df = keys_df.groupBy("key").agg(
        F.expr("count_if(is_left) AS l"), F.expr("count_if(NOT is_left) AS r")
    )
    metric_exprs = {
        "left_rows": "sum(l)",
        "right_rows": "sum(r)",
        "left_null_keys": "sum(l) FILTER (WHERE key IS NULL)",
        "right_null_keys": "sum(r) FILTER (WHERE key IS NULL)",
        "left_unmatched": "sum(l) FILTER (WHERE key IS NOT NULL AND r = 0)",
        "right_unmatched": "sum(r) FILTER (WHERE key IS NOT NULL AND l = 0)",
        "joined_rows": "sum(l * r) FILTER (WHERE key IS NOT NULL)",
        "largest_key_rows": "max(l * r) FILTER (WHERE key IS NOT NULL)",
    }
    return counts_df.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in metric_exprs.items())
    )


def count_by(df: DataFrame, keys: Iterable[str | Column], name: str) -> DataFrame:
    """Count the rows per key into a column called `name`."""
    return df.groupBy(
        *(column(key) if isinstance(key, str) else key for key in keys)
    ).agg(F.count("*").alias(name))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated non-null keys with their `row_count` and `distinct_rows` (1 for exact duplicates)."""
    require_columns(df, [key])
    counts_df = count_by(df.filter(column(key).isNotNull()), df.columns, "_copies")
    per_key_df = counts_df.groupBy(column(key)).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return per_key_df.filter("row_count > 1")


def get_missing_field_indices(
    fields: Iterable[StructField], start_index: int = 0
) -> Column:
    """Return an array column with the indices of the fields whose values are missing in each row."""
    indices = (
        F.when(~all_present([field]).eqNullSafe(True), index)
        for index, field in enumerate(fields, start_index)
    )
    return F.array_compact(F.array(*indices))
