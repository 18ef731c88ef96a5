"""Equi-joins that handle key skew by broadcasting or salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from farewright.functions.sql import column
from farewright.functions.text import parse_number, parse_whole_number
from farewright.operators.columns import require_columns, select_columns
from farewright.operators.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
    estimate_partition_count,
)
from farewright.sources.tables import create_small_table

# Left and right suffixes for column names that appear on both sides of a join.
SUFFIXES = ("_x", "_y")

_SAMPLED_KEYS_PER_PARTITION = 500
_BYTES_PER_KEY = 4
_MIN_SAMPLE_FRACTION = 1e-4


def inner_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    match_nulls: bool = True,
    skewed: str = "left",
) -> DataFrame:
    """Inner join two DataFrames, returning the left columns followed by the right, including both join keys.

    Colliding column names get the suffixes `_x` and `_y`. Null keys match each other unless `match_nulls` is
    False. `skewed` is the side, "left" or "right", that has many rows per key and is never broadcast.
    """
    if skewed not in ("left", "right"):
        raise ValueError(f"skewed must be 'left' or 'right', not {skewed!r}")
    require_columns(left, [left_on], "The left table")
    require_columns(right, [right_on], "The right table")
    left_names, right_names = resolve_column_collisions(left.columns, right.columns)
    sides = [
        (left.toDF(*left_names.values()), left_names[left_on]),
        (right.toDF(*right_names.values()), right_names[right_on]),
    ]
    (many, many_key), (few, few_key) = sides if skewed == "left" else reversed(sides)
    joined_df = balanced_join(many, few, many_key, few_key, match_nulls=match_nulls)
    return select_columns(joined_df, [*left_names.values(), *right_names.values()])


def resolve_column_collisions(
    left: list[str], right: list[str]
) -> tuple[dict[str, str], dict[str, str]]:
    """Return a mapping of input to output column names for each side of a join."""
    collisions = set(map(str.lower, left)) & set(map(str.lower, right))
    left_suffix, right_suffix = SUFFIXES
    return (
        {
            name: name + left_suffix if name.lower() in collisions else name
            for name in left
        },
        {
            name: name + right_suffix if name.lower() in collisions else name
            for name in right
        },
    )


def balanced_join(
    many: DataFrame,
    few: DataFrame,
    many_key: str,
    few_key: str,
    how: str = "inner",
    match_nulls: bool = False,
    many_source: tuple[DataFrame, str] | None = None,
    few_source: tuple[DataFrame, str] | None = None,
    few_is_even: bool = False,
) -> DataFrame:
    """Join a DataFrame with many rows per key to one that typically has few. Column names must not overlap.

    `how` is "inner", "left", "left_semi" or "left_anti". `few` is broadcast if it fits the broadcast threshold.
    Otherwise, sampling detects hot keys that would overload a shuffle partition (on both sides for inner joins).
    Those keys are salted, and only their matching rows are replicated per salt. Sampling affects only the
    partitioning, never the result. Skew in streaming inputs is left to adaptive query execution.

    If a side is expensive to compute, pass the DataFrame and column its keys come from as its source, to size
    and sample that instead. Set `few_is_even` to skip sampling `few` when it is already grouped by its key.

    String keys match numeric keys by value: `7`, `7.0` and `007` all match 7; non-numeric strings never match.
    """
    many_type = many.schema[many_key].dataType
    few_type = few.schema[few_key].dataType
    many_expr = _coerce_join_key(many, many_key, few_type)
    few_expr = _coerce_join_key(few, few_key, many_type)
    condition = many_expr.eqNullSafe(few_expr) if match_nulls else many_expr == few_expr
    if match_nulls and many_type != few_type:
        condition &= column(many_key).isNull() == column(few_key).isNull()
    if fits_broadcast(few):
        return many.join(F.broadcast(few), condition, how)

    (many_source, many_name), (few_source, few_name) = many_source or (
        many,
        many_key,
    ), few_source or (few, few_key)
    many_keys = many_source.select(
        _coerce_join_key(many_source, many_name, few_type).alias("_hot_key")
    )
    few_keys = few_source.select(
        _coerce_join_key(few_source, few_name, many_type).try_cast(
            many_keys.schema[0].dataType
        )
    )
    many_salt_counts = _estimate_salt_counts(many_source, many_keys)
    few_salt_counts = (
        _estimate_salt_counts(few_source, few_keys)
        if how == "inner" and not few_is_even
        else {}
    )
    if not many_salt_counts and not few_salt_counts:
        return many.join(few, condition, how)

    # Each hot key gets a 2D grid of salts. A `many` row is replicated over one grid column, a `few` row over one grid row.
    schema = (
        StructType(many_keys.schema.fields)
        .add("_across", IntegerType())
        .add("_down", IntegerType())
    )
    grids = [
        (key, many_salt_counts.get(key, 1), few_salt_counts.get(key, 1))
        for key in many_salt_counts | few_salt_counts
    ]
    grids = F.broadcast(
        create_small_table(many.sparkSession, grids, schema.toNullable())
    )
    width = F.coalesce("_across", F.lit(1))
    height = F.coalesce("_down", F.lit(1))

    def add_salt(
        df: DataFrame, join_key: Column, salt_col: str, salt_expr: Column
    ) -> DataFrame:
        with_grid_df = df.join(grids, join_key.eqNullSafe(F.col("_hot_key")), "left")
        return with_grid_df.withColumn(salt_col, salt_expr).drop(*grids.columns)

    # Salting by source partition ID spreads even identical rows and is deterministic across task retries.
    partition_id = F.spark_partition_id()
    max_salt = width * height - 1
    many_salt = (
        F.explode(F.sequence(partition_id % width, max_salt, width))
        if few_salt_counts
        else partition_id % width
    )
    few_salt = F.explode(
        F.sequence(
            partition_id % height * width, (partition_id % height + 1) * width - 1
        )
    )
    salted_many = add_salt(many, many_expr, "_slice", many_salt)
    salted_few = add_salt(few, few_expr, "_copy", few_salt)
    return salted_many.join(
        salted_few, condition & (F.col("_slice") == F.col("_copy")), how
    ).drop("_slice", "_copy")


def _coerce_join_key(df: DataFrame, key: str, other_type: DataType) -> Column:
    """Coerce a string join key for comparison with `other_type`, leaving non-string keys unchanged."""
    if df.schema[key].dataType != StringType() or other_type == StringType():
        return column(key)
    if isinstance(other_type, NumericType):
        return (
            parse_whole_number if isinstance(other_type, IntegralType) else parse_number
        )(column(key))
    return column(key).try_cast(other_type)


def _estimate_salt_counts(df: DataFrame, keys_df: DataFrame) -> dict:
    """Estimate the number of salts for each key with more rows than half an average shuffle partition.

    The number of hot keys is at most twice the number of shuffle partitions, regardless of table size.
    """
    if df.isStreaming or estimate_partition_count(df) == 1:
        return {}
    max_hot_keys = 2 * get_shuffle_partitions(df)
    target_sample_bytes = _SAMPLED_KEYS_PER_PARTITION * max_hot_keys * _BYTES_PER_KEY
    fraction = min(
        max(
            target_sample_bytes / (estimate_size_bytes(keys_df) + 1),
            _MIN_SAMPLE_FRACTION,
        ),
        1.0,
    )
    sample_df = keys_df.toDF("key").sample(fraction, seed=0)
    counts_df = sample_df.rollup("key").agg(
        F.count("*").alias("rows"), F.grouping_id().alias("is_total")
    )
    total, *top_keys = counts_df.orderBy(F.desc("is_total"), F.desc("rows")).take(
        max_hot_keys + 1
    ) or [None]
    # Exclude NaN: it is not equal to itself as a dict key, so it could end up with two salt grids.
    hot_keys = (
        row
        for row in top_keys
        if row.rows * max_hot_keys > total.rows and row.key == row.key
    )
    return {row.key: 2 * max_hot_keys * row.rows // total.rows for row in hot_keys}
