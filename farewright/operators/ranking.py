"""Exact global ranks and running totals without a single-partition sort."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewright.errors import BadInputError
from farewright.functions.sql import number, quoted
from farewright.operators.sizes import estimate_partition_count
from farewright.sources.scratch import materialize

_BINS = 4096


class KeyRange(NamedTuple):
    """A contiguous range of rows in key order, with the min and max of each key column."""

    lows: tuple
    highs: tuple
    rows: int


def find_keys_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Sequence[int]],
    bins: int = _BINS,
    known: KeyRange | None = None,
) -> tuple[int, list[tuple]]:
    """Return the row count n and the exact keys at the ascending, 1-based ranks `get_ranks(n)`.

    Each pass builds a histogram around each target rank and narrows the search to one bin, so no input rows
    are shuffled and about `bins` counts per rank are collected. A trillion rows take about five passes, so
    use a narrow, cached DataFrame. Keys must be finite, non-null numbers. Empty input returns no keys.
    Pass the key bounds and exact row count as `known` to skip the first pass.
    """
    names = [f"k{index}" for index in range(len(columns))]
    keys_df = df.selectExpr(
        *(f"{quoted(source)} AS {name}" for source, name in zip(columns, names))
    )
    bounds_exprs = [
        f"struct({', '.join(f'{agg}({name})' for name in names)})"
        for agg in ("min", "max")
    ]
    lows, highs, count = known or keys_df.selectExpr(*bounds_exprs, "count(*)").first()
    if count == 0:
        return 0, []
    if not all(math.isfinite(high - low) for low, high in zip(lows, highs)):
        raise BadInputError(
            f"Can't rank infinite or NaN values of {', '.join(columns)}"
        )

    searches = [
        (KeyRange(tuple(lows), tuple(highs), count), rank) for rank in get_ranks(count)
    ]
    while unresolved := sorted(
        {key_range for key_range, _ in searches if key_range.lows != key_range.highs}
    ):
        branches = " ".join(
            _assign_bins(index, key_range, names, bins)
            for index, key_range in enumerate(unresolved)
        )
        binned_df = keys_df.selectExpr("*", f"CASE {branches} END AS bin").filter(
            "bin IS NOT NULL"
        )
        histogram_df = binned_df.groupBy("bin").agg(
            *map(F.expr, bounds_exprs), F.count("*")
        )
        subranges = {key_range: [] for key_range in unresolved}
        for bin_id, lows, highs, bin_rows in histogram_df.collect():
            subranges[unresolved[bin_id[0]]].append(
                KeyRange(tuple(lows), tuple(highs), bin_rows)
            )
        searches = [
            _find_range_for_rank(subranges.get(key_range, [key_range]), rank)
            for key_range, rank in searches
        ]
    return count, [key_range.lows for key_range, _ in searches]


def _assign_bins(index: int, key_range: KeyRange, names: list[str], bins: int) -> str:
    """Build a CASE branch that bins a range by its first non-constant column, or by full key once it is small."""
    bounds = list(zip(names, key_range.lows, key_range.highs))
    in_range = " AND ".join(
        f"{name} BETWEEN {number(low)} AND {number(high)}" for name, low, high in bounds
    )
    name, low, high = next(bound for bound in bounds if bound[1] != bound[2])
    if isinstance(low, int):
        bin_expr = f"shiftright(BIGINT({name}), {((high - low) // bins).bit_length()})"
    else:
        bin_expr = (
            f"floor((DOUBLE({name}) - {number(low)}) / {number(high - low)} * {bins})"
        )
    full_key_expr = f"IF({key_range.rows <= bins}, struct({', '.join(names)}), NULL)"
    return f"WHEN {in_range} THEN struct({index}, {bin_expr}, {full_key_expr})"


def _find_range_for_rank(key_ranges: list[KeyRange], rank: int) -> tuple[KeyRange, int]:
    for key_range in sorted(key_ranges):
        if rank <= key_range.rows:
            return key_range, rank
        rank -= key_range.rows
    raise ValueError("A rank lies beyond the last row")


class RunningTotal(NamedTuple):
    """A cumulative sum of `amount` within each `by` group, including the current row and its ties."""

    name: str
    amount: Column
    by: Sequence[str] = ()


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], *totals: RunningTotal
) -> DataFrame:
    """Add three columns per running total, in ascending `order_by` order: `name` (the cumulative sum),
    `name_before` (excluding the current row and its ties) and `name_total` (the group total).

    Rows are range-partitioned on `order_by`. Each partition is summed independently, then offset by the
    totals of the preceding partitions. Ties share a partition, so pre-aggregate repeated values. The `by`
    columns must not be null.
    """
    order_by = [quoted(name) for name in order_by]
    # Range boundaries come from sampling, so materialize to give both downstream plans the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    result_df = partitioned_df
    for name, amount, by in totals:
        group_window = Window.partitionBy(*by or [F.lit(0)])
        offsets_df = (
            partitioned_df.groupBy(*by, "_range")
            .agg(F.sum(amount).alias("_sum"))
            .select(
                *by,
                "_range",
                (
                    F.sum("_sum").over(group_window.orderBy("_range")) - F.col("_sum")
                ).alias("_shift"),
                F.sum("_sum").over(group_window).alias(f"{name}_total"),
            )
        )
        local_sums = {
            name: F.sum(amount).over(
                Window.partitionBy(*by, "_range").orderBy(*order_by)
            ),
            "_tied": F.sum(amount).over(Window.partitionBy(*by, "_range", *order_by)),
        }
        running_total = F.col(name) + F.col("_shift")
        result_df = (
            result_df.withColumns(local_sums)
            .join(offsets_df, [*by, "_range"])
            .withColumns(
                {name: running_total, f"{name}_before": running_total - F.col("_tied")}
            )
            .drop("_shift", "_tied")
        )
    return result_df.drop("_range")


def with_row_number(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a 1-based row number in ascending order of a unique key, scaling parallelism with the input size."""
    # The size estimate for an aggregate of a large table is only accurate once it is materialized.
    df = materialize(df) if estimate_partition_count(df) > 1 else df
    if estimate_partition_count(df) == 1:
        window = Window.partitionBy(F.lit(0)).orderBy(quoted(key))
        return df.coalesce(1).withColumn(
            name, F.row_number().over(window).cast("bigint")
        )
    return with_running_totals(df, [key], RunningTotal(name, F.lit(1))).drop(
        f"{name}_before", f"{name}_total"
    )


def with_asof_value(
    df: DataFrame, asof_key: Column, lookup: Mapping[int, str], name: str
) -> DataFrame:
    """Add the value of the last `lookup` entry starting at or before each row's `asof_key`, or null if none does.

    This is a shuffle-free as-of join using binary search. `lookup` must be small enough to inline in the plan.
    """
    starts = F.from_json(F.lit(json.dumps(sorted(lookup))), "array<bigint>")
    values = F.from_json(
        F.lit(json.dumps([lookup[start] for start in sorted(lookup)])), "array<string>"
    )
    strides = F.lit(
        [2**power for power in reversed(range(len(lookup).bit_length()))]
    ).cast("array<int>")

    # Search in a single F.aggregate call; the optimizer would expand chained column expressions exponentially.
    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(starts, index + stride) <= asof_key, index + stride
        ).otherwise(index)

    return df.withColumn(name, F.get(values, F.aggregate(strides, F.lit(-1), advance)))
