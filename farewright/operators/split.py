"""A seeded train/test split with exact sizes that doesn't depend on row order or partitioning."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from farewright.errors import BadInputError
from farewright.functions.missing import is_floating
from farewright.functions.sql import number, quoted
from farewright.operators.ranking import KeyRange, find_keys_at_ranks
from farewright.operators.sizes import get_shuffle_partitions
from farewright.sources.scratch import materialize, materialize_with_totals

SPLIT_COLUMN = "side"

_DUPLICATES_PER_TASK = 100_000


@dataclass(frozen=True)
class Split:
    """All input rows, labeled 'train' or 'test' in the `side` column, and the row count of each set."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col(SPLIT_COLUMN) == "train").drop(SPLIT_COLUMN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col(SPLIT_COLUMN) == "test").drop(SPLIT_COLUMN)


def split(df: DataFrame, test_size: float, seed: int) -> Split:
    """Split into train and test sets. `test_size` is a fraction of the rows (rounded up) or an integer row count.

    Each row's values are hashed with the seed, and the rows with the lowest hashes form the test set.
    Duplicate rows are hashed independently, so no unique key is needed. Raises if either set would be empty.
    """
    if not (test_size > 0 and (isinstance(test_size, int) or test_size < 1)):
        raise ValueError(
            f"test_size must be a share between 0 and 1 or a row count, not {test_size!r}"
        )
    if SPLIT_COLUMN in df.columns:
        raise ValueError(f"The table has a column named {SPLIT_COLUMN} already")

    hashed_df, total_rows = _assign_split_hashes(df, seed)
    test_rows = (
        test_size if isinstance(test_size, int) else math.ceil(test_size * total_rows)
    )
    if not 0 < test_rows < total_rows:
        raise BadInputError(
            f"Holding out {test_rows} of {total_rows} rows leaves an empty train or test side"
        )
    hash_range = KeyRange((-(2**63), -(2**31)), (2**63 - 1, 2**31 - 1), total_rows)
    _, cutoffs = find_keys_at_ranks(
        hashed_df, ["_ticket", "_tie"], lambda _: [test_rows], known=hash_range
    )
    cutoff, tie_cutoff = map(number, cutoffs[0])
    split_expr = f"IF(_ticket < {cutoff} OR _ticket = {cutoff} AND _tie <= {tie_cutoff}, 'test', 'train') AS {SPLIT_COLUMN}"
    return Split(
        hashed_df.selectExpr(*map(quoted, df.columns), split_expr),
        total_rows - test_rows,
        test_rows,
    )


def _assign_split_hashes(df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Materialize the rows with a hash (`_ticket`) and a tiebreaker hash (`_tie`), and return them with their count.

    Duplicate rows are aggregated before the shuffle and exploded after it, each with its own index.
    Heavily duplicated rows are exploded in batches across tasks, so they never all land in one partition.
    """
    columns = [quoted(name) for name in df.columns]
    hash_args = ", ".join(
        [number(seed), *map(_build_hash_input_expr, df.schema), "_copy"]
    )

    def explode_and_hash(batches_df: DataFrame) -> DataFrame:
        copy_index_expr = f"explode(sequence(_first, least(_first + {_DUPLICATES_PER_TASK}, _copies) - 1)) AS _copy"
        hash_exprs = (f"xxhash64({hash_args}) AS _ticket", f"hash({hash_args}) AS _tie")
        return batches_df.selectExpr(*columns, "_copies", copy_index_expr).selectExpr(
            "*", *hash_exprs
        )

    counts_df = df.groupBy(*columns).agg(
        F.count("*").alias("_copies"), F.lit(0).alias("_first")
    )
    first_batches_df, totals = materialize_with_totals(
        explode_and_hash(counts_df),
        written="count(*)",
        rows="coalesce(sum(IF(_copy = 0, _copies, 0)), 0)",
    )
    if totals.written == totals.rows:
        return first_batches_df, totals.rows
    offsets_expr = f"explode(sequence({_DUPLICATES_PER_TASK}L, _copies - 1, {_DUPLICATES_PER_TASK})) AS _first"
    overflow_df = first_batches_df.filter(
        f"_copies > {_DUPLICATES_PER_TASK} AND _copy = 0"
    ).selectExpr("*", offsets_expr)
    return (
        first_batches_df.union(
            materialize(
                explode_and_hash(overflow_df.repartition(get_shuffle_partitions(df)))
            )
        ),
        totals.rows,
    )


def _build_hash_input_expr(field: StructField) -> str:
    """Build the SQL hash arguments for a field. Whole numbers hash the same in integral and floating-point columns.

    Spark's hash functions skip nulls, so each value is paired with a null indicator.
    """
    name = value_expr = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        value_expr = f"BIGINT({name})"
    elif is_floating(field):
        bigint_expr = f"try_cast({name} AS BIGINT)"
        value_expr = f"{bigint_expr}, IF({name} = {bigint_expr}, NULL, DOUBLE({name}))"
    return f"{value_expr}, isnull({name})"
