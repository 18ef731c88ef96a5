"""DataFrame helpers shared by the corpus operators. They run no Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.functions.sql import column
from farewright.operators.columns import require_columns
from farewright.operators.sizes import fits_broadcast, get_shuffle_partitions

ID_ONLY = ("doc_id",)

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def pack_passthrough(df: DataFrame, keep: Sequence[str]) -> Column:
    """Pack the passthrough columns into a `carried` struct to avoid name collisions with intermediate columns."""
    require_columns(df, keep)
    return F.struct(*map(column, keep)).alias("carried")


def passthrough_hash() -> Column:
    """Hash passthrough columns of any type, for use as a sort tiebreaker that is deterministic across retries."""
    return F.xxhash64(F.col("carried").cast("string"))


def unpack_passthrough(df: DataFrame, **results: Column | str) -> DataFrame:
    """Select the passthrough columns followed by `results`, which replace passthrough columns of the same name."""
    passthrough_names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *(F.col("carried")[name].alias(name) for name in passthrough_names),
        *(
            (column(value) if isinstance(value, str) else value).alias(name)
            for name, value in results.items()
        ),
    )


def join_group_columns(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add the columns of `groups` to `df` with a null-safe, skew-aware inner join.

    `groups` has one row per join key, with that key's row count in `count_col`. It is broadcast if it fits Spark's
    threshold. Otherwise only the hot keys are broadcast, two per shuffle partition, and their rows bypass the
    shuffle; no remaining key can then fill more than half an average partition.
    """
    aliases = {key: f"group_{key}" for key in keys}
    groups = groups.withColumnsRenamed(aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    if fits_broadcast(groups):
        return df.join(F.broadcast(groups), join_condition).drop(*aliases.values())
    hot_groups = F.broadcast(
        groups.orderBy(F.desc(count_col), *aliases.values()).limit(
            2 * get_shuffle_partitions(df)
        )
    )
    shuffle_joined = df.join(hot_groups, join_condition, "left_anti").join(
        groups, join_condition
    )
    return (
        df.join(hot_groups, join_condition)
        .unionByName(shuffle_joined)
        .drop(*aliases.values())
    )
