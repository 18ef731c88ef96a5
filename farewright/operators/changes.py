"""Change data capture: apply late, duplicate or out-of-order row updates.

An update is a full row with its key, `updated_at`, a unique `update_id`, and `withdrawn`. For each key,
the update with the latest timestamp is applied. Null timestamps sort first, and the highest id breaks ties.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions.sql import quoted
from farewright.operators.joins import balanced_join

UPDATE_ORDER = ("updated_at", "update_id")
WITHDRAWN = "withdrawn"


def to_initial_state(df: DataFrame) -> DataFrame:
    """Add default update metadata columns to rows that have never been updated."""
    return df.selectExpr(
        "*",
        "TIMESTAMP(NULL) AS updated_at",
        "BIGINT(NULL) AS update_id",
        f"false AS {WITHDRAWN}",
    )


def last_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each non-null key. Partial aggregation deduplicates before the shuffle."""
    payload_cols = [
        quoted(name) for name in updates.columns if name not in (key, *UPDATE_ORDER)
    ]
    latest_update = F.max(F.struct(*UPDATE_ORDER, *payload_cols)).alias("last")
    latest_df = (
        updates.filter(f"{quoted(key)} IS NOT NULL")
        .groupBy(quoted(key))
        .agg(latest_update)
    )
    return latest_df.select(quoted(key), "last.*").select(*map(quoted, updates.columns))


def filter_newer_updates(updates: DataFrame, state: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each key, unless the state already holds the same or a newer version."""
    applied = semi_join(
        state.filter("update_id IS NOT NULL").select(quoted(key), *UPDATE_ORDER),
        key,
        updates,
        key,
    )
    version = f"struct({', '.join(UPDATE_ORDER)})"
    applied = applied.selectExpr(f"{quoted(key)} AS _key", f"{version} AS _stamp")
    return last_updates(updates, key).join(
        applied, F.expr(f"{quoted(key)} = _key AND {version} <= _stamp"), "left_anti"
    )


def apply_updates(state: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert the latest update for each key, replacing all rows with that key. Updates must be newer than the state.

    Withdrawals stay in the state as tombstones, so they take precedence over older updates that arrive late.
    """
    return anti_join(state, key, updates, key).unionByName(last_updates(updates, key))


def filter_active_rows(state: DataFrame) -> DataFrame:
    """Return the rows that are not withdrawn."""
    return state.filter(f"NOT ({WITHDRAWN} <=> true)")


def semi_join(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Return the rows whose join key has a match in `other`."""
    return balanced_join(
        df,
        other.selectExpr(f"{quoted(other_key)} AS _key").distinct(),
        key,
        "_key",
        "left_semi",
    )


def anti_join(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Return the rows whose join key is null or has no match in `other`."""
    return balanced_join(
        df,
        other.selectExpr(f"{quoted(other_key)} AS _key").distinct(),
        key,
        "_key",
        "left_anti",
    )
