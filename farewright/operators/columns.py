"""Projections and filters that validate column names before any Spark job starts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from farewright.errors import MissingColumnError
from farewright.functions.missing import all_present
from farewright.functions.sql import quoted


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise `MissingColumnError` listing any columns missing from `df`. Names are matched exactly."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise MissingColumnError(
            f"{table_name} lacks the required columns: {', '.join(missing_cols)}"
        )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns in the given order, ignoring duplicate names."""
    names = list(dict.fromkeys(names))
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, this raises if a column doesn't exist."""
    require_columns(df, names)
    return df.drop(*names)


def select_features(
    df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in `keep`, then the features in their given order, then the label."""
    return select_columns(df, [*keep, *features, label])


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Empty strings and infinities don't count as missing."""
    return df.filter(all_present(df.schema))
