"""SQL fragment builders for expression lists too wide to build one Column call at a time."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quoted(name))


def as_double(name: str) -> str:
    """Return SQL that casts a numeric or boolean column to double; booleans become 0 or 1."""
    return f"CAST({quoted(name)} AS DOUBLE)"


def number(value: float) -> str:
    """Format a Python number as a SQL literal without losing precision."""
    return f"({value}L)" if isinstance(value, int) else f"DOUBLE('{float(value)!r}')"


def is_finite(expression: str) -> str:
    """Return a predicate that is true unless the double is null, NaN or infinite. Spark orders NaN above infinity."""
    return f"coalesce(abs({expression}) < DOUBLE('inf'), false)"
