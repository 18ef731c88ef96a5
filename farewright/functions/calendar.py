"""Extract the UTC date or month from a timestamp, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the timestamp's month in UTC, formatted as 'YYYY-MM'."""
    return F.substring_index(utc_day(timestamp).cast("string"), "-", 2)
