"""Tests that days and months are computed in UTC regardless of the session time zone."""

from datetime import date

from farewright.functions.calendar import utc_day, utc_month


def test_day_and_month_roll_over_at_utc_midnight(table):
    new_year = 1_735_689_600_000_000
    df = table("micros bigint", zip([new_year, new_year - 1, -1, None])).selectExpr(
        "timestamp_micros(micros) AS t"
    )
    assert df.select(utc_day("t"), utc_month("t")).collect() == [
        (date(2025, 1, 1), "2025-01"),
        (date(2024, 12, 31), "2024-12"),
        (date(1969, 12, 31), "1969-12"),
        (None, None),
    ]
