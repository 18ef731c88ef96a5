"""Helpers for comparing tables regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(
    table: DataFrame | pa.Table | pd.DataFrame | Iterable,
) -> list[tuple]:
    """Return the rows as sorted tuples, rounding floats in the sort key to ignore floating-point noise."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert df.schema.names == expected.schema.names
    assert_same_rows(df, expected)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value is None)
        for value in row
    ]
