"""Predefined analyses. Each takes `(spark, data_dir)` and returns a DataFrame; `data_dir` holds the market tables.

Plans that write data use scratch space; `farewright.jobs` and `farewright.streaming` do the same work in
user-specified directories. The `*_sql` modules provide DuckDB SQL reference queries for the tests.
"""
