"""Readers and writers for raw CSV files, workbooks, Parquet tables, and versioned models and reports."""
