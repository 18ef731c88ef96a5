"""Batch jobs that read stored input and write tables, models and reports to a workspace."""
