"""Shared test helpers: row comparisons, file and dataset builders, and reference implementations."""
