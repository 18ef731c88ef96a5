"""Report which pipeline outputs are stored in a workspace."""

from functools import partial

from pyspark.sql import DataFrame

from farewright.errors import NotStoredError
from farewright.jobs.prepare import TABLES
from farewright.jobs.run import MODEL, versioned_outputs
from farewright.jobs.workspace import Workspace
from farewright.session import run_concurrently
from farewright.sources.tables import create_small_table


def describe_outputs(workspace: Workspace) -> DataFrame:
    """Return one row per output with its row or model term count as `entry_count` (null if it can't be loaded)
    and, for the model and the reports, the number of `finished_versions`."""
    version_counts = {
        name: len(store.versions())
        for name, store in versioned_outputs(workspace).items()
    }
    names = [*TABLES, *version_counts]
    entry_counts = run_concurrently(
        workspace.spark, *(partial(_count_entries, workspace, name) for name in names)
    )
    rows = zip(names, entry_counts, map(version_counts.get, names))
    return create_small_table(
        workspace.spark,
        rows,
        "output_name string, entry_count bigint, finished_versions int",
    )


def _count_entries(workspace: Workspace, name: str) -> int | None:
    try:
        if name == MODEL:
            return len(workspace.models().load().terms())
        return (
            workspace.read(name) if name in TABLES else workspace.report(name).load()
        ).count()
    except NotStoredError:
        return None
