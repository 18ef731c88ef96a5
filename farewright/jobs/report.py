"""The reporting job: write versioned tables for two capacity charts and a confusion matrix."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from farewright.jobs.prepare import CLEAN_SHUTTLES
from farewright.jobs.workspace import Workspace
from farewright.operators.confusion import confusion_matrix
from farewright.operators.means import build_bar_series, group_means
from farewright.session import run_concurrently
from farewright.sources.versions import new_version

GROUP_MEANS = "group_means"
CAPACITY_BY_TYPE = "capacity_by_type"
CONFUSION_MATRIX = "confusion_matrix"
REPORTS = (GROUP_MEANS, CAPACITY_BY_TYPE, CONFUSION_MATRIX)


def run_report(
    workspace: Workspace,
    label_pairs: DataFrame | None,
    version: str | None = None,
    reuse: Collection[str] = (),
) -> str:
    """Save the reports, except those in `reuse`, under one new version, and return its name.

    The confusion matrix is computed from the `actual` and `predicted` columns of `label_pairs`, and is skipped
    if `label_pairs` is None.
    """
    version = version or new_version(
        name for report in REPORTS for name in workspace.report(report).root.names()
    )

    def save_shuttle_reports() -> None:
        means_store = workspace.report(GROUP_MEANS)
        if GROUP_MEANS not in reuse:
            means_store.save(
                group_means(workspace.read(CLEAN_SHUTTLES), "shuttle_type").orderBy(
                    "shuttle_type"
                ),
                version,
            )
        if CAPACITY_BY_TYPE not in reuse:
            saved_means = means_store.load(None if GROUP_MEANS in reuse else version)
            bar_series = build_bar_series(
                saved_means, "shuttle_type", "passenger_capacity"
            )
            workspace.report(CAPACITY_BY_TYPE).save(bar_series, version)

    def save_confusion_matrix() -> None:
        if CONFUSION_MATRIX not in reuse and label_pairs is not None:
            workspace.report(CONFUSION_MATRIX).save(
                confusion_matrix(label_pairs), version
            )

    run_concurrently(workspace.spark, save_shuttle_reports, save_confusion_matrix)
    return version
