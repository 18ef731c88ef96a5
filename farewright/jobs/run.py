"""Orchestrate the prepare, train and report jobs, or a subset, as one versioned, resumable run."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farewright.jobs.delivery import Delivery
from farewright.jobs.prepare import TABLES, run_prepare
from farewright.jobs.report import REPORTS, run_report
from farewright.jobs.train import TrainingResult, run_train
from farewright.jobs.workspace import Workspace
from farewright.parameters import Parameters, load_parameters
from farewright.sources.versions import VersionedFolder, new_version

JOBS = ("prepare", "train", "report")
MODEL = "model"
OUTPUTS = {"prepare": TABLES, "train": (MODEL,), "report": REPORTS}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A run's output version, the outputs it reused, and its training result if the train job ran."""

    version: str
    reused: frozenset[str]
    training: TrainingResult | None


def jobs_from(start_job: str) -> Sequence[str]:
    """Return `start_job` and all subsequent jobs."""
    return JOBS[JOBS.index(start_job) :]


def run_jobs(
    workspace: Workspace,
    sources: Delivery | str | None = None,
    label_pairs: DataFrame | None = None,
    parameters: Parameters | None = None,
    jobs: Sequence[str] = JOBS,
    resume: bool = False,
    strict: bool = False,
    keep_columns: bool = False,
) -> Run:
    """Run the given jobs in pipeline order; each reads the stored upstream outputs. A failure aborts the run.

    If `sources` is a path, it is resolved with `Delivery.in_folder`. With `keep_columns`, the train/test split
    retains all columns of the model input.

    With `resume`, continue the last run instead of starting a new one: its completed outputs are reused and
    only the rest are computed. Outputs of older runs and partially written outputs don't count as completed.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(f"Unknown jobs {sorted(unknown)}; there are {', '.join(JOBS)}")
    parameters = parameters or load_parameters()
    reused = frozenset(
        output for job in jobs if resume for output in _finished_outputs(workspace, job)
    )
    pending = [
        job for job in JOBS if job in jobs and not reused.issuperset(OUTPUTS[job])
    ]
    if "prepare" in pending and sources is None:
        raise ValueError("The prepare job needs raw files")
    version = _start_run(workspace, jobs, reused, resume)

    training_result = None
    if "prepare" in pending:
        sources = (
            Delivery.in_folder(workspace.spark, sources)
            if isinstance(sources, str)
            else sources
        )
        run_prepare(workspace, sources, strict, version, reused)
    if "train" in pending:
        training_result = run_train(
            workspace, parameters, version=version, keep_columns=keep_columns
        )
    if "report" in pending:
        run_report(workspace, label_pairs, version, reused)
    logger.info(
        "Run %s is complete. Jobs run: %s", version, ", ".join(pending) or "none"
    )
    return Run(version, reused, training_result)


def versioned_outputs(workspace: Workspace) -> dict[str, VersionedFolder]:
    """Return the model and report stores, keyed by output name."""
    return {
        MODEL: workspace.models(),
        **{name: workspace.report(name) for name in REPORTS},
    }


def _finished_outputs(workspace: Workspace, job: str) -> list[str]:
    """Return the job's outputs completed since the most recent start of either this job or the prepare job."""
    last_start = max(workspace.starts(name).latest() or "" for name in ("prepare", job))
    stores = versioned_outputs(workspace)
    output_versions = {
        name: stores[name].latest() if name in stores else workspace.written_by(name)
        for name in OUTPUTS[job]
    }
    return [
        name
        for name, version in output_versions.items()
        if version and version >= last_start
    ]


def _start_run(
    workspace: Workspace, jobs: Sequence[str], reused: frozenset[str], resume: bool
) -> str:
    """Choose the run's version and record its start.

    A resumed run keeps its version, unless an interrupted write has already used that version name.
    """
    start_versions = [
        version for job in JOBS if (version := workspace.starts(job).latest())
    ]
    stores = versioned_outputs(workspace)
    used_versions = [
        version
        for name, store in stores.items()
        if name not in reused
        for version in store.root.names()
    ]
    if resume and start_versions:
        return (
            max(start_versions)
            if max(used_versions, default="") < max(start_versions)
            else new_version(used_versions)
        )
    version = new_version([*start_versions, *used_versions])
    for job in jobs:
        (workspace.starts(job).root / version).mark_finished()
    return version
