"""Prepare marketplace data, train and apply the price model, and report on both."""

import argparse
import inspect
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farewright.jobs.delivery import COLUMN_CHOICES, Delivery
from farewright.jobs.prepare import CLEAN_COMPANIES, CLEAN_SHUTTLES, MODEL_INPUT
from farewright.jobs.promote import retrain_and_promote
from farewright.jobs.run import JOBS, jobs_from, run_jobs
from farewright.jobs.score import run_score
from farewright.jobs.status import describe_outputs
from farewright.jobs.workspace import Workspace
from farewright.parameters import DEFAULT_ENVIRONMENT, Parameters, load_parameters
from farewright.plans import (
    evaluation,
    fitting,
    incremental,
    ingestion,
    preparation,
    quality,
    reports,
    runs,
)
from farewright.session import build_session
from farewright.sources.tables import read_table
from farewright.streaming.ingest import ModelInputStream, WorkbookIngest
from farewright.streaming.offers import DailyError, OfferScoring, RunningFit
from farewright.streaming.reports import LiveCapacity, RollingConfusion

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        runs,
        ingestion,
        preparation,
        quality,
        reports,
        fitting,
        evaluation,
        incremental,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job to a function that loads its extra constructor arguments from the workspace.
STREAMS = {
    WorkbookIngest: lambda workspace: [],
    ModelInputStream: lambda workspace: [
        workspace.read(CLEAN_SHUTTLES),
        workspace.read(CLEAN_COMPANIES),
    ],
    OfferScoring: lambda workspace: [workspace.models().load()],
    DailyError: lambda workspace: [workspace.models().load()],
    RunningFit: lambda workspace: [],
    LiveCapacity: lambda workspace: [workspace.read(CLEAN_SHUTTLES)],
    RollingConfusion: lambda workspace: [],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farewright").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Prepare the tables, train the model and save the reports."""
    overrides = defaultdict(dict)
    for name, option, value in options.input:
        overrides[name][option] = value
    run_jobs(
        Workspace(spark, options.workspace),
        (
            Delivery.in_folder(spark, options.raw, options.columns, **overrides)
            if options.raw or overrides
            else None
        ),
        read_table(spark, options.label_pairs) if options.label_pairs else None,
        _resolve_parameters(options),
        [options.job] if options.job else jobs_from(options.start),
        resume=options.resume,
        strict=options.strict,
    )


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show which outputs are stored."""
    describe_outputs(Workspace(spark, options.workspace)).show()


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Price a table of offers with a saved model."""
    run_score(
        Workspace(spark, options.workspace),
        read_table(spark, options.offers),
        version=options.version,
    )


def _retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refit on the whole model input, and publish the model if it prices the offers better."""
    workspace = Workspace(spark, options.workspace)
    offers = read_table(spark, options.offers)
    retrain_and_promote(
        workspace.models(),
        workspace.read(MODEL_INPUT),
        offers,
        _resolve_parameters(options).features,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the files that arrive in a folder."""
    (job_type,) = (job_type for job_type in STREAMS if job_type.name == options.name)
    workspace = Workspace(spark, options.workspace)
    job = job_type(
        spark,
        options.source,
        workspace.stream_path(options.name),
        *STREAMS[job_type](workspace),
    )
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one ready-made analysis."""
    analysis = ANALYSES[options.name]
    kwargs = (
        {"workspace": Workspace(spark, options.workspace)} if options.workspace else {}
    )
    if kwargs and "workspace" not in inspect.signature(analysis).parameters:
        raise ValueError(f"{options.name} saves nothing, so it takes no workspace")
    result = analysis(spark, options.data, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _resolve_parameters(options: argparse.Namespace) -> Parameters:
    return load_parameters(options.conf, options.env, dict(options.set))


def _override(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _input_option(text: str) -> tuple[str, str, str]:
    setting, value = text.split("=", 1)
    name, option = setting.split(".")
    return name, option, value


def _build_parser() -> argparse.ArgumentParser:
    workspace, offers, training = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    workspace.add_argument(
        "--workspace",
        required=True,
        help="folder of the stored tables, models and reports",
    )
    offers.add_argument("--offers", required=True, help="Parquet table of offers")
    training.add_argument(
        "--conf", help="folder with base/ and one folder per environment"
    )
    training.add_argument(
        "--env",
        default=DEFAULT_ENVIRONMENT,
        help="environment whose parameters override the base",
    )
    training.add_argument(
        "--set",
        type=_override,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a parameter",
    )

    parser = argparse.ArgumentParser(prog="farewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run, workspace, training)
    run.add_argument(
        "--raw",
        help="folder of raw companies, reviews and shuttles; the prepare job needs it",
    )
    run.add_argument(
        "--label-pairs",
        help="Parquet table of actual and predicted labels, for the confusion matrix",
    )
    job_selection = run.add_mutually_exclusive_group()
    job_selection.add_argument("--job", choices=JOBS, help="run only this job")
    job_selection.add_argument(
        "--from",
        dest="start",
        choices=JOBS,
        default=JOBS[0],
        help="run this job and all later ones",
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="go on with the last run, reusing what it finished",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="stop on bad input instead of setting it aside",
    )
    run.add_argument(
        "--columns",
        choices=COLUMN_CHOICES,
        default="all",
        help="which columns of the raw files to read",
    )
    run.add_argument(
        "--input",
        type=_input_option,
        action="append",
        default=[],
        metavar="INPUT.OPTION=VALUE",
        help="the path, schema, separator, encoding or sheet of companies, shuttles or reviews",
    )

    add_command("status", _status, workspace)
    add_command("score", _score, workspace, offers).add_argument(
        "--version", help="model version; the latest by default"
    )
    add_command("retrain", _retrain, workspace, offers, training)

    stream = add_command("stream", _stream, workspace)
    stream.add_argument("name", choices=[job_type.name for job_type in STREAMS])
    stream.add_argument("--source", required=True, help="folder to watch")
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )

    analyse = add_command("analyse", _analyse)
    analyse.add_argument(
        "name", choices=sorted(ANALYSES), metavar="NAME", help="one of: %(choices)s"
    )
    analyse.add_argument(
        "--data", required=True, help="folder of the market's Parquet tables"
    )
    analyse.add_argument(
        "--workspace",
        help="folder in which to keep the models and tables that the analysis saves",
    )
    analyse.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, rows are printed",
    )
    analyse.add_argument("--rows", type=int, default=50, help="how many rows to print")
    return parser
