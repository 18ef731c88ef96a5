"""Backfills of the incremental and streaming jobs, replaying historical market data in batches.

Each stream stops after every batch and restarts from its checkpoint for the next, simulating scheduled
runs. If a `workspace` is given, the job's output table is stored there under `streams/`.
"""

from pyspark.sql import DataFrame, SparkSession

from farewright.jobs.refresh import ModelInputTable
from farewright.jobs.workspace import Workspace
from farewright.market import cleaning
from farewright.operators.sizes import get_shuffle_partitions, estimate_partition_count
from farewright.plans.inputs import Market
from farewright.sources.bundles import unpack_bundle, restore_bundle_file_names
from farewright.sources.location import Location
from farewright.sources.scratch import create_scratch_folder
from farewright.sources.updated_table import UpdatedTable
from farewright.streaming.base import StreamJob
from farewright.streaming.ingest import ModelInputStream, WorkbookIngest
from farewright.streaming.offers import DailyError, OfferScoring, RunningFit
from farewright.streaming.reports import LiveCapacity, RollingConfusion


def shuttle_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert all listing updates into a table of cleaned shuttles and return the result."""
    market = Market(spark, data_dir)
    table = UpdatedTable(
        spark, _require_new_backfill_folder(spark, workspace, "shuttles"), "id"
    )
    table.create(market.clean_shuttles())
    for batch_id, updates in enumerate(market.deliveries("shuttle_updates")):
        table.merge(str(batch_id), cleaning.SHUTTLE_RULES.clean(updates))
    return table.read()


def model_input_refresh(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the model input table from the first review batch, then incrementally refresh it with the
    remaining reviews and all listing updates."""
    market = Market(spark, data_dir)
    shuttles, companies, _ = market.cleaned()
    first_batch, *later_batches = market.deliveries("reviews")
    table = ModelInputTable(
        spark, _require_new_backfill_folder(spark, workspace, "refreshed_model_input")
    )
    table.create(shuttles, companies, first_batch)
    for batch_id, (reviews, updates) in enumerate(
        zip(later_batches, market.deliveries("shuttle_updates", len(later_batches)))
    ):
        table.apply(str(batch_id), reviews, cleaning.SHUTTLE_RULES.clean(updates))
    return table.read()


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest each shuttle workbook once as it arrives in a landing directory, and return the cleaned rows."""
    job = WorkbookIngest(
        spark,
        create_scratch_folder(spark, "landing"),
        _require_new_backfill_folder(spark, workspace, WorkbookIngest.name),
    )
    for workbooks in Market(spark, data_dir).deliveries("shuttle_files"):
        unpack_bundle(workbooks, "file_bytes", job.source)
        job.catch_up()
    return restore_bundle_file_names(job.result())


def stream_model_input(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the model input by appending rows as reviews arrive."""
    market = Market(spark, data_dir)
    shuttles, companies, _ = market.cleaned()
    return _replay(market, workspace, "reviews", ModelInputStream, shuttles, companies)


def stream_offer_scores(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate incoming offers and score each one on arrival with the latest model."""
    market = Market(spark, data_dir)
    return _replay(market, workspace, "offers", OfferScoring, market.registry().load())


def stream_daily_error(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the latest model's daily metrics by event time, including late-arriving offers."""
    market = Market(spark, data_dir)
    return _replay(market, workspace, "offers", DailyError, market.registry().load())


def stream_linear_fit(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train the price model incrementally on a stream of complete offers and return the last published model."""
    return _replay(Market(spark, data_dir), workspace, "offers", RunningFit)


def stream_capacity_by_type(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the capacity report after applying a stream of listing inserts, updates and deletes."""
    market = Market(spark, data_dir)
    return _replay(
        market, workspace, "shuttle_updates", LiveCapacity, market.table("shuttles")
    )


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count (actual, predicted) label pairs over sliding windows of seven UTC days."""
    return _replay(Market(spark, data_dir), workspace, "label_pairs", RollingConfusion)


def _require_new_backfill_folder(
    spark: SparkSession, workspace: Workspace | None, name: str
) -> str:
    """Return the backfill output path. Raise if it exists, since a second backfill would duplicate every row."""
    path = Workspace.or_scratch(spark, workspace).stream_path(name)
    if Location(spark, path).exists():
        raise FileExistsError(f"{path} has been filled before")
    return path


def _replay(
    market: Market,
    workspace: Workspace | None,
    table: str,
    job_type: type[StreamJob],
    *job_args,
) -> DataFrame:
    """Replay a table through a new streaming job, limiting the state partition count based on the table's size."""
    spark = market.spark
    history_df = market.table(table)
    num_partitions = min(
        get_shuffle_partitions(history_df),
        max(
            estimate_partition_count(history_df), spark.sparkContext.defaultParallelism
        ),
    )
    job_dirs = create_scratch_folder(spark, "landing"), _require_new_backfill_folder(
        spark, workspace, job_type.name
    )
    return job_type(
        spark, *job_dirs, *job_args, state_partitions=num_partitions
    ).replay(market.deliveries(table))
