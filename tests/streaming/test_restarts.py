"""Tests for exactly-once stream processing with out-of-order rows and batch replay after a crash."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farewright.jobs.train import run_train
from farewright.jobs.workspace import Workspace
from farewright.market.schemas import FEATURES, RAW_SHUTTLES, REVIEWS
from farewright.parameters import load_parameters
from farewright.plans import incremental_sql
from farewright.plans.inputs import Market
from farewright.sources.workbooks import WORKBOOK_BYTES_PER_TASK
from farewright.streaming.base import StreamJob
from farewright.streaming.ingest import ModelInputStream, WorkbookIngest
from farewright.streaming.offers import DailyError, OfferScoring, RunningFit
from farewright.streaming.reports import LiveCapacity, RollingConfusion
from tests.support.brute_force import compute_derived_table, fit
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.workbooks import build_workbook


def delete_last_commit(job: StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def market(spark, awkward_dir) -> Market:
    return Market(spark, awkward_dir)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing"), str(tmp_path / "job")


@pytest.fixture
def run_roughly(spark, awkward_dir, folders):
    """Stream a shuffled table in three parts, using a new job for each and simulating a crash after the second."""

    def run(table_name: str, job_class: type[StreamJob], *args) -> StreamJob:
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(4).sample(range(len(rows)), len(rows))
        for part in range(3):
            pq.write_table(
                rows.take(shuffled_indices[part::3]), f"{folders[0]}/{part}.parquet"
            )
            job = job_class(spark, *folders, *args)
            job.catch_up()
            if part == 1:
                delete_last_commit(job)
        return job

    return run


def test_model_input_stream_feeds_training_job(spark, run_roughly, market, tmp_path):
    job = run_roughly("reviews", ModelInputStream, *market.cleaned()[:2])
    assert_matches_sql(
        job.result(), market.data_dir, incremental_sql.STREAMED_MODEL_INPUT
    )
    split = run_train(
        Workspace(spark, str(tmp_path)),
        load_parameters(),
        spark.read.parquet(job.table_path),
    ).split
    assert split.train_rows + split.test_rows == job.result().count()


def test_offer_scoring(run_roughly, market):
    job = run_roughly("offers", OfferScoring, market.registry().load())
    assert_matches_sql(job.result(), market.data_dir, incremental_sql.PRICED_OFFERS)
    unpriced = compute_derived_table(
        market.data_dir, "tried_offers WHERE prediction IS NULL"
    )[["offer_id", "missing_features"]]
    assert_same_rows(job.unpriced().select(*unpriced), unpriced)


def test_daily_error(run_roughly, market):
    job = run_roughly("offers", DailyError, market.registry().load())
    assert_matches_sql(job.result(), market.data_dir, incremental_sql.DAILY_ERROR)


def test_running_fit_saves_one_version_per_batch_that_adds_offers(run_roughly, market):
    job = run_roughly("offers", RunningFit)
    offers = compute_derived_table(market.data_dir, "complete_offers")
    terms = job.replay([market.table("offers")])
    assert_same_rows(
        terms,
        [(*term, len(offers)) for term in zip(["intercept", *FEATURES], fit(offers))],
        1e-7,
    )
    assert len(job.models.versions()) == 3


def test_live_capacity(run_roughly, market):
    job = run_roughly("shuttle_updates", LiveCapacity, market.table("shuttles"))
    assert_matches_sql(job.result(), market.data_dir, incremental_sql.UPDATED_CAPACITY)


def test_rolling_confusion(run_roughly, market):
    job = run_roughly("label_pairs", RollingConfusion)
    assert_matches_sql(job.result(), market.data_dir, incremental_sql.ROLLING_CONFUSION)


def test_processes_backlog_in_micro_batches_with_configured_rocksdb_partitions(
    spark, market, folders
):
    market.table("label_pairs").repartition(3).write.mode("append").parquet(folders[0])
    job = RollingConfusion(spark, *folders, bytes_per_batch=1, state_partitions=2)
    original_conf = spark.conf.getAll
    query = job.start()
    query.awaitTermination()
    state_operators = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [operator.numShufflePartitions for operator in state_operators] == [2, 2, 2]
    assert (
        "rocksdbPutCount" in state_operators[0].customMetrics
        and spark.conf.getAll == original_conf
    )
    assert_matches_sql(job.result(), market.data_dir, incremental_sql.ROLLING_CONFUSION)


def test_workbook_ingest_tolerates_corrupt_files_and_loads_each_file_once(
    spark, folders
):
    row = [1, 2, "Hopper", "Ring", "ion", 3, 4, 5, "t", "T", "$1,000.50"]
    content = build_workbook([RAW_SHUTTLES.names, row, row, ["one", *row[1:]]])
    job = WorkbookIngest(spark, *folders)
    original_conf = spark.conf.getAll
    query = job.start("0 seconds")
    try:
        assert [active.id for active in spark.streams.active] == [query.id]
        # The first file is deliberately truncated to simulate corruption.
        for name, data in [
            ("cut.xlsx", content[:99]),
            ("empty.xlsx", b""),
            ("a.xlsx", content),
        ]:
            Path(job.source, ".arriving").write_bytes(data)
            Path(job.source, ".arriving").rename(Path(job.source, name))
            query.processAllAvailable()
    finally:
        query.stop()
    delete_last_commit(job)
    job.catch_up()
    assert_same_rows(job.result(), [("a.xlsx", *row[:8], True, False, 1000.5)] * 2)
    rejected_df = job.rejected().select("file_name", "reason")
    assert_same_rows(
        rejected_df,
        [
            ("cut.xlsx", "unreadable"),
            ("empty.xlsx", "unreadable"),
            ("a.xlsx", "unfit_value"),
        ],
    )
    assert spark.conf.getAll == original_conf


def test_skewed_join_key_is_split_across_tasks(spark, folders, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    reviews = spark.range(0, 24_000, 1, 24).selectExpr(
        "id",
        "IF(id % 3 = 0, 7, id % 1000)",
        "90D",
        "5D",
        "timestamp_seconds(id)",
        "'fine'",
    )
    reviews.toDF(*REVIEWS.names).write.mode("append").parquet(folders[0])
    job = ModelInputStream(
        spark,
        *folders,
        spark.range(1000).selectExpr("id", "id % 9 AS company_id"),
        spark.range(9),
    )
    job.catch_up()
    rows_per_file = [
        row["count"]
        for row in job.result().groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 24_000 and max(rows_per_file) < 24_000 / 4


def test_workbook_catch_up_applies_config_in_isolated_session(
    spark, folders, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_start = WorkbookIngest.start
    observed_values = []

    def start_spy(job: WorkbookIngest):
        observed_values.extend(
            session.conf.get(conf_key) for session in (spark, job.spark)
        )
        return original_start(job)

    monkeypatch.setattr(WorkbookIngest, "start", start_spy)
    WorkbookIngest(spark, *folders).catch_up()
    assert observed_values == [spark.conf.get(conf_key), str(WORKBOOK_BYTES_PER_TASK)]
