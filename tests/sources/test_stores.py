"""Tests for table storage, the versioned model and report stores, and scratch directories."""

import math
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from farewright.errors import NotStoredError, VersionExistsError
from farewright.models.linear import LinearModel
from farewright.sources.model_store import ModelStore
from farewright.sources.report_store import ReportStore
from farewright.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    temporary_scratch,
)
from farewright.sources.tables import read_table, write_table
from farewright.sources.versions import new_version
from tests.support.compare import assert_same_rows

MODEL = LinearModel(0.1 + 0.2, {"b": 1 / 3, "a": -5e-324, "intercept": 2.0})


@pytest.fixture
def odd_values(table):
    timestamp = datetime(2025, 11, 2, 9, 30, 0, 123456, UTC)
    rows = [
        ("", 1 / 3, 2**63 - 1, True, date(2025, 1, 1), timestamp),
        (' "a"\n \\', math.nan, -1, False, None, None),
        ("NA", -math.inf, 0, None, None, None),
        (None,) * 6,
    ]
    return table("s string, x double, n bigint, b boolean, d date, t timestamp", rows)


def test_write_table_overwrites_existing_table_and_preserves_types(
    spark, odd_values, tmp_path
):
    write_table(spark.range(100), str(tmp_path))
    write_table(odd_values, str(tmp_path))
    assert read_table(spark, str(tmp_path)).dtypes == odd_values.dtypes
    assert_same_rows(read_table(spark, str(tmp_path)), odd_values, tolerance=0)


@pytest.mark.parametrize("name", ["notes.txt", ".profile", "_drafts"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(target))
    assert (tmp_path / name).read_text() == "keep"


def test_report_round_trip_is_lossless(spark, odd_values, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    first_version = store.save(odd_values)
    second_version = store.save(odd_values.limit(0))
    assert (
        store.versions() == [first_version, second_version]
        and store.load().count() == 0
    )
    assert store.load(first_version).dtypes == odd_values.dtypes
    assert_same_rows(store.load(first_version), odd_values, tolerance=0)


def test_latest_model_is_highest_committed_version(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    assert store.history().count() == 0
    store.save(MODEL, "v2", notes={"rows": 3}, effects=spark.range(2))
    store.save(LinearModel(1.0, {}), "v1")
    (tmp_path / store.save(MODEL, "v3") / "_SUCCESS").unlink()
    assert (store.versions(), store.load().version) == (["v1", "v2"], "v2")
    assert (store.notes(), store.notes("v1")) == ({"rows": 3}, {})
    assert store.load().terms() == MODEL.terms() and store.effects().count() == 2
    terms = [
        ("v2", term, index, value, True)
        for index, (term, value) in enumerate(MODEL.terms())
    ]
    assert_same_rows(
        store.history(), [("v1", "intercept", 0, 1.0, False), *terms], tolerance=0
    )
    for version in ("v3", "v4"):
        with pytest.raises(NotStoredError, match=version):
            store.load(version)


def test_saving_existing_version_raises_without_overwriting(spark, tmp_path):
    models = ModelStore(spark, str(tmp_path / "m"))
    reports = ReportStore(spark, str(tmp_path / "r"))
    with pytest.raises(VersionExistsError):
        models.save(LinearModel(9.0, {}), models.save(MODEL))
    with pytest.raises(VersionExistsError):
        reports.save(spark.range(9), reports.save(spark.range(2)))
    assert (models.load(), reports.load().count()) == (MODEL, 2)


def test_failed_save_does_not_change_latest_version(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    with pytest.raises(NotStoredError):
        store.load()
    committed_version = store.save(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        store.save(
            spark.range(9).selectExpr("IF(id = 8, raise_error('disk full'), id) AS id")
        )
    assert store.latest() == committed_version


@pytest.mark.parametrize("version", ["", "..", "../other", "_hidden"])
def test_rejects_unsafe_version_names(spark, tmp_path, version):
    with pytest.raises(ValueError, match="can't name"):
        ModelStore(spark, str(tmp_path)).save(MODEL, version)


def test_new_version_sorts_last_despite_clock_skew():
    assert (
        new_version(["2999-12-31T23.59.59.999Z", "unrelated"])
        == "3000-01-01T00.00.00.000Z"
    )


def test_materialize_writes_to_session_checkpoint_directory(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster, "table")


def test_temporary_scratch_deletes_only_folders_created_in_its_scope(spark):
    outer_dir = create_scratch_folder(spark, "kept")
    with temporary_scratch():
        inner_dir = create_scratch_folder(spark, "freed")
    assert [
        Path(folder.removeprefix("file:")).exists() for folder in (outer_dir, inner_dir)
    ] == [True, False]
