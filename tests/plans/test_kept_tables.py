"""Tests that the tables analyses write to a workspace can be read back."""

import pytest

from farewright.jobs.refresh import ModelInputTable
from farewright.plans import incremental, incremental_sql, quality, quality_sql
from farewright.sources.updated_table import UpdatedTable
from tests.support.compare import assert_matches_sql


def test_unreadable_numbers_are_persisted(spark, awkward_dir, workspace):
    quality.unreadable_numbers(spark, awkward_dir, workspace)
    rejects_df = spark.read.parquet(workspace.rejects_path("unreadable_numbers"))
    assert_matches_sql(rejects_df, awkward_dir, quality_sql.UNREADABLE_NUMBERS)


def test_shuttle_upsert_persists_table_and_raises_if_it_exists(
    spark, awkward_dir, workspace
):
    incremental.shuttle_upsert(spark, awkward_dir, workspace)
    shuttles_table = UpdatedTable(spark, workspace.stream_path("shuttles"), "id")
    assert_matches_sql(
        shuttles_table.read(), awkward_dir, incremental_sql.UPDATED_SHUTTLES
    )
    with pytest.raises(FileExistsError):
        incremental.shuttle_upsert(spark, awkward_dir, workspace)


def test_refreshed_model_input_is_persisted(spark, awkward_dir, workspace):
    incremental.model_input_refresh(spark, awkward_dir, workspace)
    model_input_table = ModelInputTable(
        spark, workspace.stream_path("refreshed_model_input")
    )
    assert_matches_sql(
        model_input_table.read(), awkward_dir, incremental_sql.UPDATED_MODEL_INPUT
    )
