"""Tests that raw file ingestion matches a single-machine reference reader that parses one file at a time."""

from collections import Counter

import pytest

from farewright.errors import BadInputError, MissingColumnError
from farewright.market.cleaning import SHUTTLE_RULES
from farewright.plans import incremental, ingestion, preparation
from farewright.plans.inputs import BUNDLES
from tests.support.brute_force import read_bundle
from tests.support.compare import assert_same_rows


def test_csv_scan(spark, data_dir):
    assert_same_rows(
        ingestion.csv_scan(spark, data_dir), read_bundle(data_dir, "review_files")[0]
    )


def test_excel_scan(spark, data_dir):
    assert_same_rows(
        ingestion.excel_scan(spark, data_dir), read_bundle(data_dir, "shuttle_files")[0]
    )


def test_stream_workbook_ingest(spark, data_dir):
    expected_df = SHUTTLE_RULES.clean(
        spark.createDataFrame(read_bundle(data_dir, "shuttle_files")[0])
    )
    assert_same_rows(incremental.stream_workbook_ingest(spark, data_dir), expected_df)


@pytest.mark.parametrize("bundle", BUNDLES)
def test_edge_case_dataset_covers_every_file_status(awkward_dir, bundle):
    assert {audit[1] for audit in read_bundle(awkward_dir, bundle)[1]} == {
        "ok",
        "unreadable",
        "missing_columns",
    }


def test_raw_file_audit(spark, data_dir):
    expected = [
        (bundle, *audit)
        for bundle in BUNDLES
        for audit in read_bundle(data_dir, bundle)[1]
    ]
    assert_same_rows(ingestion.raw_file_audit(spark, data_dir), expected)


def test_rejected_input_counts_all_rejected_files_and_records(spark, data_dir):
    expected, actual = Counter(), Counter()
    for bundle in BUNDLES:
        for _, status, missing_columns, _, rejected_count in read_bundle(
            data_dir, bundle
        )[1]:
            expected[bundle, "record"] += rejected_count
            expected[bundle, status, missing_columns] += status != "ok"
    for bundle, scope, reason, columns, count in ingestion.rejected_input(
        spark, data_dir
    ).collect():
        actual[
            (bundle, scope) if scope == "record" else (bundle, reason, columns)
        ] += count
    assert actual == expected


@pytest.mark.parametrize(
    ("analysis", "error"),
    [
        (ingestion.csv_scan, MissingColumnError),
        (ingestion.excel_scan, MissingColumnError),
        (preparation.clean_companies, BadInputError),
        (preparation.clean_shuttles, BadInputError),
    ],
)
def test_strict_mode_raises_on_invalid_input(spark, awkward_dir, analysis, error):
    with pytest.raises(error):
        analysis(spark, awkward_dir, strict=True)
