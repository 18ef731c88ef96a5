"""Tests for analyses with empty tables, infinite values, missing columns or no finished model."""

import math
from datetime import timedelta

import pyarrow as pa
import pytest

from farewright.errors import BadInputError, NotStoredError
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
from tests.plans.test_against_sql import EXPECTED
from tests.support.awkward_market import build_edge_case_tables, write_market
from tests.support.compare import assert_matches_sql

PLANS_REQUIRING_TRAINING_ROWS = [
    runs.job_train,
    runs.job_retrain_and_promote,
    reports.feature_correlations,
    fitting.linear_fit,
    fitting.shuttle_weighted_fit,
    fitting.linear_fit_with_types,
    fitting.company_effects_fit,
    fitting.coefficient_errors,
    fitting.feature_importance,
    fitting.forward_selection,
    fitting.ridge_search,
    fitting.lasso_path,
    fitting.robust_fit,
    fitting.quantile_fit,
    fitting.premium_classifier,
    fitting.tree_price_model,
    fitting.cross_validation,
]
PLANS_REQUIRING_ROWS = [
    *PLANS_REQUIRING_TRAINING_ROWS,
    runs.job_all,
    runs.job_train_configured,
    preparation.train_test_split,
    evaluation.evaluate_model,
    evaluation.r2_score,
    evaluation.mean_absolute_error,
    evaluation.max_error,
]
PLANS_WITH_EMPTY_OUTPUT = [
    runs.job_prepare,
    ingestion.excel_scan,
    ingestion.raw_file_audit,
    quality.approx_distinct_counts,
    reports.approx_price_quantiles,
    reports.confusion_matrix_wide,
    evaluation.approx_error_quantiles,
    fitting.fit_per_type,
    fitting.monthly_backtest,
    incremental.stream_linear_fit,
    incremental.stream_workbook_ingest,
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    tables = {
        name: table if name == "saved_models" else table[:0]
        for name, table in build_edge_case_tables().items()
    }
    return write_market(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def infinite_dir(tmp_path_factory) -> str:
    """Write a dataset where the only shuttle of its type has a single review with an infinite score."""
    tables = build_edge_case_tables()
    shuttle = tables["shuttles"].to_pylist()[-1] | {"id": 901, "passenger_capacity": 2}
    review = tables["reviews"].drop_null().to_pylist()[0] | {
        "shuttle_id": 901,
        "review_scores_rating": math.inf,
    }
    for name, row in [
        ("shuttles", shuttle),
        ("reviews", review | {"comfort_score": 5.0}),
    ]:
        tables[name] = pa.concat_tables(
            [tables[name], pa.Table.from_pylist([row], tables[name].schema)]
        )
    return write_market(tables, tmp_path_factory.mktemp("infinite"))


@pytest.mark.parametrize(
    "analysis",
    [analysis for analysis in EXPECTED if analysis not in PLANS_REQUIRING_ROWS],
)
def test_empty_input_matches_sql(result_on, empty_dir, analysis):
    assert_matches_sql(result_on(empty_dir), empty_dir, EXPECTED[analysis])


@pytest.mark.parametrize("analysis", PLANS_WITH_EMPTY_OUTPUT)
def test_empty_input_returns_no_rows(result_on, empty_dir, analysis):
    assert result_on(empty_dir).num_rows == 0


@pytest.mark.parametrize("analysis", PLANS_REQUIRING_ROWS)
def test_empty_input_raises_when_rows_are_required(result_on, empty_dir, analysis):
    with pytest.raises(BadInputError):
        result_on(empty_dir)


@pytest.mark.parametrize(
    "analysis", [*PLANS_REQUIRING_TRAINING_ROWS, fitting.fit_per_type]
)
def test_infinite_value_raises_with_column_name(result_on, infinite_dir, analysis):
    with pytest.raises(Exception, match="infinite values in review_scores_rating"):
        result_on(infinite_dir)


@pytest.mark.parametrize(
    ("analysis", "table_name", "column"),
    [
        (preparation.clean_companies, "companies", "iata_approved"),
        (preparation.clean_shuttles, "shuttles", "price"),
        (preparation.join_companies, "shuttles", "company_id"),
        (preparation.model_input, "reviews", "shuttle_id"),
        (preparation.train_test_split, "shuttles", "crew"),
        (runs.job_score, "offers", "engines"),
    ],
)
def test_missing_column_raises_with_column_name(
    spark, tmp_path, analysis, table_name, column
):
    tables = build_edge_case_tables()
    with pytest.raises(KeyError, match=column):
        analysis(
            spark,
            write_market(
                tables | {table_name: tables[table_name].drop(column)}, tmp_path
            ),
        )


def test_offers_are_not_scored_without_finished_model(spark, tmp_path):
    tables = build_edge_case_tables()
    input_dir = write_market(
        tables | {"saved_models": tables["saved_models"][2:3]}, tmp_path
    )
    with pytest.raises(NotStoredError):
        evaluation.evaluate_model(spark, input_dir)
    for analysis in (
        evaluation.point_in_time_scores,
        evaluation.model_version_comparison,
    ):
        assert_matches_sql(analysis(spark, input_dir), input_dir, EXPECTED[analysis])


def test_row_loss_by_column_handles_wide_tables(spark, awkward_dir, tmp_path):
    tables = build_edge_case_tables()
    baseline = quality.row_loss_by_column(spark, awkward_dir).first()
    for i in range(70):
        values = pa.array(
            [None if i == 69 else i] * len(tables["companies"]), pa.int64()
        )
        tables["companies"] = tables["companies"].append_column(f"extra{i}", values)
    losses = {
        row[0]: row[2:]
        for row in quality.row_loss_by_column(
            spark, write_market(tables, tmp_path)
        ).collect()
    }
    assert losses["extra68"] == (0, 0, baseline.joined_rows, 0)
    assert losses["extra69"] == (
        baseline.joined_rows,
        baseline.kept_rows,
        baseline.joined_rows,
        0,
    )


@pytest.mark.parametrize(
    "analysis", [evaluation.model_version_comparison, evaluation.point_in_time_scores]
)
def test_handles_over_ten_thousand_model_versions(spark, tmp_path, analysis):
    tables = build_edge_case_tables()
    base = tables["saved_models"].to_pylist()[0] | {"finished": True}
    model_versions = [
        base
        | {
            "model_version": f"{n:05}",
            "saved_at": base["saved_at"] + timedelta(hours=n),
            "intercept": 1e6 + n,
        }
        for n in range(10_001)
    ]
    tables["saved_models"] = pa.Table.from_pylist(
        model_versions, tables["saved_models"].schema
    )
    input_dir = write_market(tables, tmp_path)
    assert_matches_sql(analysis(spark, input_dir), input_dir, EXPECTED[analysis])
