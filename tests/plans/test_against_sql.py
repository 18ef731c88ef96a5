"""Tests that every analysis expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from farewright.plans import (
    evaluation,
    evaluation_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
)
from tests.support.compare import assert_matches_sql

EXPECTED = {
    runs.job_report: runs_sql.REPORT_CELLS,
    runs.job_score: runs_sql.OFFER_PRICES,
    ingestion.csv_scan: ingestion_sql.ACCEPTED_REVIEWS,
    ingestion.csv_schema_inference: ingestion_sql.INFERRED_TYPES,
    preparation.parquet_scan: preparation_sql.STORED_REVIEWS,
    preparation.parquet_sink: preparation_sql.STORED_REVIEWS,
    preparation.parse_flag: preparation_sql.PARSED_FLAGS,
    preparation.parse_percent: preparation_sql.PARSED_PERCENTAGES,
    preparation.parse_money: preparation_sql.PARSED_MONEY,
    preparation.clean_companies: preparation_sql.CLEAN_COMPANIES,
    preparation.clean_shuttles: preparation_sql.CLEAN_SHUTTLES,
    preparation.complete_rows: preparation_sql.COMPLETE_REVIEWS,
    preparation.join_reviews: preparation_sql.REVIEWED_SHUTTLES,
    preparation.drop_columns: preparation_sql.REVIEWED_SHUTTLES_WITHOUT_ID,
    preparation.join_companies: preparation_sql.JOINED_MARKET,
    preparation.model_input: preparation_sql.MODEL_INPUT,
    preparation.select_features: preparation_sql.FEATURES_AND_PRICE,
    quality.unreadable_numbers: quality_sql.UNREADABLE_NUMBERS,
    quality.flag_spellings: quality_sql.FLAG_SPELLINGS,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.join_key_audit: quality_sql.JOIN_KEY_AUDIT,
    quality.repeated_ids: quality_sql.REPEATED_IDS,
    quality.heavy_join_keys: quality_sql.HEAVY_JOIN_KEYS,
    quality.row_loss_by_column: quality_sql.ROW_LOSS_BY_COLUMN,
    quality.shuttle_coverage: quality_sql.SHUTTLE_COVERAGE,
    quality.feature_drift: quality_sql.FEATURE_DRIFT,
    reports.group_means: reports_sql.GROUP_MEANS,
    reports.capacity_by_type: reports_sql.CAPACITY_BY_TYPE,
    reports.company_fleet_summary: reports_sql.COMPANY_FLEET_SUMMARY,
    reports.feature_correlations: reports_sql.FEATURE_CORRELATIONS,
    reports.confusion_matrix: reports_sql.CONFUSION_MATRIX,
    reports.label_scores: reports_sql.LABEL_SCORES,
    evaluation.linear_predict: evaluation_sql.PREDICTED_OFFERS,
    evaluation.r2_score: evaluation_sql.LATEST_R2_SCORE,
    evaluation.mean_absolute_error: evaluation_sql.LATEST_MAE,
    evaluation.max_error: evaluation_sql.LATEST_MAX_ERROR,
    evaluation.evaluate_model: evaluation_sql.LATEST_SCORES,
    evaluation.metrics_by_type: evaluation_sql.SCORES_BY_TYPE,
    evaluation.model_version_comparison: evaluation_sql.SCORES_BY_VERSION,
    evaluation.point_in_time_scores: evaluation_sql.POINT_IN_TIME_SCORES,
    evaluation.price_band_confusion: evaluation_sql.PRICE_BAND_CONFUSION,
    evaluation.calibration_deciles: evaluation_sql.CALIBRATION_DECILES,
    evaluation.prediction_intervals: evaluation_sql.PREDICTION_INTERVALS,
    evaluation.company_price_gap: evaluation_sql.COMPANY_PRICE_GAP,
    evaluation.mispriced_shuttles: evaluation_sql.MISPRICED_SHUTTLES,
    incremental.shuttle_upsert: incremental_sql.UPDATED_SHUTTLES,
    incremental.model_input_refresh: incremental_sql.UPDATED_MODEL_INPUT,
    incremental.stream_model_input: incremental_sql.STREAMED_MODEL_INPUT,
    incremental.stream_offer_scores: incremental_sql.PRICED_OFFERS,
    incremental.stream_daily_error: incremental_sql.DAILY_ERROR,
    incremental.stream_capacity_by_type: incremental_sql.UPDATED_CAPACITY,
    incremental.stream_confusion_matrix: incremental_sql.ROLLING_CONFUSION,
}

SIZE_DEPENDENT = [
    preparation.join_reviews,
    preparation.join_companies,
    preparation.model_input,
    quality.column_profile,
    quality.row_loss_by_column,
    quality.shuttle_coverage,
    quality.feature_drift,
    reports.capacity_by_type,
    reports.company_fleet_summary,
    reports.confusion_matrix,
    reports.feature_correlations,
    incremental.shuttle_upsert,
    incremental.model_input_refresh,
    incremental.stream_model_input,
    incremental.stream_capacity_by_type,
]


@pytest.mark.parametrize("analysis", EXPECTED)
def test_analysis_matches_sql(result_on, data_dir, analysis):
    assert_matches_sql(result_on(data_dir), data_dir, EXPECTED[analysis])


@pytest.mark.parametrize("analysis", SIZE_DEPENDENT)
def test_plan_for_large_tables_matches_sql(
    result_on, awkward_dir, as_if_large, analysis
):
    assert_matches_sql(result_on(awkward_dir), awkward_dir, EXPECTED[analysis])
