"""End-to-end tests that compare batch job output with single-node reference results."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from farewright.functions.text import MISSING_TOKENS
from farewright.market.schemas import MODEL_COLUMNS
from farewright.plans import preparation, preparation_sql, reports, runs
from farewright.plans.inputs import BUNDLES, EXPORT_BUNDLES
from farewright.plans.inputs_sql import NUMBER_PATTERN
from tests.support.brute_force import (
    compute_derived_table,
    build_design_matrix,
    file_cells,
    fit,
    read_bundle,
    scores,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, to_sorted_rows

METRIC_COLUMNS = ["r2_score", "mae", "max_error"]


def test_job_prepare(spark, data_dir, delivered_dir):
    assert_matches_sql(
        runs.job_prepare(spark, data_dir), delivered_dir, preparation_sql.MODEL_INPUT
    )


def test_job_prepare_inferred_keeps_complete_rows_with_undeclared_columns(
    spark, data_dir
):
    def read_as_strings(bundle: str) -> pd.DataFrame:
        files = pq.read_table(f"{data_dir}/{bundle}.parquet")[
            BUNDLES[bundle][0]
        ].to_pylist()
        sheets = filter(None, map(file_cells, files))
        table = pd.DataFrame(
            dict(zip(header, row))
            for header, *rows in sheets
            for row in rows
            if len(row) <= len(header)
        )
        return table.mask(table.isin(MISSING_TOKENS))

    companies, reviews, shuttles = map(read_as_strings, BUNDLES)
    joined = shuttles.merge(reviews, left_on="id", right_on="shuttle_id").drop(
        columns="id"
    )
    joined = joined.merge(companies, left_on="company_id", right_on="id")
    expected = joined.drop(
        columns=["iata_approved", "d_check_complete", "moon_clearance_complete"]
    ).dropna()
    for name, symbols in [("price", "[$,]"), ("company_rating", "%")]:
        expected = expected[
            expected[name]
            .str.replace(symbols, "", regex=True)
            .str.fullmatch(NUMBER_PATTERN)
        ]

    result_df = runs.job_prepare_inferred(spark, data_dir)
    assert sorted(result_df.columns) == sorted(joined.columns)
    columns = ["review_id", "review_text", "company_name"]
    assert_same_rows(
        result_df.selectExpr(*(f"STRING({name})" for name in columns)),
        expected[columns],
    )


def test_train_test_split(spark, data_dir):
    split = preparation.train_test_split(spark, data_dir).toPandas()
    assert_same_rows(
        split.drop(columns="side"),
        compute_derived_table(data_dir, "model_input")[split.columns[:-1]],
    )
    is_test = split.side == "test"
    assert is_test.sum() == math.ceil(0.2 * len(split)) and set(split.side) == {
        "train",
        "test",
    }
    for group_key in [
        split.shuttle_id,
        pd.qcut(split.review_id.rank(), 4),
        *(split[name] for name in MODEL_COLUMNS),
    ]:
        group_stats = is_test.groupby(group_key, observed=True).agg(["size", "mean"])
        assert (
            group_stats["mean"][group_stats["size"] >= 1000].between(0.13, 0.27).all()
        )


def test_job_train_fits_on_all_rows_except_test_set(spark, data_dir):
    test = runs.job_train(spark, data_dir).toPandas()
    columns = ["review_id", *MODEL_COLUMNS]
    all_rows = Counter(
        to_sorted_rows(compute_derived_table(data_dir, "model_input")[columns])
    )
    test_rows = Counter(to_sorted_rows(test[columns]))
    assert test_rows <= all_rows and len(test) == math.ceil(0.2 * all_rows.total())
    train = pd.DataFrame((all_rows - test_rows).elements(), columns=columns)
    assert list(test.prediction) == pytest.approx(
        build_design_matrix(test) @ fit(train), rel=1e-8
    )
    summary = test[["train_rows", "test_rows", *METRIC_COLUMNS]].drop_duplicates()
    assert_same_rows(
        summary, [(len(train), len(test), *scores(test.price, test.prediction))]
    )


def test_job_train_configured_uses_features_from_environment_config(spark, data_dir):
    result = runs.job_train_configured(spark, data_dir).toPandas()
    offers = compute_derived_table(data_dir, "complete_offers").merge(
        result, "outer", ["offer_id", "price"], validate="1:1"
    )
    train = offers[offers.side == "train"]
    test = offers[offers.side == "test"]
    assert len(test) == math.ceil(0.2 * len(offers)) == len(offers) - len(train)
    features = ["engines", "passenger_capacity", "crew"]
    assert list(offers.prediction) == pytest.approx(
        build_design_matrix(offers, features) @ fit(train, features), rel=1e-8
    )
    assert_same_rows(
        result[METRIC_COLUMNS].drop_duplicates(), [scores(test.price, test.prediction)]
    )


def test_job_all(spark, data_dir, delivered_dir):
    (run,) = runs.job_all(spark, data_dir).collect()
    companies, shuttles, rows = (
        compute_derived_table(delivered_dir, name)
        for name in ("companies", "shuttles", "model_input")
    )
    test_size = math.ceil(0.2 * len(rows))
    pairs = compute_derived_table(data_dir, "label_pairs")[
        ["actual", "predicted"]
    ].dropna()
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d\.\d\d\.\d\d\.\d{3}Z", run.run_version)
    assert run[1:6] == (
        len(companies),
        len(shuttles),
        len(rows),
        len(rows) - test_size,
        test_size,
    )
    assert run[6:8] == (shuttles.shuttle_type.nunique(), len(pairs))
    errors = np.abs(
        rows.price - build_design_matrix(rows) @ [run.intercept, *run.coefficients]
    )
    min_sse = ((rows.price - build_design_matrix(rows) @ fit(rows)) ** 2).sum()
    assert (errors**2).sum() <= min_sse * (1 + 100 / len(rows))
    assert np.isclose(errors, run.max_error, rtol=1e-9).any()
    assert abs(run.mae - errors.mean()) <= 6 * errors.std() / math.sqrt(test_size)


def test_job_retrain_and_promote(spark, data_dir):
    offers = compute_derived_table(data_dir, "predicted_offers")
    candidate = scores(
        offers.price,
        build_design_matrix(offers)
        @ fit(compute_derived_table(data_dir, "model_input")),
    )
    current = scores(offers.price, offers.prediction)
    promoted = candidate[1] < current[1]
    expected = [
        ("candidate", len(offers), *candidate, promoted),
        ("current", len(offers), *current, not promoted),
    ]
    assert_same_rows(runs.job_retrain_and_promote(spark, data_dir), expected, 1e-7)


def test_confusion_matrix_wide(spark, data_dir):
    pairs = (
        compute_derived_table(data_dir, "label_pairs")[["actual", "predicted"]]
        .dropna()
        .astype(int)
    )
    expected = pd.crosstab(pairs.actual, pairs.predicted)
    wide_df = reports.confusion_matrix_wide(spark, data_dir)
    assert wide_df.columns == ["actual", *map(str, expected.columns)]
    assert wide_df.collect() == list(expected.itertuples(name=None))


def test_job_own_files(spark, sample_root):
    folder = str(sample_root / "sf0.01")
    accepted = (
        read_bundle(folder, bundle)[0].drop("file_name") for bundle in EXPORT_BUNDLES
    )
    companies, reviews, shuttles = (
        table.to_pandas(integer_object_nulls=True) for table in accepted
    )
    joined = shuttles.merge(reviews, left_on="id", right_on="shuttle_id").drop(
        columns="id"
    )
    joined = joined.merge(companies, left_on="company_id", right_on="id")
    for flag in ("iata_approved", "d_check_complete", "moon_clearance_complete"):
        joined[flag] = joined[flag] == "t"
    for name, symbols, divisor in [("price", "[$,]", 1), ("company_rating", "%", 100)]:
        stripped = joined[name].fillna("").str.replace(symbols, "", regex=True)
        joined[name] = (
            stripped.where(stripped.str.fullmatch(NUMBER_PATTERN)).astype(float)
            / divisor
        )

    rows = runs.job_own_files(spark, folder).toPandas()
    assert (
        list(rows) == [*joined, "side", "prediction", "type_capacity"]
        and len(rows) > 100
    )
    assert_same_rows(rows[list(joined)], joined.dropna().reset_index(drop=True))
    assert (rows.side == "test").sum() == math.ceil(0.2 * len(rows))
    assert rows.prediction.to_numpy() == pytest.approx(
        build_design_matrix(rows) @ fit(rows[rows.side == "train"])
    )
    capacities = (
        shuttles.passenger_capacity.astype(float).groupby(shuttles.shuttle_type).mean()
    )
    assert rows.type_capacity.to_numpy() == pytest.approx(
        capacities[rows.shuttle_type].to_numpy()
    )
