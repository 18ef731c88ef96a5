"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from farewright.operators.profile import profile_columns
from farewright.plans import evaluation, preparation, quality, reports
from farewright.plans.inputs import Market


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_reviews_are_not_shuffled_when_other_tables_are_small(
    spark, awkward_dir, plan_of
):
    assert "Exchange hashpartitioning" not in plan_of(
        Market(spark, awkward_dir).model_input()
    )


def test_large_reviews_table_is_filtered_and_salted_before_single_shuffle(
    spark, awkward_dir, as_if_large, plan_of
):
    plan = plan_of(Market(spark, awkward_dir).model_input())
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)#", plan)
    assert shuffles == [
        ("shuttle_id", "_slice"),
        ("_listing_id", "_copy"),
        ("company_id", "_slice"),
        ("id", "_copy"),
    ]
    assert "Filter" not in plan[: plan.index("Exchange")]
    assert (
        len(re.findall(r"PushedFilters: \[IsNotNull", plan))
        == plan.count("FileScan")
        == 3
    )


def test_reviews_are_partially_aggregated_before_single_shuffle(
    spark, awkward_dir, as_if_large, plan_of
):
    plan = plan_of(Market(spark, awkward_dir).condensed_model_input())
    (shuffle_child,) = re.findall(
        r"Exchange hashpartitioning\(shuttle_id.*\n(.*)", plan
    )
    assert "partial_count" in shuffle_child


def test_top_shuttles_limit_is_applied_before_shuffle_by_type(
    spark, awkward_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        plan_of(evaluation.mispriced_shuttles(spark, awkward_dir)),
    )


def test_join_key_audit_reads_only_key_columns(spark, awkward_dir, plan_of):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(quality.join_key_audit(spark, awkward_dir))
    )
    assert set(schemas) == {"id:bigint", "shuttle_id:bigint", "company_id:bigint"}


def test_profile_partition_count_scales_with_cardinality(spark, plan_of):
    for num_rows in (8_000_000, 32_000_000):
        plan = plan_of(
            profile_columns(spark.range(num_rows).selectExpr("id", "id % 7 AS weekday"))
        )
        ((num_partitions, shuffle_child),) = re.findall(
            r"(\d+)\), REPARTITION_BY_NUM.*\n(.*)", plan
        )
        assert 500_000 < num_rows / int(num_partitions) < 1_000_000
        assert "Aggregate" not in shuffle_child
        assert plan.count("Exchange hashpartitioning(value") == 1


def test_profile_salts_hot_value_in_high_cardinality_column(spark, plan_of):
    plan = plan_of(
        profile_columns(
            spark.range(4_000_000).selectExpr("IF(id % 3 = 0, 7, id) AS key")
        )
    )
    assert re.search(r"xxhash64\(value.*SPARK_PARTITION_ID", plan)
    assert re.findall(r"Exchange hashpartitioning\(value#\w+, (\w+)", plan) == ["slice"]


@pytest.mark.parametrize(
    "analysis",
    [
        preparation.join_companies,
        quality.column_profile,
        quality.feature_drift,
        reports.confusion_matrix,
        evaluation.point_in_time_scores,
        evaluation.approx_error_quantiles,
        evaluation.price_band_confusion,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(
    spark, awkward_dir, as_if_large, plan_of, analysis
):
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop",
        plan_of(analysis(spark, awkward_dir)),
    )
