"""Ingestion and validation of raw CSV files and Excel workbooks."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from farewright.jobs.delivery import RawInput
from farewright.jobs.workspace import Workspace
from farewright.operators.profile import union_tables
from farewright.plans.inputs import BUNDLES, Market
from farewright.session import run_concurrently
from farewright.sources.bundles import restore_bundle_file_names
from farewright.sources.inference import infer_types
from farewright.sources.raw_files import list_files


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Read valid records from the review CSV files into a typed DataFrame, with source file names."""
    return _scan_bundle(spark, data_dir, "review_files", strict, workspace)


def excel_scan(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Read valid rows from the shuttle workbooks into a typed DataFrame, with source file names."""
    return _scan_bundle(spark, data_dir, "shuttle_files", strict, workspace)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company and review CSV column's type, inferred from all its values, and its value count."""

    def infer_schema(raw_input: RawInput) -> DataFrame:
        return infer_types(
            list_files(spark, raw_input.path), raw_input.file_format
        ).drop("place")

    return _union_bundle_results(
        Market(spark, data_dir), ("company_files", "review_files"), infer_schema
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw file before loading for readability, completeness and records that would be rejected."""
    return restore_bundle_file_names(
        _union_bundle_results(
            Market(spark, data_dir),
            BUNDLES,
            lambda raw_input: raw_input.read(spark).audit(),
        )
    )


def rejected_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected files and records by table, reason and offending columns, so that each
    supplier can prioritise fixes."""
    rejects = _union_bundle_results(
        Market(spark, data_dir),
        BUNDLES,
        lambda raw_input: raw_input.read(spark).rejected(),
    )
    grouped_rejects = rejects.groupBy("table_name", "scope", "reason", "column_names")
    return grouped_rejects.count().withColumnRenamed("count", "reject_count")


def _union_bundle_results(
    market: Market,
    bundles: Collection[str],
    process_input: Callable[[RawInput], DataFrame],
) -> DataFrame:
    results = run_concurrently(
        market.spark,
        *(lambda name=name: process_input(market.raw_input(name)) for name in bundles)
    )
    return union_tables("table_name", dict(zip(bundles, results)))


def _scan_bundle(
    spark: SparkSession,
    data_dir: str,
    bundle: str,
    strict: bool,
    workspace: Workspace | None,
) -> DataFrame:
    raw_input = Market(spark, data_dir).raw_input(bundle)
    rejects_path = Workspace.or_scratch(spark, workspace).rejects_path(raw_input.name)
    return restore_bundle_file_names(
        raw_input.read(spark)
        .set_rejects_aside(rejects_path, strict)
        .accepted(file_name=True)
    )
