"""Data quality checks for parse failures, duplicates, unmatched join keys, row loss, skew and drift."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.calendar import utc_month
from farewright.jobs.workspace import Workspace
from farewright.market import audits
from farewright.market.cleaning import COMPANY_RULES, SHUTTLE_RULES
from farewright.market.offers import complete_offers
from farewright.market.schemas import MODEL_COLUMNS
from farewright.operators.condense import WEIGHT
from farewright.operators.drift import measure_drift
from farewright.operators.profile import audit_join_keys, profile_columns, union_tables
from farewright.operators.sketches import approximate_distinct, find_heavy_hitters
from farewright.plans.inputs import Market
from farewright.session import run_concurrently
from farewright.sources.tables import write_table

_HEAVY_HITTER_FRACTION = 0.01


def unreadable_numbers(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine and return the unparseable ratings and prices that would fail a strict run."""
    companies, shuttles = Market(spark, data_dir).tables("companies", "shuttles")
    invalid_df = COMPANY_RULES.unreadable_numbers(companies).union(
        SHUTTLE_RULES.unreadable_numbers(shuttles)
    )
    return write_table(
        invalid_df,
        Workspace.or_scratch(spark, workspace).rejects_path("unreadable_numbers"),
    )


def flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw value of the three flag columns, to show which values are silently parsed as false."""
    companies, shuttles = Market(spark, data_dir).tables("companies", "shuttles")
    return COMPANY_RULES.flag_spellings(companies).union(
        SHUTTLE_RULES.flag_spellings(shuttles)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three cleaned tables: missing values, distinct values, range and mean."""
    tables = zip(
        ("shuttles", "companies", "reviews"), Market(spark, data_dir).cleaned()
    )
    return union_tables(
        "table_name", {name: profile_columns(df) for name, df in tables}
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, unmatched rows, output row count and the most frequent key for both model input joins."""
    shuttles, companies, reviews = Market(spark, data_dir).tables(
        "shuttles", "companies", "reviews"
    )
    join_audits = {
        "shuttles_reviews": audit_join_keys(shuttles, reviews, "id", "shuttle_id"),
        "shuttles_companies": audit_join_keys(shuttles, companies, "company_id", "id"),
    }
    return union_tables("join_name", join_audits)


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate company and shuttle ids, whether their rows conflict, and how many rows fan out in joins."""
    shuttles, companies, reviews = Market(spark, data_dir).tables(
        "shuttles", "companies", "reviews"
    )
    duplicates = {
        "companies": audits.find_duplicate_ids(companies, shuttles, "company_id"),
        "shuttles": audits.find_duplicate_ids(shuttles, reviews, "shuttle_id"),
    }
    return union_tables("table_name", duplicates)


def heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join keys: shuttles with at least 1% of reviews and companies with at least 1% of shuttles."""
    market = Market(spark, data_dir)

    def find_skewed_keys(key_column: str) -> DataFrame:
        table_name, key = key_column.split(".")
        return find_heavy_hitters(market.table(table_name), key, _HEAVY_HITTER_FRACTION)

    join_keys = ("reviews.shuttle_id", "shuttles.company_id")
    results = run_concurrently(
        spark, *(partial(find_skewed_keys, key) for key in join_keys)
    )
    return union_tables("key_column", dict(zip(join_keys, results))).withColumnRenamed(
        "row_count", "row_estimate"
    )


def row_loss_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows dropped for missing values in each column, including columns the model does not use."""
    return audits.row_loss_by_column(*Market(spark, data_dir).cleaned())


def shuttle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shuttle's training row count, or the reason it is excluded."""
    return audits.shuttle_coverage(*Market(spark, data_dir).cleaned())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training row count and approximate distinct shuttle and company counts per shuttle type."""
    grouped_by_type = (
        Market(spark, data_dir).condensed_model_input().groupBy("shuttle_type")
    )
    return grouped_by_type.agg(
        F.sum(WEIGHT).alias("row_count"),
        approximate_distinct("shuttle_id").alias("shuttle_estimate"),
        approximate_distinct("company_id").alias("company_estimate"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between complete offers and the training data, per month and column."""
    market = Market(spark, data_dir)
    offers = complete_offers(
        market.table("offers"), utc_month("offered_at").alias("offer_month")
    )
    drift = measure_drift(market.model_input(), offers, MODEL_COLUMNS, "offer_month")
    return drift.withColumnsRenamed(
        {"row_count": "offer_count", "period_mean": "month_mean"}
    )
