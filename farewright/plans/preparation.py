"""Individual steps of training data preparation: parsing, cleaning, joining and splitting."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions import text
from farewright.jobs.prepare import (
    CLEAN_COMPANIES,
    CLEAN_SHUTTLES,
    MODEL_INPUT,
    clean_and_report,
)
from farewright.jobs.train import split_for_training
from farewright.jobs.workspace import Workspace
from farewright.market import cleaning
from farewright.market.model_input import join_market
from farewright.market.schemas import PRICE
from farewright.operators import columns
from farewright.operators.joins import inner_join
from farewright.parameters import load_parameters
from farewright.plans.inputs import Market


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews from Parquet, preserving column types."""
    return Market(spark, data_dir).table("reviews")


def parquet_sink(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the reviews to the workspace as Parquet and return the written table."""
    return Workspace.or_scratch(spark, workspace).write(
        "reviews", Market(spark, data_dir).table("reviews")
    )


def parse_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's approval flag as raw text and as a boolean."""
    return _select_raw_and_parsed(
        Market(spark, data_dir).table("companies"), "iata_approved", text.parse_flag
    )


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's rating as raw text and as a fraction."""
    return _select_raw_and_parsed(
        Market(spark, data_dir).table("companies"), "company_rating", text.parse_percent
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shuttle's price as raw text and as a number."""
    return _select_raw_and_parsed(
        Market(spark, data_dir).table("shuttles"), "price", text.parse_money
    )


def clean_companies(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Parse company flags and ratings and write the cleaned table. Unparseable ratings are quarantined."""
    workspace = Workspace.or_scratch(spark, workspace)
    raw_df = Market(spark, data_dir).table("companies")
    return workspace.write(
        CLEAN_COMPANIES,
        clean_and_report(workspace, cleaning.COMPANY_RULES, raw_df, strict),
    )


def clean_shuttles(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Parse shuttle flags and prices and write the cleaned table. Unparseable prices are quarantined."""
    workspace = Workspace.or_scratch(spark, workspace)
    raw_df = Market(spark, data_dir).table("shuttles")
    return workspace.write(
        CLEAN_SHUTTLES,
        clean_and_report(workspace, cleaning.SHUTTLE_RULES, raw_df, strict),
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with no missing values."""
    return columns.complete_rows(Market(spark, data_dir).table("reviews"))


def join_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned shuttles to their reviews with a null-safe inner join."""
    shuttles, reviews = Market(spark, data_dir).tables("shuttles", "reviews")
    return inner_join(
        cleaning.SHUTTLE_RULES.clean(shuttles),
        reviews,
        "id",
        "shuttle_id",
        skewed="right",
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop `id` from the shuttle-review join, since it duplicates `shuttle_id`."""
    return columns.drop_columns(join_reviews(spark, data_dir), "id")


def join_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shuttles, reviews and companies with null-safe joins, keeping rows with missing values."""
    return join_market(*Market(spark, data_dir).cleaned(), match_nulls=True)


def model_input(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write and return the training table: joined shuttle, review and company rows with no missing values."""
    return Workspace.or_scratch(spark, workspace).write(
        MODEL_INPUT, Market(spark, data_dir).model_input()
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the review id, the features in configured order, and the price from the model input."""
    df = Market(spark, data_dir).model_input()
    return columns.select_features(
        df, load_parameters().features, PRICE, keep=["review_id"]
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the configured train/test split to the model input, recording each row's assignment in `side`."""
    return split_for_training(
        Market(spark, data_dir).model_input(), load_parameters()
    ).rows


def _select_raw_and_parsed(
    table: DataFrame, name: str, parse: Callable[[Column], Column]
) -> DataFrame:
    raw_df = columns.select_columns(table, ["id", name]).toDF("id", "raw_text")
    return raw_df.withColumn("parsed", parse(F.col("raw_text")))
