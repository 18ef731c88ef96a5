"""Reports on the fleet, its prices and an external classifier's predictions."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from farewright.market.audits import fleet_summary
from farewright.market.schemas import MODEL_COLUMNS, PRICE
from farewright.operators import confusion, means
from farewright.operators.columns import complete_rows, select_columns
from farewright.operators.sketches import approximate_quantiles
from farewright.plans.inputs import Market
from farewright.sources.tables import create_small_table

_PRICE_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average every numeric and boolean column of the cleaned shuttles per type, ordered by type."""
    return means.group_means(
        Market(spark, data_dir).clean_shuttles(), "shuttle_type"
    ).orderBy("shuttle_type")


def capacity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean passenger capacity per shuttle type, with bar chart positions ordered by type."""
    capacity_df = means.group_means(
        Market(spark, data_dir).table("shuttles"),
        "shuttle_type",
        ["passenger_capacity"],
    )
    return means.build_bar_series(capacity_df, "shuttle_type", "passenger_capacity")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of the listed price per shuttle type."""
    prices_df = complete_rows(
        select_columns(
            Market(spark, data_dir).clean_shuttles(), ["shuttle_type", PRICE]
        )
    )
    quantiles_df = approximate_quantiles(
        prices_df, "shuttle_type", PRICE, _PRICE_QUANTILES
    )
    return quantiles_df.withColumnRenamed("value_count", "price_count")


def company_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's rating, fleet, prices and reviews without join fan-out from duplicate listings."""
    return fleet_summary(*Market(spark, data_dir).cleaned())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation of the features and price. Constant columns have null correlation."""
    moments = Market(spark, data_dir).training_moments()
    pair_stats = [
        (
            col_a,
            col_b,
            moments.covariance([col_a], [col_b]).item(),
            moments.correlation(col_a, col_b),
        )
        for col_a, col_b in combinations_with_replacement(MODEL_COLUMNS, 2)
    ]
    return create_small_table(
        spark,
        pair_stats,
        "column_a string, column_b string, covariance double, correlation double",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense confusion matrix from the label pairs, with one row per cell."""
    return confusion.confusion_matrix(Market(spark, data_dir).table("label_pairs"))


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the confusion matrix to one row per actual label and one column per predicted label."""
    return confusion.pivot_confusion_matrix(
        Market(spark, data_dir).table("label_pairs")
    )


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's precision, recall and F1 for each class."""
    return confusion.compute_class_metrics(
        confusion.count_pairs(Market(spark, data_dir).table("label_pairs"))
    )
