"""Evaluation and error analysis of saved pricing models on offers and listings."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewright.functions import metrics
from farewright.functions.sql import is_finite, number
from farewright.market.offers import (
    complete_offers,
    deduplicate_offers,
    predicted_offers,
    filter_finite,
)
from farewright.market.schemas import FEATURES, PRICE
from farewright.models.linear import predict
from farewright.models.validation import score_predictions
from farewright.operators.condense import WEIGHT, compute_weighted_means
from farewright.operators.ranking import find_keys_at_ranks
from farewright.operators.sketches import approximate_quantiles
from farewright.plans.inputs import Market
from farewright.sources.scratch import materialize
from farewright.sources.tables import create_small_table

_PRICE_BANDS = 4
_CALIBRATION_GROUPS = 10
_COVERAGE_PERCENT = 90
_MISPRICED_PER_TYPE = 20
_ERROR_QUANTILES = (0.5, 0.9, 0.99)


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete offer's actual price and the latest model's prediction."""
    market = Market(spark, data_dir)
    predictions_df = predict(
        market.registry().load(), complete_offers(market.table("offers"))
    )
    return predictions_df.select("offer_id", PRICE, "prediction")


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's R squared on the complete offers."""
    return _compute_metric(spark, data_dir, "r2_score")


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's mean absolute error on the complete offers."""
    return _compute_metric(spark, data_dir, "mae")


def max_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's maximum absolute error on the complete offers."""
    return _compute_metric(spark, data_dir, "max_error")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's R squared, MAE and max error on the complete offers. R squared is also logged."""
    market = Market(spark, data_dir)
    model = market.registry().load()
    scores = score_predictions(predicted_offers(market.table("offers"), model), PRICE)
    schema = f"model_version string, offer_count bigint, {metrics.SCORE_SCHEMA}"
    return create_small_table(spark, [(model.version, *scores)], schema)


def metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's metrics per shuttle type to show where it underperforms."""
    predictions_df = _get_latest_predictions(
        Market(spark, data_dir), "shuttle_type"
    ).filter("shuttle_type IS NOT NULL")
    return predictions_df.groupBy("shuttle_type").agg(
        F.count("*").alias("offer_count"), *metrics.scores(PRICE)
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every completed model version on the same offers and rank by MAE, newest first on ties."""
    market = Market(spark, data_dir)
    predictions_df = market.registry().predict_with_each(
        complete_offers(market.table("offers"))
    )
    scores_df = predictions_df.groupBy("model_version").agg(
        F.count("*").alias("offer_count"), *metrics.scores(PRICE)
    )
    return scores_df.withColumn(
        "mae_rank", F.row_number().over(Window.orderBy("mae", F.desc("model_version")))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each completed model version's median and tail absolute errors, which the mean and max don't show."""
    market = Market(spark, data_dir)
    predictions_df = market.registry().predict_with_each(
        complete_offers(market.table("offers"))
    )
    errors_df = predictions_df.selectExpr(
        "model_version", f"abs({PRICE} - prediction) AS absolute_error"
    )
    quantiles_df = approximate_quantiles(
        errors_df, "model_version", "absolute_error", _ERROR_QUANTILES
    )
    return quantiles_df.withColumnRenamed("value_count", "offer_count")


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each offer's price with the latest model version as of its `offered_at` time."""
    market = Market(spark, data_dir)
    predictions_df = market.registry().predict_as_of(
        market.table("offers"), "offered_at"
    )
    return deduplicate_offers(predictions_df, "model_version", "prediction")


def price_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of actual versus predicted price bands, using exact price quartiles.

    A value equal to a cutoff belongs to the lower band.
    """
    predictions_df = materialize(
        _get_latest_predictions(Market(spark, data_dir)).drop("offer_id")
    )
    bands = range(1, _PRICE_BANDS + 1)
    _, cutoffs = find_keys_at_ranks(
        predictions_df,
        [PRICE],
        lambda n: [_ceil_div(band * n, _PRICE_BANDS) for band in bands[:-1]],
    )

    def build_band_expr(name: str) -> str:
        return " + ".join(
            ["1", *(f"INT({name} > {number(cutoff)})" for (cutoff,) in cutoffs)]
        )

    zero_counts = [(*band_pair, 0) for band_pair in product(bands, bands)]
    zero_counts_df = create_small_table(
        spark, zero_counts, "actual_band int, predicted_band int, offers bigint"
    )
    banded_df = zero_counts_df.union(
        predictions_df.selectExpr(
            build_band_expr(PRICE), build_band_expr("prediction"), "1L"
        )
    )
    return banded_df.groupBy("actual_band", "predicted_band").agg(
        F.sum("offers").alias("offer_count")
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and agreed prices within each exact prediction decile to detect bias."""
    predictions_df = materialize(_get_latest_predictions(Market(spark, data_dir)))

    def get_cutoff_ranks(n: int) -> list[int]:
        return [
            _ceil_div(decile * n, _CALIBRATION_GROUPS)
            for decile in range(1, _CALIBRATION_GROUPS)
        ]

    _, cutoffs = find_keys_at_ranks(
        predictions_df, ["prediction", "offer_id"], get_cutoff_ranks
    )
    above_cutoff_exprs = (
        f"INT(prediction > {number(value)} OR prediction = {number(value)} AND offer_id > {number(offer_id)})"
        for value, offer_id in cutoffs
    )
    return predictions_df.groupBy(
        F.expr(" + ".join(["1", *above_cutoff_exprs])).alias("decile")
    ).agg(
        F.count("*").alias("offer_count"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(PRICE).alias("mean_price"),
        metrics.mae(PRICE, "prediction").alias("mae"),
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted price and 90% prediction interval for each offer that has no agreed price yet.

    The margin is the split-conformal quantile of the model's absolute errors on offers with an agreed price.
    """
    market = Market(spark, data_dir)
    raw_predictions_df = predict(
        market.registry().load(), filter_finite(market.table("offers"), FEATURES)
    )
    predictions_df = materialize(
        deduplicate_offers(raw_predictions_df, PRICE, "prediction")
    )
    errors_df = predictions_df.filter(is_finite(PRICE)).selectExpr(
        f"abs({PRICE} - prediction) AS error"
    )
    _, quantiles = find_keys_at_ranks(
        errors_df,
        ["error"],
        lambda n: [min(n, _ceil_div(_COVERAGE_PERCENT * (n + 1), 100))],
    )
    margin = number(quantiles[0][0]) if quantiles else "DOUBLE(NULL)"
    return predictions_df.filter(f"{PRICE} IS NULL OR isnan({PRICE})").selectExpr(
        "offer_id",
        "prediction",
        f"prediction - {margin} AS lower_price",
        f"prediction + {margin} AS upper_price",
    )


def company_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's agreed prices with the latest model's predictions."""
    market = Market(spark, data_dir)
    gaps_df = (
        _get_latest_predictions(market, "company_id")
        .filter("company_id IS NOT NULL")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("offer_count"),
            F.count_if(F.col(PRICE) > F.col("prediction")).alias("offers_above"),
            F.avg(PRICE).alias("mean_price"),
            F.avg("prediction").alias("mean_prediction"),
        )
    )
    companies_by_id = market.table("companies").groupBy(F.col("id").alias("company_id"))
    company_names_df = companies_by_id.agg(F.min("company_name").alias("company_name"))
    return gaps_df.join(company_names_df, "company_id", "left").selectExpr(
        "company_id",
        "company_name",
        *gaps_df.columns[1:],
        "try_divide(mean_price, mean_prediction) AS price_ratio",
    )


def mispriced_shuttles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 shuttles per type by absolute gap between listed price and the latest model's prediction."""
    market = Market(spark, data_dir)
    listings_df = market.condensed_model_input().withColumn(
        "prediction", market.registry().load().formula()
    )
    shuttles_df = compute_weighted_means(
        listings_df, ["shuttle_type", "shuttle_id"], [PRICE, "prediction"]
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles few rows even for a large group.
    gap_window = Window.partitionBy("shuttle_type").orderBy(
        F.expr(f"abs({PRICE} - prediction)").desc(), "shuttle_id"
    )
    ranked_df = shuttles_df.withColumn("gap_rank", F.row_number().over(gap_window))
    return ranked_df.filter(F.col("gap_rank") <= _MISPRICED_PER_TYPE).selectExpr(
        "shuttle_type",
        "shuttle_id",
        "gap_rank",
        f"{WEIGHT} AS row_count",
        f"{PRICE} AS mean_price",
        "prediction AS mean_prediction",
    )


def _get_latest_predictions(market: Market, *keep: str) -> DataFrame:
    return predicted_offers(market.table("offers"), market.registry().load(), *keep)


def _compute_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return a single metric from `evaluate_model`, which raises if there are no offers."""
    return evaluate_model(spark, data_dir).select("offer_count", name)


def _ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)
