"""DuckDB SQL equivalents of the `evaluation` plans."""

from farewright.market.schemas import FEATURES
from farewright.plans.inputs_sql import (
    MAE,
    MAX_ERROR,
    MISSING_FEATURES,
    PREDICTION,
    R2_SCORE,
    SCORES,
    WITH_MARKET,
)

PREDICTED_OFFERS = (
    f"{WITH_MARKET} SELECT offer_id, price, prediction FROM predicted_offers"
)

LATEST_R2_SCORE = (
    f"{WITH_MARKET} SELECT count(*) AS offer_count, {R2_SCORE} FROM predicted_offers"
)

LATEST_MAE = (
    f"{WITH_MARKET} SELECT count(*) AS offer_count, {MAE} FROM predicted_offers"
)

LATEST_MAX_ERROR = (
    f"{WITH_MARKET} SELECT count(*) AS offer_count, {MAX_ERROR} FROM predicted_offers"
)

LATEST_SCORES = f"""{WITH_MARKET}
SELECT model_version, count(*) AS offer_count, {SCORES} FROM predicted_offers GROUP BY model_version"""

SCORES_BY_TYPE = f"""{WITH_MARKET}
SELECT shuttle_type, count(*) AS offer_count, {SCORES}
FROM predicted_offers WHERE shuttle_type IS NOT NULL GROUP BY shuttle_type"""

SCORES_BY_VERSION = f"""{WITH_MARKET}, scored AS (
    SELECT model_version, count(*) AS offer_count, {SCORES}
    FROM (SELECT *, {PREDICTION} AS prediction FROM complete_offers, saved_models WHERE finished)
    GROUP BY model_version
)
SELECT *, (row_number() OVER (ORDER BY mae, model_version DESC))::INTEGER AS mae_rank FROM scored"""

POINT_IN_TIME_SCORES = f"""{WITH_MARKET}, dated AS (
    SELECT *, (SELECT max(model_version) FROM saved_models WHERE finished AND saved_at <= offered_at) AS model_version
    FROM distinct_offers
)
SELECT offer_id, model_version, IF({MISSING_FEATURES} = '', {PREDICTION}, NULL) AS prediction
FROM dated LEFT JOIN saved_models USING (model_version)"""

PRICE_BAND_CONFUSION = f"""{WITH_MARKET}, sorted AS (
    SELECT list(price ORDER BY price) AS prices FROM predicted_offers
), quartiles AS (
    SELECT [prices[ceil(len(prices) * band / 4)::BIGINT] FOR band IN [1, 2, 3]] AS cuts FROM sorted
), banded AS (
    SELECT 1 + len([cut FOR cut IN cuts IF cut < price]) AS actual,
           1 + len([cut FOR cut IN cuts IF cut < prediction]) AS predicted
    FROM predicted_offers, quartiles
)
SELECT a::INTEGER AS actual_band, p::INTEGER AS predicted_band,
       (SELECT count(*) FROM banded WHERE actual = a AND predicted = p) AS offer_count
FROM range(1, 5) AS actual_bands(a), range(1, 5) AS predicted_bands(p)"""

CALIBRATION_DECILES = f"""{WITH_MARKET}, ranked AS (
    SELECT *, 1 + 10 * (row_number() OVER (ORDER BY prediction, offer_id) - 1) // count(*) OVER () AS tenth
    FROM predicted_offers
)
SELECT tenth::INTEGER AS decile, count(*) AS offer_count, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(price) AS mean_price, {MAE}
FROM ranked GROUP BY tenth"""

PREDICTION_INTERVALS = f"""{WITH_MARKET}, usable AS (
    SELECT * FROM tried_offers WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)}
), calibration AS (
    SELECT list_sort(list(abs(price - prediction)))[least(count(*), ceil(0.9 * (count(*) + 1))::BIGINT)] AS margin
    FROM usable WHERE isfinite(price)
)
SELECT offer_id, prediction, prediction - margin AS lower_price, prediction + margin AS upper_price
FROM usable, calibration WHERE price IS NULL OR isnan(price)"""

COMPANY_PRICE_GAP = f"""{WITH_MARKET}
SELECT company_id, (SELECT min(company_name) FROM companies WHERE id = company_id) AS company_name,
       count(*) AS offer_count, count(*) FILTER (price > prediction) AS offers_above,
       avg(price) AS mean_price, avg(prediction) AS mean_prediction,
       avg(price) / nullif(avg(prediction), 0) AS price_ratio
FROM predicted_offers WHERE company_id IS NOT NULL GROUP BY company_id"""

MISPRICED_SHUTTLES = f"""{WITH_MARKET}, means AS (
    SELECT shuttle_type, shuttle_id, count(*) AS row_count, avg(price) AS mean_price,
           avg({PREDICTION}) AS mean_prediction
    FROM model_input, latest_model GROUP BY shuttle_type, shuttle_id
)
SELECT shuttle_type, shuttle_id, (row_number() OVER by_gap)::INTEGER AS gap_rank, row_count, mean_price, mean_prediction
FROM means
WINDOW by_gap AS (PARTITION BY shuttle_type ORDER BY abs(mean_price - mean_prediction) DESC, shuttle_id)
QUALIFY gap_rank <= 20"""
