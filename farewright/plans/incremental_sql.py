"""DuckDB SQL equivalents of the `incremental` plans, computed over the full history in a single batch."""

from farewright.plans.inputs_sql import SCORES, WITH_MARKET

UPDATED_SHUTTLES = f"{WITH_MARKET} SELECT * FROM updated_shuttles"

UPDATED_MODEL_INPUT = f"{WITH_MARKET} SELECT * FROM updated_model_input"

STREAMED_MODEL_INPUT = f"{WITH_MARKET} SELECT * FROM model_input"

PRICED_OFFERS = f"""{WITH_MARKET}
SELECT offer_id, offered_at, model_version, prediction FROM tried_offers WHERE missing_features = ''"""

DAILY_ERROR = f"""{WITH_MARKET}
SELECT make_timestamp(epoch_us(offered_at))::DATE AS offer_day, count(*) AS offer_count, {SCORES}
FROM predicted_offers WHERE offered_at IS NOT NULL GROUP BY offer_day"""

UPDATED_CAPACITY = f"""{WITH_MARKET}
SELECT shuttle_type, count(*) AS shuttle_rows, avg(passenger_capacity) AS passenger_capacity
FROM updated_shuttles WHERE shuttle_type IS NOT NULL GROUP BY shuttle_type"""

ROLLING_CONFUSION = """
SELECT make_timestamp(epoch_us(labelled_at))::DATE - age::INTEGER AS window_start, actual, predicted,
       count(*) AS pair_count
FROM label_pairs, range(7) AS ages(age)
WHERE labelled_at IS NOT NULL AND actual IS NOT NULL AND predicted IS NOT NULL
GROUP BY window_start, actual, predicted"""
