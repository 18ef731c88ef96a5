"""DuckDB SQL equivalents of the `preparation` plans."""

from farewright.market.schemas import MODEL_COLUMNS
from farewright.plans.inputs_sql import (
    STRIPPED_PRICE,
    STRIPPED_RATING,
    NUMBER_PATTERN,
    WITH_MARKET,
)

STORED_REVIEWS = "SELECT * FROM reviews"

PARSED_FLAGS = "SELECT id, iata_approved AS raw_text, coalesce(iata_approved = 't', false) AS parsed FROM companies"

PARSED_PERCENTAGES = f"""
SELECT id, company_rating AS raw_text,
       IF(regexp_full_match({STRIPPED_RATING}, '{NUMBER_PATTERN}'), TRY_CAST({STRIPPED_RATING} AS DOUBLE) / 100, NULL)
           AS parsed
FROM companies"""

PARSED_MONEY = f"""
SELECT id, price AS raw_text,
       IF(regexp_full_match({STRIPPED_PRICE}, '{NUMBER_PATTERN}'), TRY_CAST({STRIPPED_PRICE} AS DOUBLE), NULL) AS parsed
FROM shuttles"""

CLEAN_COMPANIES = f"{WITH_MARKET} SELECT * FROM clean_companies"

CLEAN_SHUTTLES = f"{WITH_MARKET} SELECT * FROM clean_shuttles"

COMPLETE_REVIEWS = """
SELECT * FROM reviews
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(review_scores_rating) AND NOT isnan(comfort_score)"""

REVIEWED_SHUTTLES = f"{WITH_MARKET} SELECT * FROM clean_shuttles JOIN reviews ON id IS NOT DISTINCT FROM shuttle_id"

REVIEWED_SHUTTLES_WITHOUT_ID = f"SELECT * EXCLUDE (id) FROM ({REVIEWED_SHUTTLES})"

JOINED_MARKET = f"{WITH_MARKET} SELECT * FROM joined"

MODEL_INPUT = f"{WITH_MARKET} SELECT * FROM model_input"

FEATURES_AND_PRICE = (
    f"{WITH_MARKET} SELECT review_id, {', '.join(MODEL_COLUMNS)} FROM model_input"
)
