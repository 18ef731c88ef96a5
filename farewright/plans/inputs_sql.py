"""DuckDB CTEs and SQL expressions shared by the other `*_sql` modules."""

from farewright.market.schemas import FEATURES, MODEL_COLUMNS

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
STRIPPED_RATING = "replace(company_rating, '%', '')"
STRIPPED_PRICE = "replace(replace(price, '$', ''), ',', '')"

PREDICTION = " + ".join(
    [
        "intercept",
        *(
            f"IF(coef_{name} IS NULL, 0, coef_{name} * {name}::DOUBLE)"
            for name in FEATURES
        ),
    ]
)
MISSING_FEATURES = "concat_ws(',', {})".format(
    ", ".join(
        f"IF(coef_{name} IS NOT NULL AND isfinite({name}::DOUBLE) IS NOT TRUE, '{name}', NULL)"
        for name in FEATURES
    )
)

R2_SCORE = """
    CASE WHEN count(*) < 2 THEN 'nan'::DOUBLE
         WHEN min(price) = max(price) THEN bool_and(price = prediction)::DOUBLE
         ELSE 1 - avg((price - prediction) ** 2) / var_pop(price) END AS r2_score"""
MAE = "avg(abs(price - prediction)) AS mae"
MAX_ERROR = "max(abs(price - prediction)) AS max_error"
SCORES = f"{R2_SCORE}, {MAE}, {MAX_ERROR}"

_CLEAN_SHUTTLE_COLUMNS = f"""* REPLACE (
        d_check_complete IS NOT DISTINCT FROM 't' AS d_check_complete,
        moon_clearance_complete IS NOT DISTINCT FROM 't' AS moon_clearance_complete,
        IF(regexp_full_match({STRIPPED_PRICE}, '{NUMBER_PATTERN}'), TRY_CAST({STRIPPED_PRICE} AS DOUBLE), NULL)
            AS price)"""


def _build_join_sql(shuttles: str) -> str:
    return f"""
    SELECT s.* EXCLUDE (id) RENAME (home_port AS home_port_x), r.*, c.* RENAME (home_port AS home_port_y)
    FROM {shuttles} s
    JOIN reviews r ON s.id IS NOT DISTINCT FROM r.shuttle_id
    JOIN clean_companies c ON s.company_id IS NOT DISTINCT FROM c.id"""


_COMPLETE_ROW_PREDICATE = "COLUMNS(*) IS NOT NULL AND NOT isnan(review_scores_rating) AND NOT isnan(comfort_score)"

WITH_MARKET = f"""
WITH clean_companies AS (
    SELECT * REPLACE (
        iata_approved IS NOT DISTINCT FROM 't' AS iata_approved,
        IF(regexp_full_match({STRIPPED_RATING}, '{NUMBER_PATTERN}'), TRY_CAST({STRIPPED_RATING} AS DOUBLE), NULL)
            / 100 AS company_rating)
    FROM companies
), clean_shuttles AS (
    SELECT {_CLEAN_SHUTTLE_COLUMNS} FROM shuttles
), last_updates AS (
    SELECT {_CLEAN_SHUTTLE_COLUMNS} FROM shuttle_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
), updated_shuttles AS (
    SELECT *, NULL::BIGINT AS update_id FROM clean_shuttles ANTI JOIN last_updates USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (updated_at, withdrawn) FROM last_updates WHERE withdrawn IS NOT TRUE
), joined AS ({_build_join_sql("clean_shuttles")}
), model_input AS (
    SELECT * FROM joined WHERE {_COMPLETE_ROW_PREDICATE}
), updated_model_input AS (
    SELECT * FROM ({_build_join_sql("(SELECT * EXCLUDE (update_id) FROM updated_shuttles)")}) WHERE {_COMPLETE_ROW_PREDICATE}
), distinct_offers AS (
    SELECT DISTINCT * FROM offers
), complete_offers AS (
    SELECT * FROM distinct_offers WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in MODEL_COLUMNS)}
), latest_model AS (
    SELECT * FROM saved_models WHERE finished ORDER BY model_version DESC LIMIT 1
), tried_offers AS (
    SELECT *, {MISSING_FEATURES} AS missing_features, IF(missing_features = '', {PREDICTION}, NULL) AS prediction
    FROM distinct_offers, latest_model
), predicted_offers AS (
    SELECT *, {PREDICTION} AS prediction FROM complete_offers, latest_model
)"""
