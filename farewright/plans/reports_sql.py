"""DuckDB SQL equivalents of the `reports` plans."""

from itertools import combinations_with_replacement

from farewright.market.schemas import MODEL_COLUMNS
from farewright.plans.inputs_sql import WITH_MARKET

GROUP_MEANS = f"""{WITH_MARKET}
SELECT shuttle_type, avg(COLUMNS(* EXCLUDE (shuttle_type, home_port, engine_type))::DOUBLE)
FROM clean_shuttles WHERE shuttle_type IS NOT NULL GROUP BY shuttle_type"""

CAPACITY_BY_TYPE = """
SELECT shuttle_type, avg(passenger_capacity) AS passenger_capacity,
       (row_number() OVER (ORDER BY shuttle_type))::INTEGER AS bar_position
FROM shuttles WHERE shuttle_type IS NOT NULL GROUP BY shuttle_type"""

COMPANY_FLEET_SUMMARY = f"""{WITH_MARKET}, ratings AS (
    SELECT id AS company_id, avg(company_rating) AS company_rating
    FROM clean_companies WHERE id IS NOT NULL GROUP BY id
), fleets AS (
    SELECT company_id, count(DISTINCT id) AS shuttles, avg(price) AS mean_price,
           avg(passenger_capacity) AS mean_capacity
    FROM clean_shuttles GROUP BY company_id
), reviewed AS (
    SELECT company_id, count(*) AS reviews,
           avg(review_scores_rating) FILTER (NOT isnan(review_scores_rating)) AS mean_review_score
    FROM (SELECT DISTINCT company_id, id FROM shuttles) JOIN reviews ON id = shuttle_id GROUP BY company_id
)
SELECT company_id, company_rating, coalesce(shuttles, 0) AS shuttle_count, mean_price, mean_capacity,
       coalesce(reviews, 0) AS review_count, mean_review_score
FROM ratings LEFT JOIN fleets USING (company_id) LEFT JOIN reviewed USING (company_id)"""

FEATURE_CORRELATIONS = WITH_MARKET + "\nUNION ALL".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, covar_pop({a}::DOUBLE, {b}::DOUBLE) AS covariance,
           IF(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}::DOUBLE, {b}::DOUBLE), NULL) AS correlation
    FROM model_input""" for a, b in combinations_with_replacement(MODEL_COLUMNS, 2))

_WITH_PAIRS = "WITH pairs AS (SELECT actual, predicted FROM label_pairs WHERE COLUMNS('actual|predicted') IS NOT NULL)"

CONFUSION_MATRIX = f"""{_WITH_PAIRS}
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM pairs WHERE actual = a.actual AND predicted = p.predicted) AS pair_count
FROM (SELECT DISTINCT actual FROM pairs) a, (SELECT DISTINCT predicted FROM pairs) p"""

LABEL_SCORES = f"""{_WITH_PAIRS}, counted AS (
    SELECT label,
           (SELECT count(*) FROM pairs WHERE actual = label) AS actual_count,
           (SELECT count(*) FROM pairs WHERE predicted = label) AS predicted_count,
           (SELECT count(*) FROM pairs WHERE actual = label AND predicted = label) AS correct_count
    FROM (SELECT actual AS label FROM pairs UNION SELECT predicted FROM pairs)
)
SELECT *, correct_count / nullif(predicted_count, 0) AS precision, correct_count / nullif(actual_count, 0) AS recall,
       2 * correct_count / (actual_count + predicted_count) AS f1
FROM counted"""
