"""DuckDB SQL equivalents of the CSV `ingestion` plans, parsing file contents with regular expressions."""

from farewright.functions.text import MISSING_TOKENS
from farewright.market.schemas import RAW_REVIEWS
from farewright.plans.inputs_sql import NUMBER_PATTERN

_WITH_RECORDS = rf"""
WITH files AS (
    SELECT 'company_files' AS table_name, * FROM company_files
    UNION ALL SELECT 'review_files', * FROM review_files
), lines AS (
    SELECT table_name, file_name, unnest(found) AS line, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(ltrim(file_text, chr(65279)), '(?:[^"\r\n]|"[^"]*")+') AS found FROM files)
), split AS (
    SELECT *, [IF(field[1] = '"', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM lines
), headers AS (
    SELECT table_name, file_name, fields AS header FROM split WHERE place = 1
), records AS (
    SELECT table_name, file_name, header, [IF(field IN {MISSING_TOKENS}, NULL, field) FOR field IN fields] AS cells
    FROM split JOIN headers USING (table_name, file_name)
    WHERE place > 1 AND len(fields) <= len(header)
)"""

_REVIEW_CELLS = ", ".join(
    f"cells[list_position(header, '{name}')] AS {name}" for name in RAW_REVIEWS.names
)

ACCEPTED_REVIEWS = f"""{_WITH_RECORDS}, texts AS (
    SELECT file_name, {_REVIEW_CELLS} FROM records
    WHERE table_name = 'review_files' AND list_has_all(header, {RAW_REVIEWS.names})
)
SELECT * REPLACE (
    TRY_CAST(review_id AS BIGINT) AS review_id,
    TRY_CAST(shuttle_id AS BIGINT) AS shuttle_id,
    TRY_CAST(review_scores_rating AS DOUBLE) AS review_scores_rating,
    TRY_CAST(comfort_score AS DOUBLE) AS comfort_score)
FROM texts
WHERE regexp_full_match(coalesce(COLUMNS('_id|score'), '0'), '{NUMBER_PATTERN}')
  AND (review_id IS NULL OR TRY_CAST(review_id AS BIGINT) = TRY_CAST(review_id AS DOUBLE))
  AND (shuttle_id IS NULL OR TRY_CAST(shuttle_id AS BIGINT) = TRY_CAST(shuttle_id AS DOUBLE))"""

INFERRED_TYPES = f"""{_WITH_RECORDS}, cells AS (
    SELECT table_name, unnest(header) AS column_name, unnest(cells) AS cell FROM records
    UNION ALL SELECT table_name, unnest(header), NULL FROM headers
)
SELECT table_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *'))
                 AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '{NUMBER_PATTERN}')) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM cells GROUP BY table_name, column_name"""
