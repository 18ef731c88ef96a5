"""DuckDB SQL equivalents of the `quality` plans."""

from pyspark.sql.types import DoubleType, LongType

from farewright.market.schemas import (
    MODEL_COLUMNS,
    RAW_COMPANIES,
    RAW_SHUTTLES,
    REVIEWS,
)
from farewright.plans.inputs_sql import (
    STRIPPED_PRICE,
    STRIPPED_RATING,
    NUMBER_PATTERN,
    WITH_MARKET,
)

_UNION = "\nUNION ALL\n"

UNREADABLE_NUMBERS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, id, {name} AS raw_text FROM {table}
        WHERE NOT regexp_full_match({stripped_expr}, '{NUMBER_PATTERN}') AND lower(trim({stripped_expr}, ' ')) <> 'nan'"""
    for table, name, stripped_expr in [
        ("companies", "company_rating", STRIPPED_RATING),
        ("shuttles", "price", STRIPPED_PRICE),
    ]
)

FLAG_SPELLINGS = _UNION.join(
    f"""SELECT '{name}' AS column_name, {name} AS raw_text, coalesce({name} = 't', false) AS parsed,
               count(*) AS row_count
        FROM {table} GROUP BY {name}"""
    for table, name in [
        ("companies", "iata_approved"),
        ("shuttles", "d_check_complete"),
        ("shuttles", "moon_clearance_complete"),
    ]
)


def _build_profile_sql(table: str, source: str, name: str, is_numeric: bool) -> str:
    value_expr = f"IF(isnan({name}::DOUBLE), NULL, {name})" if is_numeric else name
    finite_expr = (
        f"IF(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)"
        if is_numeric
        else "NULL::DOUBLE"
    )
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({value_expr}) AS missing_count, count(DISTINCT {value_expr}) AS distinct_count,
           min({finite_expr}) AS min_value, max({finite_expr}) AS max_value, avg({finite_expr}) AS mean_value
    FROM {source}"""


COLUMN_PROFILE = WITH_MARKET + _UNION.join(
    _build_profile_sql(
        table,
        source,
        field.name,
        field.name in MODEL_COLUMNS or field.dataType in (LongType(), DoubleType()),
    )
    for table, source, schema in [
        ("companies", "clean_companies", RAW_COMPANIES),
        ("shuttles", "clean_shuttles", RAW_SHUTTLES),
        ("reviews", "reviews", REVIEWS),
    ]
    for field in schema
)

JOIN_KEY_AUDIT = _UNION.join(
    f"""(
    WITH l AS (SELECT {left_key} AS k FROM shuttles), r AS (SELECT {right_key} AS k FROM {right_table}),
         matched AS (SELECT count(*) AS n FROM l JOIN r USING (k) GROUP BY k)
    SELECT 'shuttles_{right_table}' AS join_name,
           (SELECT count(*) FROM l) AS left_rows,
           (SELECT count(*) FROM r) AS right_rows,
           (SELECT count(*) FROM l WHERE k IS NULL) AS left_null_keys,
           (SELECT count(*) FROM r WHERE k IS NULL) AS right_null_keys,
           (SELECT count(k) FROM l ANTI JOIN r USING (k)) AS left_unmatched,
           (SELECT count(k) FROM r ANTI JOIN l USING (k)) AS right_unmatched,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM matched) AS joined_rows,
           (SELECT coalesce(max(n), 0) FROM matched) AS largest_key_rows)"""
    for left_key, right_table, right_key in [
        ("id", "reviews", "shuttle_id"),
        ("company_id", "companies", "id"),
    ]
)

REPEATED_IDS = _UNION.join(
    f"""SELECT '{table}' AS table_name, id, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
               (SELECT count(*) FROM {child_table} r WHERE r.{foreign_key} = t.id) AS referring_rows
        FROM {table} t WHERE id IS NOT NULL GROUP BY t.id HAVING count(*) > 1"""
    for table, child_table, foreign_key in [
        ("companies", "shuttles", "company_id"),
        ("shuttles", "reviews", "shuttle_id"),
    ]
)

HEAVY_JOIN_KEYS = _UNION.join(
    f"""SELECT '{table}.{key}' AS key_column, {key} AS key_value, count(*) AS row_estimate,
               (sum(count(*)) OVER ())::BIGINT AS total_rows
        FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY 100 * row_estimate >= total_rows"""
    for table, key in [("reviews", "shuttle_id"), ("shuttles", "company_id")]
)

_JOINED_COLUMNS = [
    *(
        name.replace("home_port", "home_port_x")
        for name in RAW_SHUTTLES.names
        if name != "id"
    ),
    *REVIEWS.names,
    *(name.replace("home_port", "home_port_y") for name in RAW_COMPANIES.names),
]
_MISSING_COLUMN_EXPRS = ", ".join(
    f"IF({name} IS NULL OR typeof({name}) = 'DOUBLE' AND {name}::VARCHAR LIKE '%nan', ['{name}'], [])"
    for name in _JOINED_COLUMNS
)

ROW_LOSS_BY_COLUMN = f"""{WITH_MARKET}, gaps AS (
    SELECT flatten([{_MISSING_COLUMN_EXPRS}]) AS missing FROM joined WHERE shuttle_id IS NOT NULL AND company_id IS NOT NULL
)
SELECT column_name, column_name IN {MODEL_COLUMNS} AS is_model_column,
       (SELECT count(*) FROM gaps WHERE list_contains(missing, column_name)) AS missing_rows,
       (SELECT count(*) FROM gaps WHERE missing = [column_name]) AS sole_cause_rows,
       (SELECT count(*) FROM gaps) AS joined_rows,
       (SELECT count(*) FROM model_input) AS kept_rows
FROM unnest({_JOINED_COLUMNS}) AS names(column_name)"""

SHUTTLE_COVERAGE = f"""{WITH_MARKET}, counted AS (
    SELECT s.id AS shuttle_id,
           (SELECT count(*) FROM reviews r WHERE r.shuttle_id = s.id) AS review_rows,
           (SELECT count(*) FROM model_input m WHERE m.shuttle_id = s.id) AS model_rows,
           count(c.id) > 0 AS owned
    FROM shuttles s LEFT JOIN companies c ON s.company_id = c.id WHERE s.id IS NOT NULL GROUP BY s.id
)
SELECT * EXCLUDE (owned),
       CASE WHEN review_rows = 0 THEN 'no_review' WHEN NOT owned THEN 'no_company'
            WHEN model_rows = 0 THEN 'incomplete' ELSE 'used' END AS status
FROM counted"""

_CELLS = f"""unnest({list(MODEL_COLUMNS)}) AS column_name,
           unnest([{", ".join(f"{name}::DOUBLE" for name in MODEL_COLUMNS)}]) AS value"""

FEATURE_DRIFT = f"""{WITH_MARKET}, recent AS (
    SELECT strftime(make_timestamp(epoch_us(offered_at)), '%Y-%m') AS offer_month, {_CELLS}
    FROM complete_offers WHERE offered_at IS NOT NULL
), samples AS (
    SELECT *, 0 AS old, 1 AS new FROM recent
    UNION ALL
    SELECT *, 1, 0 FROM (SELECT DISTINCT offer_month FROM recent), (SELECT {_CELLS} FROM model_input)
), shares AS (
    SELECT *, sum(old) OVER up_to / sum(old) OVER whole - sum(new) OVER up_to / sum(new) OVER whole AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY offer_month, column_name), up_to AS (whole ORDER BY value)
)
SELECT offer_month, column_name, sum(new)::BIGINT AS offer_count, avg(value) FILTER (old = 1) AS baseline_mean,
       avg(value) FILTER (new = 1) AS month_mean, max(abs(gap)) AS distance
FROM shares GROUP BY offer_month, column_name HAVING sum(old) > 0"""
