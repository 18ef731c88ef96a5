"""Audits of row loss and join fan-out in the model input, computed without building it.

Reviews and companies are pre-aggregated to counts per key, so their duplicate keys never cause fan-out here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions.missing import all_present, nan_to_null
from farewright.market.model_input import REVIEW_SCORE, join_market, joined_column_names
from farewright.market.schemas import MODEL_COLUMNS
from farewright.operators.columns import require_columns
from farewright.operators.joins import balanced_join
from farewright.operators.profile import (
    count_by,
    get_missing_field_indices,
    find_duplicate_keys,
)


def find_duplicate_ids(
    df: DataFrame, referring_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the duplicate ids in `df`, each with the number of `referring_rows` that a join would fan out."""
    require_columns(referring_df, [foreign_key])
    reference_counts = count_by(
        referring_df, [F.col(foreign_key).alias("id")], "referring_rows"
    )
    return (
        find_duplicate_keys(df, "id")
        .join(reference_counts, "id", "left")
        .fillna({"referring_rows": 0})
    )


def row_loss_by_column(
    shuttles: DataFrame, companies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """For each model input column, count the joined rows where it is missing and where it is the only one missing."""
    names = [
        name
        for mapping in joined_column_names(shuttles, companies, reviews)
        for name in mapping.values()
    ]

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(rows) FILTER (WHERE {condition}), 0)"

    per_column_sql = ", ".join(
        f"struct({build_count_sql(f'array_contains(gaps, {index})')} AS missing_rows, "
        f"{build_count_sql(f'gaps = array({index})')} AS sole_cause_rows)"
        for index in range(len(names))
    )
    totals = _count_missing_patterns(shuttles, companies, reviews).selectExpr(
        f"array({per_column_sql}) AS losses",
        f"{build_count_sql('true')} AS joined_rows",
        f"{build_count_sql('size(gaps) = 0')} AS kept_rows",
    )
    name = F.lit(names)[F.col("place")]
    return totals.selectExpr("*", "posexplode(losses) AS (place, loss)").select(
        name.alias("column_name"),
        name.isin(*MODEL_COLUMNS).alias("is_model_column"),
        "loss.*",
        "joined_rows",
        "kept_rows",
    )


def _count_missing_patterns(
    shuttles: DataFrame, companies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count joined `rows` per missing-value pattern. `gaps` holds the indices of the missing model input columns."""
    require_columns(shuttles, ["id", "company_id"], "shuttles")
    require_columns(companies, ["id"], "companies")
    require_columns(reviews, ["shuttle_id"], "reviews")
    shuttle_schema = shuttles.drop("id").schema
    listings = shuttles.select(
        "id",
        "company_id",
        get_missing_field_indices(shuttle_schema).alias("shuttle_gaps"),
    )
    missing_review_fields = get_missing_field_indices(
        reviews.schema, len(shuttle_schema)
    ).alias("review_gaps")
    missing_company_fields = get_missing_field_indices(
        companies.schema, len(shuttle_schema) + len(reviews.schema)
    ).alias("company_gaps")
    joined = join_market(
        listings,
        count_by(companies, ["id", missing_company_fields], "company_rows"),
        count_by(reviews, ["shuttle_id", missing_review_fields], "review_rows"),
        reviews_grouped=True,
    )
    by_pattern = joined.groupBy(
        F.expr("concat(shuttle_gaps, review_gaps, company_gaps) AS gaps")
    )
    return by_pattern.agg(F.expr("sum(review_rows * company_rows) AS rows"))


def shuttle_coverage(
    shuttles: DataFrame, companies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each shuttle id's review count, model input row count and the reason it was dropped, if any."""
    require_columns(shuttles, ["id", "company_id"], "shuttles")
    require_columns(companies, ["id"], "companies")
    require_columns(reviews, ["shuttle_id"], "reviews")
    company_counts = companies.groupBy(F.col("id").alias("owner")).agg(
        F.count_if(all_present(companies.schema)).alias("owners")
    )
    listings = shuttles.filter("id IS NOT NULL").select(
        F.col("id").alias("shuttle_id"),
        "company_id",
        all_present(shuttles.schema).alias("complete"),
    )
    listing_counts = (
        balanced_join(listings, company_counts, "company_id", "owner", "left")
        .groupBy("shuttle_id")
        .agg(
            F.expr("count(owner) > 0 AS has_company"),
            F.expr("sum(owners) FILTER (WHERE complete) AS listings"),
        )
    )
    review_counts = reviews.groupBy("shuttle_id").agg(
        F.count("*").alias("reviews"),
        F.count_if(all_present(reviews.schema)).alias("complete_reviews"),
    )
    return listing_counts.join(review_counts, "shuttle_id", "left").selectExpr(
        "shuttle_id",
        "coalesce(reviews, 0) AS review_rows",
        "coalesce(listings * complete_reviews, 0) AS model_rows",
        """CASE WHEN reviews IS NULL THEN 'no_review'
                WHEN NOT has_company THEN 'no_company'
                WHEN listings * complete_reviews > 0 THEN 'used'
                ELSE 'incomplete' END AS status""",
    )


def fleet_summary(
    shuttles: DataFrame, companies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each company id's rating, distinct shuttle count, mean price and capacity, and review statistics.

    Each review counts once per company, even if its shuttle or the company has duplicate rows.
    """
    require_columns(
        shuttles, ["id", "company_id", "price", "passenger_capacity"], "shuttles"
    )
    require_columns(companies, ["id", "company_rating"], "companies")
    require_columns(reviews, ["shuttle_id", REVIEW_SCORE], "reviews")

    def sum_and_count(name: str) -> list:
        return [
            F.sum(nan_to_null(name)).alias(f"{name}_sum"),
            F.count(nan_to_null(name)).alias(f"{name}_count"),
        ]

    def mean(name: str):
        return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))

    review_stats = reviews.groupBy("shuttle_id").agg(
        F.count("*").alias("reviews"), *sum_and_count(REVIEW_SCORE)
    )
    shuttle_stats = shuttles.groupBy("company_id", "id").agg(
        *sum_and_count("price"), *sum_and_count("passenger_capacity")
    )
    shuttle_stats = balanced_join(
        shuttle_stats,
        review_stats,
        "id",
        "shuttle_id",
        "left",
        many_source=(shuttles, "id"),
    )
    fleet_stats = shuttle_stats.groupBy("company_id").agg(
        F.count("id").alias("shuttle_count"),
        mean("price").alias("mean_price"),
        mean("passenger_capacity").alias("mean_capacity"),
        F.sum("reviews").alias("review_count"),
        mean(REVIEW_SCORE).alias("mean_review_score"),
    )
    by_company = companies.filter("id IS NOT NULL").groupBy(
        F.col("id").alias("company_id")
    )
    ratings = by_company.agg(
        F.avg(nan_to_null("company_rating")).alias("company_rating")
    )
    return ratings.join(fleet_stats, "company_id", "left").fillna(
        {"shuttle_count": 0, "review_count": 0}
    )
