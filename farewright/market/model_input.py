"""Build the model input by joining each review to its shuttle and that shuttle's company."""

from functools import partial

from pyspark.sql import DataFrame

from farewright.operators.columns import (
    complete_rows,
    drop_columns,
    require_columns,
    select_columns,
)
from farewright.operators.condense import aggregate_by_key
from farewright.operators.joins import balanced_join, resolve_column_collisions
from farewright.operators.sizes import fits_broadcast
from farewright.sources.scratch import materialize

REVIEW_SCORE = "review_scores_rating"

_LISTING_ID = "_listing_id"


def build_model_input(
    shuttles: DataFrame, companies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Join the cleaned tables, dropping rows with a missing value in any column, even one the model doesn't use.

    Each table is filtered at its scan, so incomplete rows are neither sampled for hot keys nor shuffled.
    """
    return join_market(*map(complete_rows, (shuttles, companies, reviews)))


def condensed_model_input(
    shuttles: DataFrame, companies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build the model input with reviews pre-aggregated to one row per shuttle (see `operators.condense`).

    The score is the only review-level feature, so least squares gives the same results on this table.
    Individual reviews are never joined, so heavily reviewed shuttles cause no skew.
    """
    require_columns(reviews, ["shuttle_id", REVIEW_SCORE], "reviews")
    scores = aggregate_by_key(complete_rows(reviews), "shuttle_id", REVIEW_SCORE)
    return join_market(
        complete_rows(shuttles), complete_rows(companies), scores, reviews_grouped=True
    )


def join_market(
    shuttles: DataFrame,
    companies: DataFrame,
    reviews: DataFrame,
    match_nulls: bool = False,
    reviews_grouped: bool = False,
) -> DataFrame:
    """Return one row per matching shuttle, review and company, with columns named by `joined_column_names`.

    Reviews, by far the largest table, are shuffled at most once: unless both other tables can be broadcast,
    shuttles are joined to companies first. `reviews` may be a streaming DataFrame. If it is pre-aggregated to
    a few rows per shuttle (`reviews_grouped`), any hot keys are on the listings side instead.
    """
    require_columns(shuttles, ["id", "company_id"], "shuttles")
    require_columns(companies, ["id"], "companies")
    require_columns(reviews, ["shuttle_id"], "reviews")
    shuttle_aliases, review_aliases, company_aliases = joined_column_names(
        shuttles, companies, reviews
    )
    shuttles = shuttles.toDF(
        *(shuttle_aliases.get(name, _LISTING_ID) for name in shuttles.columns)
    )
    companies = companies.toDF(*company_aliases.values())
    reviews = reviews.toDF(*review_aliases.values())
    join = partial(balanced_join, match_nulls=match_nulls)
    review_keys = (review_aliases["shuttle_id"], _LISTING_ID)
    company_keys = (shuttle_aliases["company_id"], company_aliases["id"])
    if not reviews_grouped and fits_broadcast(shuttles) and fits_broadcast(companies):
        joined = join(join(reviews, shuttles, *review_keys), companies, *company_keys)
    else:
        listings = join(shuttles, companies, *company_keys)
        key_source = (shuttles, _LISTING_ID)
        if reviews_grouped:
            joined = join(
                listings,
                reviews,
                *reversed(review_keys),
                many_source=key_source,
                few_is_even=True
            )
        else:
            listings = materialize(listings) if reviews.isStreaming else listings
            joined = join(reviews, listings, *review_keys, few_source=key_source)
    return select_columns(
        joined,
        [
            *shuttle_aliases.values(),
            *review_aliases.values(),
            *company_aliases.values(),
        ],
    )


def joined_column_names(
    shuttles: DataFrame, companies: DataFrame, reviews: DataFrame
) -> list[dict[str, str]]:
    """Return the source-to-output column name mappings for shuttles, reviews and companies, in that order.

    The shuttle's id is omitted because it duplicates `shuttle_id`, so `id` is the company's. On a name
    collision, the left column gets the suffix `_x` and the right column `_y`.
    """
    shuttle_aliases, review_aliases = resolve_column_collisions(
        drop_columns(shuttles, "id").columns, reviews.columns
    )
    final_aliases, company_aliases = resolve_column_collisions(
        [*shuttle_aliases.values(), *review_aliases.values()], companies.columns
    )
    return [
        *(
            {name: final_aliases[aliases[name]] for name in aliases}
            for aliases in (shuttle_aliases, review_aliases)
        ),
        company_aliases,
    ]
