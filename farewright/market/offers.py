"""Offers are flights to be priced. They may be delivered more than once, so they are deduplicated by `offer_id`."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from farewright.functions.missing import all_finite
from farewright.market.schemas import MODEL_COLUMNS, PRICE
from farewright.models.linear import LinearModel
from farewright.operators.columns import require_columns


def deduplicate_offers(offers: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per offer with `offer_id` and the given columns. Only these columns are shuffled.

    Rows with the same id are exact duplicates, so streaming state only needs to hold the ids.
    """
    require_columns(
        offers,
        ["offer_id", *(name for name in columns if isinstance(name, str))],
        "offers",
    )
    projected = offers.select("offer_id", *columns)
    if not offers.isStreaming:
        return projected.distinct()
    # Streaming deduplication has no map-side combine, so a heavily duplicated offer would skew a single task.
    return projected.mapInArrow(
        _deduplicate_within_batches, projected.schema.toNullable()
    ).dropDuplicates(["offer_id"])


def filter_finite(offers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is null, NaN or infinite."""
    require_columns(offers, columns, "offers")
    return offers.filter(all_finite(columns))


def complete_offers(offers: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Return the id, `keep_cols`, features and price of each distinct offer whose features and price are finite."""
    return deduplicate_offers(
        filter_finite(offers, MODEL_COLUMNS), *keep_cols, *MODEL_COLUMNS
    )


def predicted_offers(
    offers: DataFrame, model: LinearModel, *keep_cols: str | Column
) -> DataFrame:
    """Return the id, `keep_cols`, price and model `prediction` of each distinct complete offer."""
    require_columns(offers, model.features, "offers")
    return deduplicate_offers(
        filter_finite(offers, MODEL_COLUMNS),
        *keep_cols,
        PRICE,
        model.formula().alias("prediction")
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["offer_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
