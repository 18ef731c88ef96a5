"""Incrementally update the stored model input as reviews arrive and listings change."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.market.model_input import build_model_input
from farewright.operators import changes
from farewright.operators.columns import complete_rows, select_columns
from farewright.operators.joins import balanced_join
from farewright.sources.buckets import BUCKET_BYTES
from farewright.sources.scratch import materialize, temporary_scratch
from farewright.sources.updated_table import BATCHES_PER_SNAPSHOT, UpdatedTable


class ModelInputTable:
    """The incrementally maintained model input and its cleaned source tables. Always equivalent to a full rebuild.

    A batch writes rows for its new reviews and recomputes the rows for all reviews of the shuttles it changes;
    readers skip the superseded rows of those shuttles. Each batch is committed atomically and
    reads only the buckets of the affected shuttles, reviews and companies.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        bucket_keys = {"companies": "id", "reviews": "shuttle_id"}
        self.shuttles = UpdatedTable(
            spark, path, "id", batches_per_snapshot, bucket_bytes, bucket_keys
        )
        self.log = self.shuttles.log

    def create(
        self, shuttles: DataFrame, companies: DataFrame, reviews: DataFrame
    ) -> None:
        """Write the initial model input from the cleaned shuttles, cleaned companies and existing reviews."""
        model_input = build_model_input(shuttles, companies, reviews)
        self.shuttles.create(
            shuttles,
            companies=companies,
            reviews=complete_rows(reviews),
            model_input=model_input,
        )

    def apply(self, batch_id: str, reviews: DataFrame, updates: DataFrame) -> bool:
        """Idempotently apply a batch of new reviews and cleaned shuttle updates. Return False if already applied."""
        if self.log.has_applied(batch_id):
            return False
        initial_snapshot = self.log.history()[0]
        batches = self.log.all_batches()
        reviews = complete_rows(select_columns(reviews, self.log.columns("reviews")))
        with temporary_scratch(), self.shuttles.merging(batch_id, updates) as (
            entry,
            changed_shuttles,
        ):
            new_reviews = self.log.write(entry, "reviews", reviews)
            reviewed_shuttles = self.shuttles.state_of(new_reviews.select("shuttle_id"))
            affected_shuttles = changes.filter_active_rows(
                changes.apply_updates(reviewed_shuttles, changed_shuttles, "id")
            )
            affected_shuttles = materialize(
                affected_shuttles.drop(*changes.UPDATE_ORDER, changes.WITHDRAWN)
            )
            upserted_ids = changes.filter_active_rows(changed_shuttles).select("id")
            existing_reviews = self.log.read(
                [initial_snapshot, *batches], "reviews", near=upserted_ids
            )
            reviews_to_reprocess = changes.semi_join(
                existing_reviews, "shuttle_id", upserted_ids, "id"
            )
            companies = self.log.read(
                [initial_snapshot],
                "companies",
                near=affected_shuttles.select("company_id"),
            )
            self.log.write(
                entry,
                "model_input",
                build_model_input(
                    affected_shuttles,
                    companies,
                    new_reviews.union(reviews_to_reprocess),
                ),
            )
        if self.shuttles.needs_snapshot():
            self.compact()
        return True

    def read(self) -> DataFrame:
        """Return the model input as of the last committed batch."""
        entries = self.log.entries()
        *older_dfs, latest_df = (
            self.log.read([entry], "model_input") for entry in entries
        )
        if not older_dfs:
            return latest_df
        changed_shuttles = _union_with_index(
            [self.shuttles.changed_in([entry]) for entry in entries[1:]], first=1
        )
        last_change = changed_shuttles.groupBy(F.col("id").alias("_changed")).agg(
            F.max("_entry").alias("_changed_in")
        )
        joined_df = balanced_join(
            _union_with_index(older_dfs, first=0),
            last_change,
            "shuttle_id",
            "_changed",
            "left",
        )
        return select_columns(
            joined_df.filter("_entry >= coalesce(_changed_in, 0)"), latest_df.columns
        ).union(latest_df)

    def compact(self) -> None:
        """Compact all batches into a new snapshot, so that reads are a plain scan again.

        Companies and reviews are immutable, so they are not rewritten.
        """
        self.shuttles.compact(model_input=self.read())


def _union_with_index(dfs: list[DataFrame], first: int) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.withColumn("_entry", F.lit(index)) for index, df in enumerate(dfs, first)),
    )
