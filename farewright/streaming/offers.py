"""Streaming jobs for offer scoring, model error monitoring and incremental training.

Duplicates can arrive arbitrarily late, so these jobs set no watermark and keep every offer ID in state.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farewright.functions import metrics
from farewright.functions.calendar import utc_day
from farewright.market.offers import (
    complete_offers,
    deduplicate_offers,
    predicted_offers,
)
from farewright.market.schemas import FEATURES, MODEL_COLUMNS, OFFERS, PRICE
from farewright.models.least_squares import least_squares
from farewright.models.linear import LinearModel, try_predict
from farewright.models.moments import Moments, compute_group_moments
from farewright.session import cached
from farewright.sources.model_store import ModelStore
from farewright.sources.report_store import ReportStore
from farewright.sources.tables import create_small_table
from farewright.streaming.base import StreamJob


@dataclass
class OfferScoring(StreamJob):
    """Scores each incoming offer exactly once. Offers that can't be scored are written to a separate partition."""

    name = "offer_scores"

    model: LinearModel

    def result(self) -> DataFrame:
        """Return the scored offers with their predicted prices."""
        return self._stored("priced").select(
            "offer_id", "offered_at", "model_version", "prediction"
        )

    def unpriced(self) -> DataFrame:
        """Return the offers that couldn't be scored, with their missing features."""
        return self._stored("unpriced").select(
            "offer_id", "offered_at", "model_version", "missing_features"
        )

    def _writer(self) -> DataStreamWriter:
        return (
            self._scores()
            .writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self.table_path)
        )

    def _scores(self) -> DataFrame:
        predictions_df = try_predict(
            self.model, self._reader(OFFERS).parquet(self.source)
        )
        return deduplicate_offers(
            predictions_df, "offered_at", "prediction", "missing_features"
        ).withColumns(
            {
                "model_version": F.lit(self.model.version).cast("string"),
                "outcome": F.expr("IF(prediction IS NULL, 'unpriced', 'priced')"),
            }
        )

    def _stored(self, outcome: str) -> DataFrame:
        scores_df = self.spark.read.schema(self._scores().schema).parquet(
            self.table_path
        )
        return scores_df.filter(F.col("outcome") == outcome)


@dataclass
class DailyError(StreamJob):
    """Aggregates regression metrics per UTC day of `offered_at` and saves them as a report after each batch."""

    name = "daily_error"

    model: LinearModel

    def result(self) -> DataFrame:
        return ReportStore(self.spark, self.table_path).load()

    def _writer(self) -> DataStreamWriter:
        offers_df = (
            self._reader(OFFERS).parquet(self.source).filter("offered_at IS NOT NULL")
        )
        predictions_df = predicted_offers(
            offers_df, self.model, utc_day("offered_at").alias("offer_day")
        )
        metrics_df = predictions_df.groupBy("offer_day").agg(
            F.count("*").alias("offer_count"), *metrics.scores(PRICE)
        )
        return metrics_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, metrics_df: DataFrame, _batch_id: int) -> None:
        ReportStore(self.spark, self.table_path).save(metrics_df)


@dataclass
class RunningFit(StreamJob):
    """Incrementally fits the price model on all complete offers, saving a version for each batch with new ones.

    Each version stores its cumulative moments and batch ID, so a batch only processes its own rows and
    replaying it after a restart is idempotent.
    """

    name = "linear_fit"

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.folder}/models")

    def result(self) -> DataFrame:
        """Return the latest model's terms, each with the number of training offers as `offer_count`."""
        terms = []
        if version := self.models.latest():
            offer_count = round(self.models.notes(version)["moments"]["weight"])
            terms = [(*term, offer_count) for term in self.models.load(version).terms()]
        return create_small_table(
            self.spark, terms, "term string, coefficient double, offer_count bigint"
        )

    def _writer(self) -> DataStreamWriter:
        return complete_offers(
            self._reader(OFFERS).parquet(self.source)
        ).writeStream.foreachBatch(self._learn)

    def _learn(self, offers_df: DataFrame, batch_id: int) -> None:
        # Fully consume even a replayed batch so that its offer IDs are committed to the deduplication state.
        with cached(offers_df):
            moments = compute_group_moments(offers_df, MODEL_COLUMNS, None).get(None)
        latest_metadata = self.models.notes() if self.models.latest() else None
        if moments is None or (
            latest_metadata and latest_metadata["batch"] >= batch_id
        ):
            return
        if latest_metadata:
            moments = Moments.from_dict(latest_metadata["moments"]).merge(moments)
        model = least_squares(moments, FEATURES, PRICE)
        self.models.save(model, notes={"batch": batch_id, "moments": moments.to_dict()})
