"""Streaming jobs that maintain the capacity report and a rolling confusion matrix."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farewright.functions.calendar import utc_day
from farewright.market.schemas import LABEL_PAIRS, SHUTTLE_UPDATES
from farewright.operators.changes import filter_active_rows
from farewright.operators.columns import complete_rows, select_columns
from farewright.sources.report_store import ReportStore
from farewright.sources.updated_table import UpdatedTable
from farewright.streaming.base import StreamJob


@dataclass
class LiveCapacity(StreamJob):
    """Maintains the row count and mean passenger capacity per shuttle type as updates to `shuttles` arrive.

    Each batch subtracts the replaced rows from the totals and adds the new ones. The changed rows and
    the totals are committed together under the batch ID, so replaying a batch is idempotent.
    """

    name = "capacity_by_type"

    shuttles: DataFrame

    def result(self) -> DataFrame:
        return self._totals().selectExpr(
            "shuttle_type",
            "shuttle_rows",
            "try_divide(DOUBLE(seats), stated) AS passenger_capacity",
        )

    @cached_property
    def _listings(self) -> UpdatedTable:
        return UpdatedTable(self.spark, self.table_path, "id")

    def _totals(self) -> DataFrame:
        log = self._listings.log
        return log.read(log.entries()[-1:], "totals")

    def _writer(self) -> DataStreamWriter:
        if not self._listings.log.exists():
            initial_df = select_columns(
                self.shuttles, ["id", "shuttle_type", "passenger_capacity"]
            )
            self._listings.create(
                initial_df,
                totals=_sum_capacity_deltas(_compute_capacity_deltas(initial_df, 1)),
            )
        return (
            self._reader(SHUTTLE_UPDATES)
            .parquet(self.source)
            .writeStream.foreachBatch(self._apply)
        )

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        listings = self._listings
        if listings.log.has_applied(str(batch_id)):
            return
        with listings.merging(str(batch_id), updates_df) as (entry, new_df):
            old_df = filter_active_rows(listings.state_of(new_df.select("id")))
            deltas_df = _compute_capacity_deltas(old_df, -1).union(
                _compute_capacity_deltas(filter_active_rows(new_df), 1)
            )
            listings.log.write(
                entry, "totals", _sum_capacity_deltas(self._totals().union(deltas_df))
            )
        if listings.needs_snapshot():
            listings.compact(totals=self._totals())


def _compute_capacity_deltas(shuttles_df: DataFrame, sign: int) -> DataFrame:
    """Return each row's signed contribution to its type's totals. Integer arithmetic keeps retractions exact."""
    return shuttles_df.filter("shuttle_type IS NOT NULL").selectExpr(
        "shuttle_type",
        f"{sign}L AS shuttle_rows",
        f"IF(passenger_capacity IS NULL, 0L, {sign}L) AS stated",
        f"{sign} * CAST(coalesce(passenger_capacity, 0) AS DECIMAL(38, 0)) AS seats",
    )


def _sum_capacity_deltas(deltas_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in deltas_df.columns[1:])
    return deltas_df.groupBy("shuttle_type").agg(*sum_exprs).filter("shuttle_rows > 0")


@dataclass
class RollingConfusion(StreamJob):
    """Counts label pairs, including late data, in sliding windows of `days` days starting at each UTC midnight.

    The state holds one count per day and label pair. Counts are expanded into windows only when the report is saved.
    """

    name = "confusion_matrix"

    days: int = 7

    def result(self) -> DataFrame:
        return ReportStore(self.spark, self.table_path).load()

    def _writer(self) -> DataStreamWriter:
        pairs_df = self._reader(LABEL_PAIRS).parquet(self.source)
        valid_df = complete_rows(
            pairs_df.select(utc_day("labelled_at").alias("day"), "actual", "predicted")
        )
        return (
            valid_df.groupBy(valid_df.columns)
            .count()
            .writeStream.outputMode("complete")
            .foreachBatch(self._publish)
        )

    def _publish(self, daily_counts_df: DataFrame, _batch_id: int) -> None:
        exploded_df = daily_counts_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(self.days - 1)))
        )
        window_groups = exploded_df.groupBy(
            F.date_sub("day", "age").alias("window_start"), "actual", "predicted"
        )
        ReportStore(self.spark, self.table_path).save(
            window_groups.agg(F.sum("count").alias("pair_count"))
        )
