"""Streaming jobs that ingest shuttle workbooks and build model input from reviews, appending to Parquet tables."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farewright.market import cleaning, schemas
from farewright.market.model_input import build_model_input
from farewright.session import clone_session
from farewright.sources.entries import UNREADABLE, ColumnSelection
from farewright.sources.location import Location
from farewright.sources.raw_files import FILE_OPEN_COST_BYTES, list_files
from farewright.sources.records import RawTable
from farewright.sources.scratch import temporary_scratch
from farewright.sources.tables import read_table, create_small_table
from farewright.sources.workbooks import WORKBOOK_BYTES_PER_TASK, WorkbookFormat
from farewright.streaming.base import StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EMPTY_FILES = "empty_files"


@dataclass
class WorkbookIngest(StreamJob):
    """Ingests each new shuttle workbook exactly once and appends its cleaned rows.

    Rejected files and rows don't fail the stream. They are written to a separate partition in the same commit.
    Spark's file source skips zero-byte files, so each is recorded once in a separate table, which is updated
    on every call to `catch_up` or `rejected`.
    """

    name = "workbook_ingest"

    def result(self) -> DataFrame:
        """Return the cleaned rows with their source `file_name`."""
        return self._stored("accepted").accepted(file_name=True)

    def rejected(self) -> DataFrame:
        """Return the rejected files and rows with their rejection reasons."""
        self._record_empty_files()
        empty_files_df = self._empty_files().selectExpr(
            "file_name", "'file' AS scope", f"'{UNREADABLE}' AS reason"
        )
        return (
            self._stored("rejected")
            .rejected()
            .unionByName(empty_files_df, allowMissingColumns=True)
        )

    def catch_up(self) -> None:
        # Tune for a backlog of thousands of small files. The file source rereads these settings for each batch.
        small_file_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": self.spark.sparkContext.defaultParallelism,
            "spark.sql.files.maxPartitionBytes": WORKBOOK_BYTES_PER_TASK,
            "spark.sql.files.openCostInBytes": FILE_OPEN_COST_BYTES,
        }
        replace(
            self, spark=clone_session(self.spark, small_file_settings)
        ).start().awaitTermination()
        self._record_empty_files()

    @temporary_scratch()
    def _record_empty_files(self) -> None:
        if (listing := list_files(self.spark, self.source)).empty_files:
            unrecorded_df = listing.table.filter("size = 0").join(
                self._empty_files(), "file_name", "left_anti"
            )
            unrecorded_df.select("file_name").write.mode("append").parquet(
                f"{self.folder}/{_EMPTY_FILES}"
            )

    def _empty_files(self) -> DataFrame:
        location = Location(self.spark, self.folder) / _EMPTY_FILES
        if not location.exists():
            return create_small_table(self.spark, [], "file_name string")
        return self.spark.read.schema("file_name string").parquet(location.path)

    def _writer(self) -> DataStreamWriter:
        return (
            self._entries.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self.table_path)
        )

    @cached_property
    def _entries(self) -> DataFrame:
        cols = schemas.RAW_SHUTTLES.names
        binary_df = self._reader(_BINARY_FILE_SCHEMA).load(self.source, "binaryFile")
        files_df = binary_df.withColumn("file_name", F.substring_index("path", "/", -1))
        raw = RawTable.from_entries(
            WorkbookFormat().decode(files_df, ColumnSelection(cols, cols)),
            schemas.RAW_SHUTTLES,
        )
        return cleaning.SHUTTLE_RULES.clean(raw.by_outcome())

    def _stored(self, outcome: str) -> RawTable:
        entries_df = self.spark.read.schema(self._entries.schema).parquet(
            self.table_path
        )
        return RawTable(
            entries_df.filter(F.col("outcome") == outcome), schemas.RAW_SHUTTLES.names
        )


@dataclass
class ModelInputStream(StreamJob):
    """Joins incoming reviews to cleaned shuttles and companies, and appends the complete rows.

    The query is stateless, so late reviews are never dropped. The output is a plain Parquet table for training.
    """

    name = "model_input"

    shuttles: DataFrame
    companies: DataFrame

    def result(self) -> DataFrame:
        return read_table(self.spark, self.table_path)

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option("path", self.table_path)

    def _settings(self) -> dict[str, str]:
        # The skewed shuttle keys vary between batches, so let AQE split skewed partitions at runtime.
        return super()._settings() | {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        }

    @cached_property
    def _rows(self) -> DataFrame:
        return build_model_input(
            self.shuttles,
            self.companies,
            self._reader(schemas.REVIEWS).parquet(self.source),
        )
