"""Directory layout and storage access for job outputs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from farewright.errors import NotStoredError
from farewright.sources.location import Location
from farewright.sources.model_store import ModelStore
from farewright.sources.report_store import ReportStore
from farewright.sources.scratch import create_scratch_folder
from farewright.sources.tables import read_table, write_table
from farewright.sources.versions import VersionedFolder, new_version

_RUN_VERSION_FILE = "_RUN_VERSION"


@dataclass(frozen=True)
class Workspace:
    """`tables/` and `rejects/` hold the latest run's Parquet output; `models/` and `reports/` retain every version;
    `runs/` records job start times; `streams/` has one directory per streaming or incremental job.
    """

    spark: SparkSession
    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary workspace scoped to the Spark application."""
        return cls(spark, create_scratch_folder(spark, "workspace"))

    @classmethod
    def or_scratch(cls, spark: SparkSession, workspace: Self | None) -> Self:
        """Return `workspace` if provided, otherwise a temporary workspace."""
        return workspace or cls.in_scratch(spark)

    def write(
        self, table: str, df: DataFrame, run_version: str | None = None
    ) -> DataFrame:
        """Overwrite a table, record the run version, and return the stored table."""
        stored_df = write_table(df, self._table(table).path)
        (self._table(table) / _RUN_VERSION_FILE).write_text(
            run_version or new_version()
        )
        return stored_df

    def read(self, table: str) -> DataFrame:
        """Read a table, raising `NotStoredError` if it is missing or only partially written."""
        if not self._table(table).is_finished():
            raise NotStoredError(f"{self._table(table).path} holds no finished table")
        return read_table(self.spark, self._table(table).path)

    def written_by(self, table: str) -> str | None:
        """Return the version of the run that wrote a table, or None if no completed write is recorded."""
        version_file = self._table(table) / _RUN_VERSION_FILE
        return (
            version_file.read_text()
            if self._table(table).is_finished() and version_file.exists()
            else None
        )

    def rejects_path(self, name: str) -> str:
        return f"{self.root}/rejects/{name}"

    def stream_path(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def models(self, name: str = "price") -> ModelStore:
        return ModelStore(self.spark, self.model_path(name))

    def report(self, name: str) -> ReportStore:
        return ReportStore(self.spark, f"{self.root}/reports/{name}")

    def starts(self, job: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/runs/{job}")

    def _table(self, name: str) -> Location:
        return Location(self.spark, f"{self.root}/tables/{name}")
