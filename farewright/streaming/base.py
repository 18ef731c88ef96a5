"""Base class for streaming jobs: file source, checkpointing, and available-now or processing-time triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farewright.session import settings_applied

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# By default, Spark skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


@dataclass
class StreamJob(ABC):
    """A streaming job that reads new files from `source` and writes its checkpoint and outputs to `folder`.

    `bytes_per_batch` limits the micro-batch size; a larger backlog is split across batches. `state_partitions`
    defaults to the session's shuffle partitions, and can't be changed once the job has run.
    """

    name: ClassVar[str]

    spark: SparkSession
    source: str
    folder: str
    _: KW_ONLY
    bytes_per_batch: int = 256 * 1024**3
    state_partitions: int | None = None

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream and configure its sink."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every `interval` (e.g. '1 minute'), or use `availableNow` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in self._settings().items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session settings at startup, so they can be restored immediately afterwards.
        with settings_applied(self.spark, settings):
            return (
                self._writer()
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/checkpoint")
            )

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Backfill by appending each batch to the source as Parquet and processing it, then return the result."""
        for batch_df in batches:
            batch_df.write.mode("append").parquet(self.source)
            self.catch_up()
        return self.result()

    @property
    def table_path(self) -> str:
        """Path of the output table."""
        return f"{self.folder}/table"

    def _reader(self, schema: StructType | str) -> DataStreamReader:
        return self.spark.readStream.schema(schema).options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge=_MAX_FILE_AGE
        )

    def _settings(self) -> dict[str, str]:
        """Return the default Spark settings for this stream. Values set on the session take precedence."""
        return {
            # State such as deduplication keys is unbounded, so store it on disk.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }
