"""Storage layout for incrementally updated tables: a snapshot, then one folder per applied batch."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farewright.errors import NotStoredError
from farewright.session import run_concurrently
from farewright.sources.buckets import BUCKET_BYTES, get_bucket_paths, write_buckets
from farewright.sources.location import Location
from farewright.sources.versions import VersionedFolder

_SNAPSHOT = "snapshot"
_BATCH_PREFIX = "batch-"


class BatchLog:
    """An append-only, single-writer log of numbered entries, each holding a set of Parquet datasets.

    An entry is committed only once all its datasets are written, and a retry gets a new folder. Partial
    writes are therefore invisible to readers, and nothing is ever overwritten.

    `keys` maps dataset names to the column they are bucketed by, so key lookups read only a few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Mapping[str, str],
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self._keys = keys
        self._bucket_bytes = bucket_bytes
        self._folder = VersionedFolder(spark, path)
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def has_applied(self, batch_id: str) -> bool:
        root = self._folder.root
        return any(
            (root / name).is_finished()
            for name in root.names()
            if _parse_entry_label(name) == _BATCH_PREFIX + batch_id
        )

    def history(self) -> list[Location]:
        """Return every committed entry, starting with the first snapshot."""
        return [self._folder.root / name for name in self._folder.versions()]

    def all_batches(self) -> list[Location]:
        """Return every applied batch, including those before the latest snapshot."""
        return [
            entry
            for entry in self.history()
            if _parse_entry_label(entry.name) != _SNAPSHOT
        ]

    def entries(self) -> list[Location]:
        """Return the latest snapshot, followed by the batches applied since."""
        entries = []
        for name in self._folder.newest_first():
            entries.insert(0, self._folder.root / name)
            if _parse_entry_label(name) == _SNAPSHOT:
                return entries
        raise NotStoredError(f"No table is stored in {self._folder.root.path}")

    def adding_snapshot(self) -> AbstractContextManager[Location]:
        """Yield the folder for a new snapshot, which supersedes all earlier entries when the block completes."""
        return self._adding(_SNAPSHOT)

    def adding_batch(self, batch_id: str) -> AbstractContextManager[Location]:
        """Yield the folder for a new batch, which is committed when the block completes."""
        return self._adding(_BATCH_PREFIX + batch_id)

    def write(self, entry: Location, dataset: str, df: DataFrame) -> DataFrame:
        """Write one dataset of a new entry and read it back from storage."""
        if dataset in self._keys:
            write_buckets(df, self._keys[dataset], entry / dataset, self._bucket_bytes)
        else:
            df.write.parquet((entry / dataset).path)
        self._schemas.setdefault(dataset, df.schema)
        return self.read([entry], dataset)

    def write_all(self, entry: Location, datasets: dict[str, DataFrame]) -> None:
        """Write several parts of a new entry side by side."""
        run_concurrently(
            self.spark,
            *(
                partial(self.write, entry, dataset, df)
                for dataset, df in datasets.items()
            ),
        )

    def read(
        self, entries: list[Location], dataset: str, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a dataset from one or more entries into a single DataFrame.

        If `near`, a single-column DataFrame of keys, is given, only the buckets for those keys are read.
        """
        folders = [entry / dataset for entry in entries]
        reader = self.spark.read.option("recursiveFileLookup", True)
        if dataset not in self._schemas:
            self._schemas[dataset] = reader.parquet(folders[0].path).schema
        schema = self._schemas[dataset]
        paths = [folder.path for folder in folders]
        if near is not None:
            paths = get_bucket_paths(
                folders, near.select(near[0].cast(schema[self._keys[dataset]].dataType))
            )
        return reader.schema(schema).parquet(*paths)

    def columns(self, dataset: str) -> list[str]:
        """Return the column names of a dataset in the first snapshot."""
        return (
            self._schemas[dataset].names
            if dataset in self._schemas
            else self.read(self.history()[:1], dataset).columns
        )

    def _adding(self, label: str) -> AbstractContextManager[Location]:
        sequence_number = (
            max(
                (int(name.partition("-")[0]) for name in self._folder.root.names()),
                default=0,
            )
            + 1
        )
        return self._folder.saving(f"{sequence_number:09d}-{label}")


def _parse_entry_label(entry_name: str) -> str:
    return entry_name.partition("-")[2]
