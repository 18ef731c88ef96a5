"""A merge-on-read table that applies batches of row updates without a full rewrite."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farewright.functions.sql import column
from farewright.operators import changes
from farewright.operators.columns import select_columns
from farewright.session import run_concurrently
from farewright.sources.batch_log import BatchLog
from farewright.sources.buckets import BUCKET_BYTES
from farewright.sources.location import Location

BATCHES_PER_SNAPSHOT = 32

_ROWS = "rows"
_REJECTED = "rejected"


class UpdatedTable:
    """A keyed table maintained by merging updates, as described in `operators.changes`.

    A merge reads only the buckets containing its keys and writes only the changed rows, which readers apply on
    top of the latest snapshot. The table is compacted every `batches_per_snapshot` merges to keep reads cheap.
    `derived_keys` maps each derived table that should also be bucketed to its key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        bucket_bytes: int = BUCKET_BYTES,
        derived_keys: Mapping[str, str] | None = None,
    ):
        self.log = BatchLog(
            spark, path, {_ROWS: key, **(derived_keys or {})}, bucket_bytes
        )
        self.key = key
        self.batches_per_snapshot = batches_per_snapshot

    def create(self, df: DataFrame, **derived_tables: DataFrame) -> None:
        """Write the initial snapshot, along with any derived tables."""
        self._write_snapshot(changes.to_initial_state(df), derived_tables)

    def merge(self, batch_id: str, updates_df: DataFrame) -> bool:
        """Merge a batch of updates idempotently. Returns False, and does nothing, if it was already applied."""
        if self.log.has_applied(batch_id):
            return False
        with self.merging(batch_id, updates_df):
            pass
        if self.needs_snapshot():
            self.compact()
        return True

    @contextmanager
    def merging(
        self, batch_id: str, updates_df: DataFrame
    ) -> Iterator[tuple[Location, DataFrame]]:
        """Yield the batch's log entry and effective updates, then commit the merge when the block completes.

        Until then, readers see the previous state and the block can write derived tables to the entry.
        """
        updates_df = select_columns(updates_df, self.log.columns(_ROWS))
        state_df = self.state(near=updates_df.select(column(self.key)))
        with self.log.adding_batch(batch_id) as entry:
            effective_df, _ = run_concurrently(
                self.log.spark,
                lambda: self.log.write(
                    entry,
                    _ROWS,
                    changes.filter_newer_updates(updates_df, state_df, self.key),
                ),
                lambda: self.log.write(
                    entry, _REJECTED, updates_df.filter(column(self.key).isNull())
                ),
            )
            yield entry, effective_df

    def needs_snapshot(self) -> bool:
        return len(self.log.entries()) > self.batches_per_snapshot

    def compact(self, **derived_tables: DataFrame) -> None:
        """Compact all batches into a new snapshot, along with the current rows of the derived tables."""
        self._write_snapshot(self.state(), derived_tables)

    def state(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows and tombstones, each with the update that produced it, if any.

        If `near`, a single-column DataFrame of keys, is given, only the buckets containing those keys are read
        and the result is correct only for those keys.
        """
        snapshot, *batches = self.log.entries()
        snapshot_df = self.log.read([snapshot], _ROWS, near)
        if not batches:
            return snapshot_df
        return changes.apply_updates(
            snapshot_df, self.log.read(batches, _ROWS, near), self.key
        )

    def state_of(self, keys_df: DataFrame) -> DataFrame:
        """Return `state` filtered to the keys in a single-column DataFrame."""
        return changes.semi_join(
            self.state(near=keys_df), self.key, keys_df, keys_df.columns[0]
        )

    def read(self) -> DataFrame:
        """Return the active rows. `update_id` identifies the applied update and is null for rows never updated."""
        return changes.filter_active_rows(self.state()).drop(
            "updated_at", changes.WITHDRAWN
        )

    def changed_in(self, batches: list[Location]) -> DataFrame:
        """Return the effective updates from the given log entries."""
        return self.log.read(batches, _ROWS)

    def rejected(self) -> DataFrame:
        """Return the updates rejected for having a null key, across all batches."""
        batches = self.log.all_batches()
        return self.log.read(batches, _REJECTED) if batches else self.state().limit(0)

    def _write_snapshot(
        self, state_df: DataFrame, derived_tables: dict[str, DataFrame]
    ) -> None:
        with self.log.adding_snapshot() as entry:
            self.log.write_all(entry, {_ROWS: state_df, **derived_tables})
