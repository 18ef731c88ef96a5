"""Versioned outputs. Each save creates an immutable folder named with a UTC timestamp."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from farewright.errors import NotStoredError, VersionExistsError
from farewright.sources.location import Location

# Version names are UTC timestamps such as 2025-08-31T08.31.40.973Z, so they sort chronologically.
_VERSION_FORMAT = "%Y-%m-%dT%H.%M.%S.%fZ"


def new_version(existing_versions: Iterable[str] = ()) -> str:
    """Generate a version name from the current time, advanced past `existing_versions` if the clock is behind."""
    timestamp = datetime.now(UTC).replace(tzinfo=None)
    for name in existing_versions:
        with suppress(ValueError):
            timestamp = max(
                timestamp,
                datetime.strptime(name, _VERSION_FORMAT) + timedelta(milliseconds=1),
            )
    return timestamp.isoformat(timespec="milliseconds").replace(":", ".") + "Z"


class VersionedFolder:
    """Versioned storage for one output. A version is committed by its `_SUCCESS` marker, which is written last."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def versions(self) -> list[str]:
        """Return the committed versions, oldest first."""
        return sorted(self.newest_first())

    def latest(self) -> str | None:
        """Return the committed version whose name sorts last, or None if there are none."""
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[str]:
        """Iterate over the committed versions, newest first, checking each marker lazily."""
        return (
            name
            for name in reversed(self.root.names())
            if (self.root / name).is_finished()
        )

    def locate(self, version: str | None = None) -> Location:
        """Return the folder of the given version (default: latest)."""
        name = self.latest() if version is None else _validate_version(version)
        if name is None or not (self.root / name).is_finished():
            raise NotStoredError(
                f"{self.root.path} has no finished version {version or ''}".rstrip()
            )
        return self.root / name

    @contextmanager
    def saving(self, version: str | None = None) -> Iterator[Location]:
        """Yield the folder for a new version, and commit it if the block exits without an error."""
        folder = self.root / (
            new_version(self.root.names())
            if version is None
            else _validate_version(version)
        )
        if folder.exists():
            raise VersionExistsError(f"{folder.path} exists already")
        yield folder
        folder.mark_finished()


def _validate_version(version: str) -> str:
    if not version or version.startswith((".", "_")) or "/" in version:
        raise ValueError(f"{version!r} can't name a version")
    return version
