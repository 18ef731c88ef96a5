"""List raw files, partition them across tasks, and open them on the executors."""

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farewright.sources.location import Location
from farewright.sources.scratch import materialize_with_totals
from farewright.sources.tables import create_small_table

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Prefixes of Hadoop metadata files and spreadsheet lock files.
_HIDDEN_PREFIXES = (".", "_", "~$")
_QUALIFIED_PATH = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
FILE_OPEN_COST_BYTES = 16 * 1024

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "position": pa.int64(),
    }
)


def resolve(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop path to an Arrow file system and path."""
    scheme, host, path = _QUALIFIED_PATH.fullmatch(qualified_path).groups()
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    )
    return file_system, root.rstrip("/") + path


def open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.NativeFile, dict]]:
    """Open each row's `path` and yield `(file, row)`. File system connections are cached per folder."""
    resolve_folder = cache(resolve)
    for batch in batches:
        for row in batch.to_pylist():
            folder, _, name = row["path"].rpartition("/")
            file_system, path = resolve_folder(folder + "/")
            with file_system.open_input_file(path + name) as file:
                yield file, row


@dataclass(frozen=True)
class FileList:
    """A file listing (`table`, with `file_name`, `path` and `size`) and its summary statistics.

    `position` is a cumulative byte offset within each folder. It starts at a pseudorandom value and includes
    the cost of opening each file.
    """

    table: DataFrame
    files: int
    empty_files: int
    total_bytes: int
    largest_bytes: int

    def share_out(self, splits_df: DataFrame, bytes_per_task: int) -> DataFrame:
        """Repartition files or file splits by `position` so that each task reads about the same number of bytes."""
        total_cost = self.total_bytes + FILE_OPEN_COST_BYTES * self.files
        parallelism = splits_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(total_cost / bytes_per_task), min(self.files, parallelism), 1
        )
        return splits_df.repartitionById(
            num_tasks,
            F.expr(f"INT(position DIV {total_cost // num_tasks + 1} % {num_tasks})"),
        )


def list_files(spark: SparkSession, path: str) -> FileList:
    """List a single file, or all non-hidden files under a folder, in parallel and breadth-first.

    Unlike Spark's own listing, this keeps empty files so that audits can report them.
    """
    if not (root := Location(spark, path)).exists():
        raise FileNotFoundError(path)
    folders_df = create_small_table(
        spark, [("", root.qualified)], "file_name string, path string"
    )
    listing_df = None
    level_stats = []
    while True:
        level_df, stats = materialize_with_totals(
            folders_df.mapInArrow(_list_folders, from_arrow_schema(_LISTING_SCHEMA)),
            folders="count_if(size IS NULL)",
            files="count(size)",
            empty="count_if(size = 0)",
            total="coalesce(sum(size), 0)",
            largest="coalesce(max(size), 0)",
        )
        listing_df = level_df if listing_df is None else listing_df.union(level_df)
        level_stats.append(stats)
        if not stats.folders:
            _, files, empty, total, largest = zip(*level_stats)
            return FileList(
                listing_df.where("size IS NOT NULL"),
                sum(files),
                sum(empty),
                sum(total),
                max(largest),
            )
        folders_df = level_df.where("size IS NULL").repartition(
            min(stats.folders, spark.sparkContext.defaultParallelism)
        )


def _list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each folder's non-hidden children, with a null size for subfolders. A file path yields only itself."""
    for batch in batches:
        for folder in batch.to_pylist():
            file_system, root = resolve(folder["path"])
            if (info := file_system.get_file_info(root)).is_file:
                yield pa.record_batch(
                    [[info.base_name], [folder["path"]], [info.size], [0]],
                    schema=_LISTING_SCHEMA,
                )
                continue
            rows = []
            position = zlib.crc32(folder["file_name"].encode()) << 24
            for entry in file_system.get_file_info(fs.FileSelector(root)):
                if (
                    not entry.base_name.startswith(_HIDDEN_PREFIXES)
                    and entry.type != fs.FileType.NotFound
                ):
                    name, path = (
                        f"{folder[column]}/{entry.base_name}"
                        for column in ("file_name", "path")
                    )
                    rows.append(
                        {
                            "file_name": name.lstrip("/"),
                            "path": path,
                            "size": entry.size,
                            "position": position,
                        }
                    )
                    position += (entry.size or 0) + FILE_OPEN_COST_BYTES
            yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)
