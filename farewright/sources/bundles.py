"""Bundles are tables that store one raw file per row, a common way to archive many small files."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.operators.columns import require_columns
from farewright.sources.location import Location
from farewright.sources.raw_files import resolve


def unpack_bundle(bundle_df: DataFrame, content_column: str, folder: str) -> int:
    """Write each row's string or binary `content_column` to a file in `folder`. Returns the number of files.

    Names are percent-encoded to prevent path traversal and to keep files from being treated as hidden;
    `restore_bundle_file_names` decodes them. Files are written atomically, so tasks can be retried and the
    folder can be used as a streaming source.
    """
    require_columns(bundle_df, ["file_name", content_column])
    target_uri = Location(bundle_df.sparkSession, folder).qualified
    fs, root = resolve(target_uri)
    fs.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs, task_root = resolve(target_uri)
        for batch in batches:
            for name, data in zip(batch["file_name"].to_pylist(), batch["data"]):
                temp_path = f"{task_root}/.{uuid.uuid4().hex}"
                with task_fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(data.as_buffer())
                task_fs.move(temp_path, f"{task_root}/{_escape_file_name(name)}")
            yield pa.record_batch({"files": [len(batch)]})

    files_df = bundle_df.select(
        "file_name", F.col(content_column).cast("binary").alias("data")
    )
    return (
        files_df.mapInArrow(write_files, "files bigint")
        .agg(F.sum("files"))
        .collect()[0][0]
        or 0
    )


def restore_bundle_file_names(df: DataFrame) -> DataFrame:
    """Restore the original `file_name` of rows read from an unpacked bundle."""
    return df.withColumn("file_name", F.url_decode("file_name"))


def _escape_file_name(name: str) -> str:
    escaped = quote(name, safe="")
    return (
        f"%{ord(escaped[0]):02X}{escaped[1:]}"
        if escaped.startswith((".", "_"))
        else escaped
    )
