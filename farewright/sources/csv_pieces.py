"""Split large CSV files at record boundaries, allowing for line breaks in quoted fields.

A line starts either inside or outside quotes, and a task in the middle of a file can't know which. Each task
therefore scans its split under both assumptions, and a window over the file's splits resolves the actual state
(based on Ge et al., "Speculative distributed CSV data parsing for big data analytics", 2019).
"""

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farewright.sources.entries import OVERLONG_RECORD
from farewright.sources.raw_files import FileList, open_files

SPLIT_BYTES = 32 * 1024 * 1024
COMPRESSED_SUFFIX = ".gz"

_QUOTE_STATE_SCHEMA = "start_if_outside bigint, start_if_inside bigint, open_if_outside int, open_if_inside int"

# A quote opens a field only at the field's start. Anywhere else it is a literal character.
_QUOTING_PATTERN = r'(?<![^{separator}\r\n])"(?:[^"]++|"")*+"|(?<=[^{separator}\r\n])"'
_BALANCED_QUOTES_PATTERN = r'(?:[^"]++|' + _QUOTING_PATTERN + r")*+"
_RECORD_PATTERN = r'(?:[^"\n]++|' + _QUOTING_PATTERN + r")*+\n"


def plan_file_splits(
    files: FileList, separator: str, split_bytes: int | None, max_record_bytes: int
) -> DataFrame:
    """Return the `file_name`, `path`, `start` and `stop` of each split, packed into partitions.

    Compressed files and files of up to `split_bytes` (all files if it is None) get one split and aren't read here.
    A file that can't be split, e.g. because of an unterminated quote, gets one split with a rejection `reason`.
    """
    splits_df = files.table.selectExpr(
        "*", "0L AS start", "size AS stop", "STRING(NULL) AS reason"
    )
    if split_bytes and files.largest_bytes > split_bytes:
        should_split = (F.col("size") > split_bytes) & ~F.col("path").endswith(
            COMPRESSED_SUFFIX
        )
        unaligned_df = files.table.where(should_split).selectExpr(
            "*", f"explode(sequence(0L, size - 1, {split_bytes})) AS start"
        )
        unaligned_df = files.share_out(
            unaligned_df.withColumn("position", F.expr("position + start")),
            4 * SPLIT_BYTES,
        )
        splits_df = splits_df.where(~should_split).unionByName(
            _align_splits_to_records(
                unaligned_df, separator, split_bytes, max_record_bytes
            )
        )
    return files.share_out(splits_df, SPLIT_BYTES)


def find_last_record_end(text: str, separator: str) -> int:
    """Return the end offset of the last complete record. `text` must start at a record boundary."""
    return re.match(
        f"(?:{_RECORD_PATTERN})*+".format(separator=re.escape(separator)), text
    ).end()


def _align_splits_to_records(
    splits_df: DataFrame, separator: str, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Advance each split boundary to the start of the next record."""
    schema = StructType([*splits_df.schema, *StructType.fromDDL(_QUOTE_STATE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    max_split_bytes = split_bytes + max_record_bytes

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, split in open_files(batches):
            quote_states = _scan_quote_states(
                *_read_complete_lines(
                    file, split["start"], split["start"] + split_bytes, max_split_bytes
                ),
                separator,
            )
            yield pa.record_batch(
                [[value] for value in (*split.values(), *quote_states)],
                schema=arrow_schema,
            )

    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # A split with the same end state under both assumptions resolves the quote state. Later splits keep or flip it.
    resolves_state = F.col("open_if_outside") == F.col("open_if_inside")
    return (
        splits_df.mapInArrow(scan_splits, schema)
        .withColumn(
            "flips",
            F.coalesce(F.sum("open_if_outside").over(preceding_window), F.lit(0)),
        )
        .withColumn(
            "settled",
            F.coalesce(
                F.max(F.when(resolves_state, F.col("flips"))).over(preceding_window),
                F.lit(0),
            ),
        )
        .withColumn(
            "start",
            F.expr("IF((flips - settled) % 2 = 0, start_if_outside, start_if_inside)"),
        )
        .where("start IS NOT NULL")
        .withColumn("stop", F.coalesce(F.lead("start").over(ordered_window), "size"))
        .withColumn(
            "reason",
            F.when(
                F.max(F.expr("stop - start")).over(file_window) > max_split_bytes,
                OVERLONG_RECORD,
            ),
        )
        .where("reason IS NULL OR start = 0")
        .select(*splits_df.columns, "stop", "reason")
    )


def _read_complete_lines(
    file: pa.NativeFile, start: int, stop: int, max_line_bytes: int
) -> tuple[int | None, bytes]:
    """Return the start offset and bytes of the lines that follow a line break within the split or start the file."""
    reader = io.BufferedReader(file)
    reader.seek(start)
    if start > 0 and not reader.readline(stop - start).endswith(b"\n"):
        return None, b""
    offset = reader.tell()
    return offset, reader.read(stop - offset) + reader.readline(max_line_bytes)


def _scan_quote_states(
    offset: int | None, lines: bytes, separator: str
) -> tuple[int | None, int | None, int, int]:
    """Return the first record's offset and whether a quote is left open, for a start outside and inside quotes."""
    outside_quotes = lines.removeprefix(BOM_UTF8) if offset == 0 else lines
    inside_quotes = b'"' + lines
    record_pattern, balanced_pattern = (
        pattern.format(separator=re.escape(separator)).encode()
        for pattern in (_RECORD_PATTERN, _BALANCED_QUOTES_PATTERN)
    )
    partial_record = re.match(record_pattern, inside_quotes)
    ends_in_quotes = (
        int(re.match(balanced_pattern, text).end() < len(text))
        for text in (outside_quotes, inside_quotes)
    )
    return (
        offset,
        offset + partial_record.end() - 1 if partial_record else None,
        *ends_in_quotes,
    )
