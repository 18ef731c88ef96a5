"""Reader for folders of CSV files whose headers, line endings and quoting vary between files.

Spark's built-in CSV source matches columns by position, rewrites line breaks inside quotes, and can't split
multiline files. This reader splits large files at record boundaries and maps columns by each file's own header.
"""

import codecs
import csv
import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farewright.sources import entries
from farewright.sources.csv_pieces import (
    COMPRESSED_SUFFIX,
    SPLIT_BYTES,
    plan_file_splits,
    find_last_record_end,
)
from farewright.sources.entries import ColumnSelection
from farewright.sources.raw_files import FileList
from farewright.sources.records import RawTable, read_raw

_MAX_LENGTH = 2**31 - 1
_GZIP_SIGNATURE = b"\x1f\x8b"
# Encodings in which quote, separator and line break bytes never occur inside a multi-byte character.
_SPLITTABLE_ENCODINGS = ("utf-8", "ascii", "iso8859-", "cp125")
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")
_CORRUPT_FILE_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error, UnicodeError)


@dataclass(frozen=True)
class CsvFormat:
    """CSV parsing options and split size limits.

    Files named `.gz` are decompressed, unless that already happened in transit. These files, and those in multi-byte
    encodings other than UTF-8, aren't splittable, so each is streamed by a single task. A file is rejected if a record
    or an unterminated quote would make a split exceed `piece_bytes` by more than `max_record_bytes`.
    """

    separator: str = ","
    encoding: str = "utf-8"
    piece_bytes: int = SPLIT_BYTES
    max_record_bytes: int = 4 * SPLIT_BYTES

    def __post_init__(self):
        if len(self.separator.encode()) != 1 or self.separator in '"\r\n':
            raise ValueError(
                f"The separator must be one ASCII character, and no quote: {self.separator!r}"
            )

    def entries(self, files: FileList, selection: ColumnSelection) -> DataFrame:
        encoding = codecs.lookup(self.encoding).name.removesuffix("-sig")
        split_bytes = (
            self.piece_bytes if encoding.startswith(_SPLITTABLE_ENCODINGS) else None
        )
        splits_df = plan_file_splits(
            files, self.separator, split_bytes, self.max_record_bytes
        )
        reader = _CsvReader(
            self.separator, encoding, self.piece_bytes, self.max_record_bytes
        )
        return entries.decode_files(splits_df, selection, reader.read)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options
) -> RawTable:
    """Read a CSV file or folder using the `CsvFormat` options. Types are inferred if no schema is given."""
    return read_raw(spark, path, CsvFormat(**options), schema)


class _CsvReader(NamedTuple):
    """Executor-side reader for CSV file splits."""

    separator: str
    encoding: str
    piece_bytes: int
    max_record_bytes: int

    def read(
        self, file: pa.NativeFile, split: dict, selection: ColumnSelection
    ) -> Iterator[pa.Table]:
        """Yield the entries of one split. A file's first split also yields its header."""
        has_gzip_suffix = split["path"].endswith(COMPRESSED_SUFFIX)
        is_streamed = has_gzip_suffix or not self.encoding.startswith(
            _SPLITTABLE_ENCODINGS
        )
        is_compressed = (
            has_gzip_suffix and file.read(len(_GZIP_SIGNATURE)) == _GZIP_SIGNATURE
        )
        file.seek(0)
        source = gzip.GzipFile(fileobj=file, mode="rb") if is_compressed else file
        stream = io.TextIOWrapper(source, self.encoding, "surrogateescape", newline="")
        if reason := self._objection(stream) if is_streamed else split["reason"]:
            yield entries.build_file_entry(reason, None)
            return
        header, header_end = self._header(stream)
        if split["start"] == 0:
            yield selection.header_entry(header)
        if not (column_indices := selection.places(header)):
            return
        if is_streamed:
            for text in self._blocks(stream):
                yield from self._parse("\n" + text, len(header), column_indices)
        elif (start := max(split["start"], header_end)) < split["stop"]:
            # Include the preceding line break so the split's first character isn't mistaken for a byte order mark.
            data = file.read_at(split["stop"] - start + 1, start - 1)
            yield from self._parse(
                data.decode(self.encoding, "surrogateescape"),
                len(header),
                column_indices,
            )

    def _objection(self, stream: io.TextIOWrapper) -> str | None:
        """Return a streamed file's rejection reason, if any. Scans up front so a truncated file emits no records."""
        try:
            if any(
                len(block) > self.piece_bytes + self.max_record_bytes
                for block in self._blocks(stream)
            ):
                return entries.OVERLONG_RECORD
        except _CORRUPT_FILE_ERRORS:
            return entries.UNREADABLE
        stream.seek(0)
        return None

    def _blocks(self, stream: io.TextIOWrapper) -> Iterator[str]:
        """Yield the rest of a stream as text blocks aligned to record boundaries."""
        buffer = stream.read(self.piece_bytes)
        for chunk in iter(partial(stream.read, self.piece_bytes), ""):
            is_overlong = len(buffer) > self.piece_bytes + self.max_record_bytes
            end = (
                len(buffer)
                if is_overlong
                else find_last_record_end(buffer, self.separator)
            )
            yield buffer[:end]
            buffer = buffer[end:] + chunk
        yield buffer

    def _header(self, stream: io.TextIOWrapper) -> tuple[list[str] | None, int]:
        """Return the first non-empty record (None if it is missing or undecodable) and its end offset in bytes."""
        consumed_lines = []

        def read_and_track_lines() -> Iterator[str]:
            for line in iter(stream.readline, ""):
                consumed_lines.append(line)
                yield line if len(consumed_lines) > 1 else line.removeprefix("\ufeff")

        header = next(self._records(read_and_track_lines()), None)
        text = "".join(consumed_lines)
        return (
            (None, 0)
            if _UNDECODED_BYTE.search(text)
            else (header, len(text.encode(self.encoding)))
        )

    def _parse(
        self, text: str, num_fields: int, column_indices: dict[str, int]
    ) -> Iterator[pa.Table]:
        """Parse records with Arrow, falling back to Python for those with invalid bytes or the wrong field count."""
        data, sentinel = _encode_utf8_with_sentinel(text)
        table, fallback_text = self._parse_regular(data, num_fields)
        fallback_records = list(self._records(io.StringIO(fallback_text, newline="")))
        if sentinel:
            has_bad_encoding = reduce(
                pc.or_,
                (pc.match_substring(column, sentinel) for column in table.columns),
            )
            fallback_records += zip(
                *table.filter(has_bad_encoding).to_pydict().values()
            )
            table = table.filter(pc.invert(has_bad_encoding))
        yield table.select(list(column_indices.values())).rename_columns(
            list(column_indices)
        )

        valid_records = []
        extra_field_records = []
        bad_encoding_records = []
        for fields in fallback_records:
            if sentinel and any(sentinel in field for field in fields):
                bad_encoding_records.append(
                    [field.replace(sentinel, "?") for field in fields]
                )
            elif len(fields) > num_fields:
                extra_field_records.append(fields)
            else:
                valid_records.append(dict(enumerate(fields)))
        yield entries.build_record_entries(valid_records, column_indices)
        yield entries.build_rejected_entries(
            entries.SURPLUS_FIELDS, extra_field_records
        )
        yield entries.build_rejected_entries(entries.BAD_ENCODING, bad_encoding_records)

    def _parse_regular(self, data: bytes, num_fields: int) -> tuple[pa.Table, str]:
        """Return a table of the records with exactly `num_fields` fields, and the raw text of the rest."""
        column_types = {str(index): pa.string() for index in range(num_fields)}
        invalid_rows = []

        def collect_invalid_row(row: arrow_csv.InvalidRow) -> str:
            invalid_rows.append(row.text)
            return "skip"

        parse_options = {
            "delimiter": self.separator,
            "newlines_in_values": True,
            "invalid_row_handler": collect_invalid_row,
        }
        try:
            table = arrow_csv.read_csv(
                pa.BufferReader(data),
                arrow_csv.ReadOptions(
                    column_names=list(column_types),
                    use_threads=False,
                    block_size=len(data),
                ),
                arrow_csv.ParseOptions(**parse_options),
                arrow_csv.ConvertOptions(column_types=column_types, check_utf8=False),
            )
        except pa.ArrowInvalid:
            return pa.schema(column_types).empty_table(), data.decode()
        # Arrow strips a record's line ending, even when an unterminated quote makes it part of the field.
        return (
            table,
            "\n".join(invalid_rows).rstrip("\r\n")
            + data[len(data.rstrip(b"\r\n")) :].decode(),
        )

    def _records(self, lines: Iterable[str]) -> Iterator[list[str]]:
        csv.field_size_limit(_MAX_LENGTH)
        return filter(None, csv.reader(lines, delimiter=self.separator))


def _encode_utf8_with_sentinel(text: str) -> tuple[bytes, str | None]:
    """Return the text as UTF-8 and the unique sentinel that replaces its undecodable bytes (None if it has none)."""
    try:
        return text.encode(), None
    except UnicodeEncodeError:
        sentinel = next(
            sentinel
            for offset in range(len(text) + 1)
            if (sentinel := f"\ufdd0{chr(0xF0000 + offset)}") not in text
        )
        return _UNDECODED_BYTE.sub(sentinel, text).encode(), sentinel
