"""Entries: the common intermediate schema that every file format produces from raw files.

There is one entry per file header and one per record. A record's cells are stored as strings in `text0`, `text1`
and so on, in the order of the selected columns. Headers, and records rejected with a `reason`, keep their raw
values in `cells`.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from farewright.sources.raw_files import FileList, open_files

# File-level rejection reasons.
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
OVERLONG_RECORD = "overlong_record"
# Record-level rejection reasons.
SURPLUS_FIELDS = "surplus_fields"
BAD_ENCODING = "bad_encoding"
INVALID_VALUE = "unfit_value"

_FIXED_COLUMNS = {
    "file_name": pa.string(),
    "is_header": pa.bool_(),
    "reason": pa.string(),
    "cells": pa.list_(pa.string()),
}
_ENTRIES_PER_BATCH = 10_000
_NAMED_COLUMN_PREFIX = "column "

Header = Sequence[str | None]


@dataclass(frozen=True)
class ColumnSelection:
    """The columns to read from each file, by header name. A file missing a `required` column is rejected.

    With `every_column`, each cell of a record becomes a separate entry, with the column name in `text0` and
    the value in `text1`. Duplicate header names get a suffix: `v`, `v.1`, `v.2`.
    """

    columns: Sequence[str] = ()
    required: Sequence[str] = ()
    every_column: bool = False

    @property
    def texts(self) -> list[str]:
        """The names of the entry columns that hold the selected cells."""
        return [
            f"text{index}"
            for index in range(2 if self.every_column else len(self.columns))
        ]

    def objection(self, header: Header | None) -> str | None:
        """Return the rejection reason for a file with this header, or None if the header is valid."""
        if not header:
            return UNREADABLE
        return None if set(self.required) <= set(header) else MISSING_COLUMNS

    def places(self, header: Header | None) -> dict[str, int]:
        """Map each output column to its index in the file's records. Empty if there is nothing to read."""
        if self.objection(header):
            return {}
        indices = {
            name: index
            for index, name in enumerate(deduplicate_names(header))
            if name is not None
        }
        if self.every_column:
            return {
                _NAMED_COLUMN_PREFIX + name: index for name, index in indices.items()
            }
        return {
            text_col: indices[name]
            for text_col, name in zip(self.texts, self.columns)
            if name in indices
        }

    def header_entry(self, header: Header | None) -> pa.Table:
        return build_file_entry(
            self.objection(header), header and deduplicate_names(header)
        )


class FileFormat(Protocol):
    def entries(self, files: FileList, selection: ColumnSelection) -> DataFrame:
        """Read the files into header and record entries."""


def deduplicate_names(
    names: Header, key: Callable[[str], str] = str
) -> list[str | None]:
    """Append the first unused numeric suffix to each duplicate name, comparing names by `key`."""
    reserved = set(map(key, filter(None, names)))
    seen = set()
    result = []
    for name in names:
        if name is not None and key(name) in seen:
            name = next(
                candidate
                for suffix in count(1)
                if key(candidate := f"{name}.{suffix}") not in reserved | seen
            )
        result.append(name)
        seen.update([] if name is None else [key(name)])
    return result


def build_file_entry(reason: str | None, header: Header | None) -> pa.Table:
    return pa.table({"is_header": [True], "reason": [reason], "cells": [header]})


def build_record_entries(
    records: Sequence[Mapping[int, str]], indices: dict[str, int]
) -> pa.Table:
    """Build entries from records that map column indices to cell values."""
    return pa.table(
        {
            name: pa.array([record.get(index) for record in records], pa.string())
            for name, index in indices.items()
        }
    )


def build_rejected_entries(reason: str, records: Sequence[Sequence[str]]) -> pa.Table:
    return pa.table({"reason": [reason] * len(records), "cells": records})


def decode_files(
    files_df: DataFrame,
    selection: ColumnSelection,
    reader: Callable[[pa.NativeFile, dict, ColumnSelection], Iterator[pa.Table]],
) -> DataFrame:
    """Open each `path` in `files_df` on the executors and decode it into entries with `reader`.

    `reader` receives the file, its row and the selection, and yields tables with any subset of the entry columns.
    """
    schema = pa.schema(_FIXED_COLUMNS | dict.fromkeys(selection.texts, pa.string()))

    def concat_to_batches(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        entries = pa.concat_tables(
            [schema.empty_table(), *tables], promote_options="default"
        )
        return entries.combine_chunks().to_batches(_ENTRIES_PER_BATCH)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for file, row in open_files(batches):
            for table in map(_explode_cells, filter(len, reader(file, row, selection))):
                buffer.append(
                    table.append_column(
                        "file_name", pa.repeat(row["file_name"], len(table))
                    )
                )
                num_rows += len(table)
            if num_rows >= _ENTRIES_PER_BATCH:
                yield from concat_to_batches(buffer)
                buffer, num_rows = [], 0
        yield from concat_to_batches(buffer)

    return files_df.mapInArrow(decode_partition, from_arrow_schema(schema)).fillna(
        {"is_header": False}
    )


def _explode_cells(table: pa.Table) -> pa.Table:
    """Unpivot records read with `every_column` into one entry per cell. Return other entries unchanged."""
    if not table.column_names[0].startswith(_NAMED_COLUMN_PREFIX):
        return table
    return pa.concat_tables(
        pa.table(
            {
                "text0": pa.repeat(name.removeprefix(_NAMED_COLUMN_PREFIX), len(table)),
                "text1": table[name],
            }
        )
        for name in table.column_names
    )
