"""Read a folder of XLSX workbooks as one table, decoding them in parallel on the executors."""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farewright.sources.entries import (
    ColumnSelection,
    decode_files,
    build_record_entries,
)
from farewright.sources.raw_files import FileList
from farewright.sources.records import RawTable, read_raw
from farewright.sources.xlsx import read_sheet_rows

# Workbooks are compressed XML, so each task gets far fewer input bytes than with other formats.
WORKBOOK_BYTES_PER_TASK = 16 * 1024 * 1024


@dataclass(frozen=True)
class WorkbookFormat:
    """The XLSX file format. `sheet` is a name or tab index; a workbook without that sheet is rejected as unreadable."""

    sheet: str | int = 0

    def entries(self, files: FileList, selection: ColumnSelection) -> DataFrame:
        return self.decode(
            files.share_out(files.table, WORKBOOK_BYTES_PER_TASK), selection
        )

    def decode(self, files_df: DataFrame, selection: ColumnSelection) -> DataFrame:
        """Decode workbooks into entries, given a batch or streaming DataFrame of `file_name` and `path`."""
        return decode_files(
            files_df.select("file_name", "path"),
            selection,
            _make_sheet_reader(self.sheet),
        )


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sheet: str | int = 0,
) -> RawTable:
    """Read one sheet from a workbook, or from each workbook in a folder. Without a schema, types are inferred."""
    return read_raw(spark, path, WorkbookFormat(sheet), schema)


def _make_sheet_reader(sheet: str | int):
    def read_sheet(
        file: pa.NativeFile, _row: dict, selection: ColumnSelection
    ) -> Iterator[pa.Table]:
        header_row, *rows = read_sheet_rows(io.BytesIO(file.read()), sheet) or [{}]
        header = (
            [header_row.get(index) for index in range(max(header_row) + 1)]
            if header_row
            else None
        )
        yield selection.header_entry(header)
        yield build_record_entries(rows, selection.places(header))

    return read_sheet
