"""Single-node reference implementations used to verify the Spark jobs."""

import csv
import gzip
import io
import re
from fractions import Fraction
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farewright.functions.text import MISSING_TOKENS
from farewright.jobs.delivery import INPUT_DEFAULTS
from farewright.market.schemas import FEATURES, PRICE
from farewright.plans.inputs import BUNDLES, EXPORT_BUNDLES
from farewright.plans.inputs_sql import NUMBER_PATTERN, WITH_MARKET
from tests.support.compare import run_duckdb_query


def compute_derived_table(data_dir: str, table: str) -> pd.DataFrame:
    """Compute a derived table, such as `model_input` or `complete_offers`, with DuckDB."""
    return run_duckdb_query(
        data_dir, f"{WITH_MARKET} SELECT * FROM {table}"
    ).to_pandas()


def build_design_matrix(df: pd.DataFrame, features=FEATURES) -> np.ndarray:
    """Return the feature matrix with a leading column of ones for the intercept."""
    return np.column_stack([np.ones(len(df)), df[list(features)].to_numpy(float)])


def fit(
    df: pd.DataFrame, features=FEATURES, label: str = PRICE, weights=None
) -> np.ndarray:
    """Fit least squares on the full matrix and return the intercept and minimum-norm coefficients."""
    x = build_design_matrix(df, features)[:, 1:]
    y = df[label].to_numpy(float)
    weights = np.ones(len(y)) if weights is None else np.asarray(weights)
    x_mean = np.average(x, 0, weights)
    y_mean = np.average(y, 0, weights)
    sqrt_weights = np.sqrt(weights)
    coefficients = np.linalg.lstsq(
        (x - x_mean) * sqrt_weights[:, None], (y - y_mean) * sqrt_weights, rcond=1e-10
    )[0]
    return np.array([y_mean - x_mean @ coefficients, *coefficients])


def scores(actual, predicted) -> tuple[float, float, float]:
    """Return R squared, mean absolute error and maximum absolute error."""
    actual = np.asarray(actual, float)
    errors = np.abs(actual - np.asarray(predicted))
    r2 = 1 - (errors**2).mean() / actual.var() if len(actual) > 1 else np.nan
    return float(r2), float(errors.mean()), float(errors.max())


def read_bundle(data_dir: str, bundle: str) -> tuple[pa.Table, list[tuple]]:
    """Parse a table of raw files into accepted rows, with `file_name` first, and one audit record per file."""
    content_column, table = (BUNDLES | EXPORT_BUNDLES)[bundle]
    spark_schema = (
        INPUT_DEFAULTS[table].schema
        if bundle in BUNDLES
        else INPUT_DEFAULTS[table].essential_schema
    )
    schema = to_arrow_schema(spark_schema)
    accepted = []
    audits = []
    for file in pq.read_table(f"{data_dir}/{bundle}.parquet").to_pylist():
        name = file["file_name"]
        cells = (
            file_cells(file[content_column])
            if bundle in BUNDLES
            else _read_exported_cells(name, file[content_column])
        )
        header, *records = cells or [None]
        missing = [column for column in schema.names if column not in (header or [])]
        if missing:
            audits.append(
                (
                    name,
                    *(
                        ("missing_columns", ",".join(missing))
                        if header
                        else ("unreadable", None)
                    ),
                    0,
                    0,
                )
            )
            continue
        rows = [
            _cast_row(dict(zip(header, cells)), schema)
            for cells in records
            if len(cells) <= len(header)
        ]
        rows = [{"file_name": name, **row} for row in rows if row is not None]
        accepted += rows
        audits.append((name, "ok", None, len(rows), len(records) - len(rows)))
    return (
        pa.Table.from_pylist(
            accepted, schema.insert(0, pa.field("file_name", pa.string()))
        ),
        audits,
    )


def file_cells(content: str | bytes) -> list[list[str | None]]:
    """Parse CSV text or workbook bytes into a header row followed by the records."""
    if isinstance(content, bytes):
        return _read_sheet_cells(content)
    csv.field_size_limit(2**30)
    return [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ]


def _read_exported_cells(file_name: str, content: bytes) -> list[list[str | None]]:
    if file_name.endswith(".xlsx"):
        return _read_sheet_cells(content, "Charter")
    try:
        return file_cells(
            (
                gzip.decompress(content) if file_name.endswith(".gz") else content
            ).decode()
        )
    except EOFError:
        return []


def _read_sheet_cells(
    content: bytes, sheet_name: str | None = None
) -> list[list[str | None]]:
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return []

    def find_elements(part: str, tag: str) -> list:
        return (
            parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell) -> str:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        text_by_type = {
            "inlineStr": get_text(cell, "t"),
            "b": str(raw_value == "1").lower(),
            "e": "NA",
        }
        return (
            shared_strings[int(raw_value)]
            if cell_type == "s"
            else text_by_type.get(cell_type, raw_value)
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    if not (
        sheets := [
            sheet
            for sheet in find_elements("xl/workbook.xml", "sheet")
            if sheet_name in (None, sheet.getAttribute("name"))
        ]
    ):
        return []
    sheet_path = "xl/" + targets[sheets[0].getAttribute("r:id")]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = [
        {cell.getAttribute("r")[0]: parse_cell(cell) for cell in row.childNodes}
        for row in find_elements(sheet_path, "row")
    ]
    return [
        [row.get(letter) for letter in rows[0]] for row in rows if any(row.values())
    ]


def _cast_row(cells: dict, schema: pa.Schema) -> dict | None:
    row = {}
    for field in schema:
        cell = cells.get(field.name)
        if cell is None or cell in MISSING_TOKENS:
            continue
        if field.type == pa.string():
            row[field.name] = cell
        elif not re.fullmatch(NUMBER_PATTERN, cell):
            return None
        elif field.type == pa.float64():
            row[field.name] = float(cell)
        elif Fraction(cell).denominator == 1 and -(2**63) <= Fraction(cell) < 2**63:
            row[field.name] = int(Fraction(cell))
        else:
            return None
    return row
