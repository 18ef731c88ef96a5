"""Tests for the Excel workbook reader: cell types, sheet selection and corrupt files."""

import io

import pytest
from pyspark.sql.types import StructType

from farewright.sources.workbooks import read_workbooks
from farewright.sources.xlsx import read_sheet_rows
from tests.support.compare import assert_same_rows
from tests.support.workbooks import RawCell, build_workbook


def test_parses_all_cell_types():
    cells = {
        " padded <&> ": " padded <&> ",
        7103.5: "7103.5",
        False: "false",
        "a_x000D_b_x005F_x000D_": "a\rb_x000D_",
        "_x0141__x2028__xD83D__xde80_ _xD83D_": "Ł\u2028\U0001f680 \ufffd",
        RawCell("><f>4+1</f><v>5</v></c>"): "5",
        RawCell(' t="str"><f>A1</f><v>stored</v></c>'): "stored",
        RawCell(
            ' t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is></c>'
        ): "rich",
    }
    content = build_workbook([[cell] for cell in [*cells, RawCell("/>"), "", None]])
    assert read_sheet_rows(io.BytesIO(content)) == [
        {0: text} for text in cells.values()
    ]


@pytest.mark.parametrize("rows", [3, 5000])
@pytest.mark.parametrize(
    "options", [{"inline": True}, {"inline": True, "namespace": ""}, {}]
)
def test_reads_columns_beyond_z_in_small_and_large_sheets(rows, options):
    content = build_workbook(
        [[*[None] * 27, f"{number:900}", number] for number in range(rows)], **options
    )
    assert read_sheet_rows(io.BytesIO(content)) == [
        {27: f"{number:900}", 28: str(number)} for number in range(rows)
    ]


def test_parses_dates_in_1900_and_1904_date_systems():
    styled_values = [(1, 59), (2, 45728.75), (3, 12.5), (1, 1e99)]
    cells = [
        RawCell(f' s="{style}"><v>{number}</v></c>') for style, number in styled_values
    ]
    assert [
        list(
            read_sheet_rows(io.BytesIO(build_workbook([cells], date1904=date1904)))[
                0
            ].values()
        )
        for date1904 in (0, 1)
    ] == [
        ["1900-02-28", "2025-03-12 18:00:00", "12.5", "1e+99"],
        ["1904-02-29", "2029-03-13 18:00:00", "12.5", "1e+99"],
    ]


def test_selects_sheet_by_name(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(build_workbook([["n"], [1]], [["n"], [2]]))
    (tmp_path / "b.xlsx").write_bytes(build_workbook([["n"], [3]]))
    raw = read_workbooks(spark, str(tmp_path), sheet="Tab 1")
    assert raw.accepted().collect() == [(2,)]
    assert raw.rejected().select("file_name", "reason").collect() == [
        ("b.xlsx", "unreadable")
    ]


def test_corrupt_workbook_does_not_raise():
    # Simulate corruption by truncating the workbook or flipping a byte at each offset.
    content = build_workbook([["n", "s"], [1, "a"]])
    for offset in range(len(content)):
        assert read_sheet_rows(io.BytesIO(content[:offset])) is None
        read_sheet_rows(
            io.BytesIO(
                content[:offset]
                + bytes([content[offset] ^ 0xFF])
                + content[offset + 1 :]
            )
        )


def test_unions_first_sheet_of_each_workbook_in_directory(spark, tmp_path):
    error = RawCell(' t="e"><v>#DIV/0!</v></c>')
    first_sheet = [
        ["n", "s"],
        [1, "a"],
        [None, "skipped"],
        [2.0, "NA"],
        [error],
        [],
        [True, "unfit"],
        [3, "b", "beyond"],
    ]
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook(first_sheet, [["n", "s"], [99, "second sheet"]])
    )
    (tmp_path / "b.xlsx").write_bytes(
        build_workbook([["s", None, "n"], ["c", "unnamed", "4"]], inline=True)
    )
    (tmp_path / "c.xlsx").write_bytes(build_workbook([["s"], ["d"]]))
    (tmp_path / "d.xlsx").write_bytes(build_workbook([]))
    raw = read_workbooks(spark, str(tmp_path), StructType.fromDDL("n bigint, s string"))
    assert_same_rows(
        raw.accepted(),
        [(1, "a"), (None, "skipped"), (2, None), (None, None), (3, "b"), (4, "c")],
    )
    assert_same_rows(
        raw.audit(),
        [
            ("a.xlsx", "ok", None, 5, 1),
            ("b.xlsx", "ok", None, 1, 0),
            ("c.xlsx", "missing_columns", "n", 0, 0),
            ("d.xlsx", "unreadable", None, 0, 0),
        ],
    )


def test_infers_schema_when_not_provided(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook([["n", "x", "b", "s"], [1, 1.5, True, "t"], [None, 2, False, 7]])
    )
    df = read_workbooks(spark, str(tmp_path / "a.xlsx")).accepted()
    assert df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("b", "boolean"),
        ("s", "string"),
    ]
    assert_same_rows(df, [(1, 1.5, True, "t"), (None, 2.0, False, "7")])
