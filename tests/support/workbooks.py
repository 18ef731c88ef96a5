"""Helpers for building minimal XLSX workbooks from raw XML."""

import io
from collections.abc import Sequence
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
    <numFmts><numFmt numFmtId="164" formatCode="dd.mm.yy h:mm"/><numFmt numFmtId="165" formatCode='0.0" m"'/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw XML written after the cell reference attribute, such as ` t="e"><v>#REF!</v></c>`."""


def build_workbook(
    *sheets: Sequence[Sequence],
    inline: bool = False,
    namespace: str = _SPREADSHEET_NS,
    date1904: int = 0,
) -> bytes:
    """Build an XLSX workbook with the given sheets in tab order.

    Sheet files are stored in reverse order, and cells with a value of None are omitted.
    Cell styles 1 to 3 are a built-in date, a custom date and time, and a length in metres.
    """
    shared_strings: dict[str, int] = {}

    def build_cell_suffix(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f' t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f"><v>{value}</v></c>"
        if inline:
            return f' t="inlineStr"><is>{_build_text_xml(value)}</is></c>'
        return (
            f' t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        )

    def build_row_xml(row_number: int, values: Sequence) -> str:
        non_null_cells = (
            (col_index, value)
            for col_index, value in enumerate(values)
            if value is not None
        )
        cells_xml = "".join(
            f'<c r="{_to_column_letters(col_index)}{row_number}"{build_cell_suffix(value)}'
            for col_index, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    parts = {}
    relationships = [("sharedStrings", "sharedStrings.xml"), ("styles", "styles.xml")]
    sheets_xml = ""
    for sheet_index, rows in enumerate(sheets):
        part_name = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        rows_xml = "".join(
            build_row_xml(row_number, values)
            for row_number, values in enumerate(rows, 1)
        )
        parts[f"xl/{part_name}"] = (
            f'<worksheet xmlns="{namespace}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="Tab {sheet_index}" sheetId="{sheet_index + 1}" r:id="link{len(relationships)}"/>'
        relationships.append(("worksheet", f"/xl/{part_name}" if inline else part_name))
    shared_strings_xml = "".join(
        f"<si>{_build_text_xml(text)}</si>" for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>'
    )
    workbook_body = f'<workbookPr date1904="{date1904}"/><sheets>{sheets_xml}</sheets>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELATIONSHIPS_NS}">{workbook_body}</workbook>'
    )
    parts["xl/styles.xml"] = _STYLES_XML
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        [("officeDocument", "xl/workbook.xml")]
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for part_name in sorted(parts):
            archive.writestr(part_name, parts[part_name])
    return buffer.getvalue()


def _build_text_xml(text: str) -> str:
    return f'<t xml:space="preserve">{escape(text)}</t>'


def _to_column_letters(col_index: int) -> str:
    return (_to_column_letters(col_index // 26 - 1) if col_index >= 26 else "") + chr(
        ord("A") + col_index % 26
    )


def _build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="link{index}" Type="{_OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>'
