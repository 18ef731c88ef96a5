"""The cell values of one sheet of an XLSX workbook, as text (ECMA-376). Runs inside tasks."""

import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import BadZipFile, ZipFile

# What reading a damaged or foreign file raises. Failures of the storage itself are not among them.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ParseError,
    zlib.error,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)
_ESCAPED_CHARACTERS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
# All error cells read as this one, which is a missing-value token.
_ERROR_CELL = "#N/A"
_CHUNK_BYTES = 1024 * 1024

# The built-in number formats that show a date or a time, and the day 0 of the two date systems.
_DATE_FORMAT_IDS = frozenset(
    map(str, [*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)])
)
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')


def read_sheet_rows(
    file: BinaryIO, sheet: str | int = 0
) -> list[dict[int, str]] | None:
    """The rows that aren't empty, as cell texts by column number; None if there is no such sheet to read.

    `sheet` is a name, or a place in tab order. Dates read like `2025-03-12`, or `2025-03-12 20:22:20`.
    The format allows a sheet about a million rows, so one is always small enough to hold.
    """
    try:
        with ZipFile(file) as archive:
            main = _read_relationships(archive, "")["officeDocument"]
            workbook = fromstring(archive.read(main))
            parts = _read_relationships(archive, main)
            tabs = workbook.findall("{*}sheets/{*}sheet")
            tab = (
                tabs[sheet]
                if isinstance(sheet, int)
                else {tab.get("name"): tab for tab in tabs}[sheet]
            )
            part = parts[
                {name.rpartition("}")[2]: value for name, value in tab.items()}["id"]
            ]
            items = (
                _iter_elements(archive, parts["sharedStrings"], "*", "si")
                if "sharedStrings" in parts
                else ()
            )
            shared = [_extract_text(item, namespace) for item, namespace in items]
            epochs = (
                _parse_date_styles(workbook, fromstring(archive.read(parts["styles"])))
                if "styles" in parts
                else {}
            )
            rows = _iter_elements(archive, part, "*/{*}sheetData", "row")
            return list(
                filter(
                    None,
                    (
                        _parse_row_cells(row, namespace, shared, epochs)
                        for row, namespace in rows
                    ),
                )
            )
    except _CORRUPT_FILE_ERRORS:
        return None


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """The parts that a part points to, both by relationship id and by kind."""
    folder, name = posixpath.split(part)
    parts = {}
    for link in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, link.attrib["Target"])
        ).lstrip("/")
        parts[link.attrib["Id"]] = parts[posixpath.basename(link.attrib["Type"])] = (
            target
        )
    return parts


def _iter_elements(
    archive: ZipFile, part: str, parent_path: str, name: str
) -> Iterator[tuple[Element, str]]:
    """A parent's children of one name, each with its namespace prefix. Only a chunk of them is held at a time."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    chunk = None
    with archive.open(part) as stream:
        while chunk != b"":
            if chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
            else:
                parser.close()
            for parent in document.findall(parent_path):
                finished = parent[:-1] if chunk else parent[:]
                del parent[: len(finished)]
                yield from (
                    (child, child.tag.removesuffix(name))
                    for child in finished
                    if child.tag.endswith(name)
                )


def _parse_date_styles(workbook: Element, styles: Element) -> dict[str, datetime]:
    """For each cell style that shows its number as a date, the day from which the number counts."""
    is_1904 = any(
        own.get("date1904") in ("1", "true")
        for own in workbook.findall("{*}workbookPr")
    )
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom.get("formatCode", "")).lower()
        is_date[custom.get("numFmtId")] = any(letter in code for letter in "ymdhs")
    formats = enumerate(
        style.get("numFmtId") for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(style): _EPOCH_1904 if is_1904 else _EPOCH_1900
        for style, number in formats
        if is_date.get(number)
    }


def _parse_row_cells(
    row: Element, namespace: str, shared: list[str], epochs: dict[str, datetime]
) -> dict[int, str]:
    texts, place = {}, -1
    for cell in row.findall(namespace + "c"):
        address, kind = cell.get("r"), cell.get("t", "n")
        place = _parse_column_index(address) if address else place + 1
        text = cell.findtext(namespace + "v")
        if kind == "n" and text and cell.get("s") in epochs:
            text = _format_serial_date(text, epochs[cell.get("s")])
        elif kind == "s" and text:
            text = shared[int(text)]
        elif kind == "inlineStr":
            text = "".join(
                _extract_text(item, namespace)
                for item in cell.findall(namespace + "is")
            )
        elif kind == "str" and text:
            text = _unescape_text(text)
        elif kind == "b" and text:
            text = "true" if text in ("1", "true") else "false"
        elif kind == "e":
            text = _ERROR_CELL
        if text:
            texts[place] = text
    return texts


def _format_serial_date(days: str, epoch: datetime) -> str:
    """A number of days as a date, to the second. A number beyond the calendar stays as it is."""
    try:
        # The 1900 system counts a 29 February 1900, which never was.
        early = epoch == _EPOCH_1900 and 1 <= float(days) < 60
        return str(
            epoch + timedelta(days=early, seconds=round(float(days) * 86_400))
        ).removesuffix(" 00:00:00")
    except (OverflowError, ValueError):
        return days


def _extract_text(item: Element, namespace: str) -> str:
    """Plain text and formatted runs joined together, without phonetic hints."""
    holders = [item, *item.findall(namespace + "r")]
    return _unescape_text(
        "".join(holder.findtext(namespace + "t", "") for holder in holders)
    )


def _unescape_text(text: str) -> str:
    """Decode escapes such as `_x000D_`. Each is a UTF-16 unit, so two in a row may be one character."""

    def characters(escapes: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", escapes[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPED_CHARACTERS.sub(characters, text) if "_x" in text else text


def _parse_column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number - 1
