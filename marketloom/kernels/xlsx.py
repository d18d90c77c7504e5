"""Read raw cell values from an XLSX worksheet. They are interpreted downstream in Spark."""

from __future__ import annotations

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO
from xml.etree import ElementTree

Cells = dict[int, dict[int, float | str]]

# The last column in the XLSX format is XFD.
MAX_COLUMNS = 16_384

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbookError(Exception):
    """Raised when a file is not a workbook, is corrupt, or lacks the requested sheet."""


def read_cells(content: bytes | None, sheet: str | None) -> Cells:
    """Return a sheet's numeric and text cells, keyed by 1-based row and column number.

    If `sheet` is None, reads the first sheet in tab order. Blank, boolean and error cells are
    skipped.
    """
    if not content:
        raise UnreadableWorkbookError("empty file")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _find_parts(archive, sheet)
            string_items = (
                _iter_elements(archive, strings_part, "si") if strings_part else []
            )
            return _parse_sheet_cells(
                _iter_elements(archive, sheet_part, "row"),
                list(map(_extract_text, string_items)),
            )
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableWorkbookError(f"not a readable workbook: {error}") from error


def _open_part(archive: zipfile.ZipFile, part: str) -> IO[bytes]:
    return archive.open(posixpath.normpath(posixpath.join("/xl", part)).lstrip("/"))


def _parse_part(archive: zipfile.ZipFile, part: str) -> ElementTree.Element:
    with _open_part(archive, part) as stream:
        return ElementTree.parse(stream).getroot()


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag, without loading the whole XML part into memory."""
    with _open_part(archive, part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _find_parts(archive: zipfile.ZipFile, sheet: str | None) -> tuple[str, str | None]:
    tabs = _parse_part(archive, "workbook.xml").iterfind("{*}sheets/{*}sheet")
    tab = next((tab for tab in tabs if sheet in (None, tab.get("name"))), None)
    if tab is None:
        raise UnreadableWorkbookError(
            f"no sheet named {sheet}" if sheet else "no sheets"
        )
    (rel_id,) = (value for name, value in tab.items() if name.endswith("}id"))
    relationships = [
        rel.attrib for rel in _parse_part(archive, "_rels/workbook.xml.rels")
    ]
    targets_by_id = {rel["Id"]: rel["Target"] for rel in relationships}
    targets_by_type = {
        posixpath.basename(rel["Type"]): rel["Target"] for rel in relationships
    }
    return targets_by_id[rel_id], targets_by_type.get("sharedStrings")


def _extract_text(item: ElementTree.Element) -> str:
    runs = item.findall("{*}t") or item.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip(string.digits):
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number


def _parse_sheet_cells(
    rows: Iterable[ElementTree.Element], shared_strings: list[str]
) -> Cells:
    cells: Cells = {}
    row_no = 0
    for row in rows:
        namespace = row.tag.removesuffix("row")
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row.iter(f"{namespace}c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if column_no > MAX_COLUMNS or not 0 < row_no < 2**31:
                raise ValueError(f"a cell lies outside the sheet, in row {row_no}")
            value = _parse_cell_value(
                cell, cell.findtext(f"{namespace}v"), shared_strings
            )
            if value != "":
                cells.setdefault(row_no, {})[column_no] = value
    return cells


def _parse_cell_value(
    cell: ElementTree.Element, raw_value: str | None, shared_strings: list[str]
) -> float | str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    if not raw_value or cell_type in ("b", "e"):
        return ""
    if cell_type == "n":
        return float(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return raw_value.partition("T")[0] if cell_type == "d" else raw_value
