"""A minimal xlsx writer for tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_xlsx(sheets: dict[str, list[list]], inline_strings: bool = False) -> bytes:
    """Build an xlsx workbook, omitting None cells and writing text starting with # as error cells.

    Worksheet files are numbered in reverse tab order.
    """
    shared_strings: list[str] = []

    def render_cell(value, row_no: int, col_idx: int) -> str:
        address = f"{'' if col_idx < 26 else chr(64 + col_idx // 26)}{chr(65 + col_idx % 26)}{row_no}"
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if value.startswith("#"):
            return f'<c r="{address}" t="e"><v>{value}</v></c>'
        if inline_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    parts, sheets_xml, rels_xml = {}, "", ""
    for sheet_no, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        rows_xml = "".join(
            f'<row r="{row_no}">{"".join(render_cell(value, row_no, col_idx) for col_idx, value in enumerate(row))}</row>'
            for row_no, row in enumerate(rows, 1)
            if row
        )
        part_name = f"worksheets/sheet{sheet_no}.xml"
        parts[part_name] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="link{sheet_no}"/>'
        rels_xml += f'<Relationship Id="link{sheet_no}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/{part_name}"/>'
    if shared_strings:
        parts["texts.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
        )
        rels_xml += f'<Relationship Id="texts" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="texts.xml"/>'
    namespaces = f'xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"'
    parts["workbook.xml"] = (
        f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()
