"""Build small XLSX files for the tests."""

from __future__ import annotations

import io
import zipfile
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
BANNER_ROWS = [["Banner"], [], [], [], []]


class FormattedNumber(NamedTuple):
    """A numeric cell value with a custom format code or a built-in format ID."""

    number: float
    format: str | int


def _to_column_letters(index: int) -> str:
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _cell(address: str, value: object, formats: list) -> str:
    if isinstance(value, FormattedNumber):
        formats.append(value.format)
        return f'<c r="{address}" s="{len(formats) - 1}"><v>{value.number}</v></c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _build_rows_xml(rows: list[list], formats: list) -> str:
    def build_cells_xml(row_no: int, row: list) -> str:
        return "".join(
            _cell(f"{_to_column_letters(index)}{row_no}", value, formats)
            for index, value in enumerate(row)
        )

    return "".join(
        f'<row r="{row_no}">{build_cells_xml(row_no, row)}</row>'
        for row_no, row in enumerate(rows, start=1)
        if row
    )


def _build_styles_xml(formats: list) -> str:
    format_ids = {
        code: fmt_id
        for fmt_id, code in enumerate(formats, start=164)
        if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{fmt_id}" formatCode={quoteattr(code)}/>'
        for code, fmt_id in format_ids.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_ids.get(fmt, fmt)}"/>' for fmt in formats
    )
    # Named styles come first in the file; readers must skip them when indexing cell styles.
    named_styles_xml = '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    return f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts>{named_styles_xml}<cellXfs>{styles_xml}</cellXfs></styleSheet>'


def workbook(
    sheets: dict[str, list[list] | str],
    shared_strings: str | None = None,
    counts_from_1904: bool = False,
) -> bytes:
    """Build an XLSX workbook from sheets given as rows of values or as raw row XML."""
    parts = {}
    sheets_xml = ""
    rels_xml = ""
    formats = [0]
    for sheet_id, (name, rows) in enumerate(sheets.items(), start=1):
        # Number the parts in reverse sheet order, so that readers have to resolve the relationships.
        part = f"worksheets/sheet{len(sheets) + 1 - sheet_id}.xml"
        rows_xml = rows if isinstance(rows, str) else _build_rows_xml(rows, formats)
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="rId{sheet_id}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
    if shared_strings is not None:
        parts["xl/strings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        rels_xml += f'<Relationship Id="rId0" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
    if len(formats) > 1:
        parts["xl/styles.xml"] = _build_styles_xml(formats)
        rels_xml += f'<Relationship Id="styles" Type="{RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
    body = (
        '<workbookPr date1904="true"/>' * counts_from_1904
        + f"<sheets>{sheets_xml}</sheets>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{body}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels_xml}</Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
