"""Tests that bulk decoding of long sheets exactly matches the cell-by-cell XML parser."""

import io
import random
import sys
import zipfile
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from tamis.sources import xlsx
from tests.workbook_builder import FormattedNumber, workbook

LIST_FIELDS = [
    ("texts", pa.list_(pa.string())),
    ("numbers", pa.list_(pa.float64())),
    ("kinds", pa.list_(pa.int8())),
]
SHARED_STRINGS_XML = "<si><t>shared &amp;lt;</t></si><si><t/></si>"
PADDING_ROWS_XML = "".join(
    f'<row r="{number}"><c r="A{number}"><v>{number}</v></c></row>'
    for number in range(1, 1100)
)


def decoded(content, is_typed=True):
    row_type = pa.struct([("row_no", pa.int64()), *LIST_FIELDS[: 2 + is_typed]])
    read_chunks = partial(
        xlsx._read_sheet_chunks, header_row=2, row_type=row_type, is_typed=is_typed
    )
    return list(xlsx._decode_workbook(content, None, read_chunks, is_typed))[1:]


def outcome(content, is_typed=True):
    """Return the decoded rows as repr strings, so that NaN equals itself and 0.0 differs from -0.0."""
    return [
        repr((chunk.get("error"), chunk.get("headings"), row))
        for chunk in decoded(content, is_typed)
        for row in (chunk["rows"].to_pylist() if "rows" in chunk else [None])
    ]


def get_short_sheet_outcome(content, is_typed=True):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(xlsx, "_LONG_SHEET_BYTES", sys.maxsize)
        return outcome(content, is_typed)


def test_bulk_decoding_makes_fewer_python_calls_than_rows():
    rows = [
        [f"line {n}", n + 0.5, n % 2 == 0, FormattedNumber(44197 + n, 14)]
        for n in range(8000)
    ]
    content = workbook({"Data": rows})
    event_counts = Counter()
    assert len(outcome(content)) == len(rows) - 1

    sys.setprofile(lambda _frame, event, _arg: event_counts.update([event]))
    try:
        decoded(content, is_typed=False)
    finally:
        sys.setprofile(None)

    assert event_counts["call"] < len(rows)


@pytest.mark.parametrize(
    ("is_typed", "counts_from_1904"), [(False, False), (True, False), (True, True)]
)
def test_bulk_decoding_matches_xml_parser_for_all_value_types(
    monkeypatch, is_typed, counts_from_1904
):
    serial_dates = [
        0,
        -0.0,
        -1e-12,
        -3,
        59,
        59.9999999999,
        60,
        44197.75,
        2957003.5,
        2957004,
        2958465.9999999,
        2958466,
    ]
    numbers = [*serial_dates, 0.1, 1e300, 2**53, 2**53 + 2]
    texts = [
        "",
        " é😀 ",
        'a<b>&"c"\n\t',
        "&lt;",
        "_x000D_",
        "_x005F_x000D_",
        "12",
        "</row>",
    ]
    formatted = [
        FormattedNumber(number, format_id)
        for number in numbers
        for format_id in (14, 22, 46)
    ]
    rng = random.Random(0)
    rows = [
        rng.choices([None, True, False, *texts] * 5 + numbers + formatted, k=n % 40)
        for n in range(2000)
    ]
    content = workbook({"Data": rows}, counts_from_1904=counts_from_1904)
    expected = get_short_sheet_outcome(content, is_typed)
    monkeypatch.delattr(xlsx, "_parsed_rows")

    assert outcome(content, is_typed) == expected


def test_bulk_decoding_handles_formulas_shared_strings_and_out_of_order_cells(
    monkeypatch,
):
    rows_xml = (
        '<row r="2000" spans="1:9" ht="15.75" customHeight="1"><c r="XFD2000"><v>1E-3</v></c>'
        '<c r="A2000" t="s"><v>0</v></c><c r="B2000" t="s"><v>1</v></c><c r="C2000"><f>1&gt;"a"</f><v>2</v></c>'
        '<c r="D2000" t="str"><f t="shared" si="0"/><v>_x000D_&quot;</v></c><c r="E2000" t="e"><v>#N/A</v></c>'
        '<c r="F2000" s="4"/><c r="G2000"><v/></c><c r="C2000" t="b"><v>1</v></c></row>\n<row r="2001"/>'
        '<row r="2"><c r="B2"><v>7</v></c></row><row r="2002"><c r="A2002" t="s"><v>1</v></c></row><row r="2003"/>'
    )
    empty_rows_xml = "".join(
        f'<row r="{number}"><c r="A{number}" s="1"/></row>' for number in range(1, 2000)
    )
    content = workbook(
        {"Data": PADDING_ROWS_XML + rows_xml, "Empty": empty_rows_xml},
        SHARED_STRINGS_XML,
    )
    expected = get_short_sheet_outcome(content)
    monkeypatch.delattr(xlsx, "_parsed_rows")

    assert outcome(content) == expected


# These edits are synthetic, and most of them deliberately corrupt the sheet.
@pytest.mark.parametrize(
    "edits",
    [
        {b'<c r="A9">': b"<c>"},
        {b"<v>9</v>": b"<v>&#57; </v>"},
        {b"<v>9</v>": b"<v>9e</v>"},
        {b"<v>9</v>": b"<v>9"},
        {b"><v>9</v>": b' t="s"><v>9</v>'},
        {b"><v>9</v>": b' t="d"><v>2021-03-04</v>'},
        {b"><v>9</v>": b' t="str"><v>a\r\nb</v>'},
        {b"><v>9</v>": b' t="str"><v>\xff</v>'},
        {
            b"><v>9</v>": b' t="str"><v>\xc3\xa9</v>',
            b"<work": b'<?xml version="1.0" encoding="latin-1"?><work',
        },
        {b'"A9"': b'"XFE9"'},
        {b'r="9"': b'r="9999999"'},
        {b'r="9"': b'r="9" x14ac:dyDescent="0.25"'},
        {b"<sheetData>": b"<!--<sheetData>", b"</sheetData>": b"-->"},
        {b"</sheetData>": b'<row r="x"/></sheetData>'},
        {b"</worksheet>": b""},
    ],
)
def test_long_sheet_with_unusual_or_malformed_markup_matches_xml_parser(edits):
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        io.BytesIO(workbook({"Data": PADDING_ROWS_XML}, SHARED_STRINGS_XML))
    ) as src, zipfile.ZipFile(buffer, "w") as dst:
        for name in src.namelist():
            part = src.read(name)
            for edit in edits.items() if "worksheets" in name else ():
                part = part.replace(*edit)
            dst.writestr(name, part)

    assert outcome(buffer.getvalue()) == get_short_sheet_outcome(buffer.getvalue())
