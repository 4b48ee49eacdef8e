"""Tests for inferring a sheet's column types from its cell values and number formats."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tamis.cli import main
from tamis.sources.cell_formats import (
    DATE,
    DURATION,
    TIMESTAMP,
    format_kind,
    format_heading,
    interpret_number,
)
from tamis.sources.outputs import read_published
from tamis.sources.typed_sheets import read_excel_sheet, read_typed_sheet
from tests.support import to_tuples
from tests.workbook_builder import BANNER_ROWS, FormattedNumber, workbook

FORMATS_BY_KIND = {
    None: [
        "General",
        "0.00E+00",
        '#,##0.00 "euros"',
        r"0\ \d\a\y\s",
        "[Red]0;[Magenta]-0",
        "_-* #,##0_d",
        "@",
    ],
    DATE: ["mmm yyyy", "DD/MM/YY", '[$-40C]d mmmm "hors saison";@', "mmmm"],
    TIMESTAMP: ["dd/mm/yyyy hh:mm:ss", r"yyyy\-mm\-dd\ h:mm AM/PM"],
    DURATION: ["hh:mm", "[h]:mm:ss", "[mm]", "mm:ss.0"],
}


@pytest.mark.parametrize("kind", FORMATS_BY_KIND)
def test_format_kind_is_detected_from_tokens_outside_literals_and_brackets(kind):
    assert {code: format_kind(code) for code in FORMATS_BY_KIND[kind]} == dict.fromkeys(
        FORMATS_BY_KIND[kind], kind
    )


def test_converts_serial_dates_in_1900_and_1904_date_systems():
    expected = {
        (1, False): "1900-01-01",
        (59, False): "1900-02-28",
        (61, False): "1900-03-01",
        (0, True): "1904-01-01",
        (44197.75, False): "2021-01-01 18:00:00",
        (2958465 + 86399 / 86400, False): "9999-12-31 23:59:59",
        (2958466, False): "2958466",
        (-3, False): "-3",
    }

    assert {
        key: format_heading(interpret_number(float(key[0]), DATE, key[1]))
        for key in expected
    } == expected


def test_merges_schemas_of_workbooks_with_different_layouts_and_date_systems(
    spark, tmp_path, setting
):
    setting("spark.sql.session.timeZone", "America/Los_Angeles")
    new_year = FormattedNumber(44197, 14)
    first_sheet = [
        ["date", "n", "x", "done", "day", "at", "took", "mixed", "none"],
        [
            "12",
            1,
            FormattedNumber(2, '0 "days"'),
            True,
            new_year,
            new_year,
            FormattedNumber(1.5, 46),
            False,
        ],
        [],
        [None, None, None, False, None, None, None, FormattedNumber(44197.5, 22)],
    ]
    second_sheet = [
        ["at", "day", "x", "mixed", FormattedNumber(42735, "mmm yyyy"), "x"],
        [
            FormattedNumber(42735.25, "dd/mm/yyyy hh:mm"),
            FormattedNumber(42766, "mmm yyyy"),
            0.5,
            7,
            3,
            4,
            "stray",
        ],
    ]
    (tmp_path / "a.xlsx").write_bytes(workbook({"Data": first_sheet}))
    (tmp_path / "b.XLSX").write_bytes(
        workbook({"Data": second_sheet}, counts_from_1904=True)
    )

    df = (
        read_typed_sheet(spark, str(tmp_path), "Data")
        .rows.orderBy("path", "row_pos")
        .drop("path")
    )

    assert {
        name: (dtype, df.toArrow()[name].to_pylist()) for name, dtype in df.dtypes
    } == {
        "row_pos": ("bigint", [0, 2, 0]),
        "date": ("string", ["12", None, None]),
        "n": ("bigint", [1, None, None]),
        "x": ("double", [2.0, None, 0.5]),
        "done": ("boolean", [True, False, None]),
        "day": ("date", [date(2021, 1, 1), None, date(2021, 2, 1)]),
        "at": (
            "timestamp",
            [
                datetime(2021, 1, 1, tzinfo=UTC),
                None,
                datetime(2021, 1, 1, 6, tzinfo=UTC),
            ],
        ),
        "took": ("interval day to second", [timedelta(hours=36), None, None]),
        "mixed": ("string", ["false", "2021-01-01 12:00:00", "7"]),
        "none": ("string", [None, None, None]),
        "2021-01-01": ("bigint", [None, None, 3]),
        "x~2": ("bigint", [None, None, 4]),
        "unnamed_6": ("string", [None, None, "stray"]),
    }


def test_read_excel_sheet_preserves_booleans_and_iso_dates_and_parses_numeric_strings(
    spark, tmp_path
):
    cells_xml = '<c t="d"><v>2021-03-04T00:00:00</v></c><c t="b"><v>1</v></c><c t="str"><v>12</v></c><c><v>5</v></c>'
    (tmp_path / "a.xlsx").write_bytes(
        workbook({"Data": f'<row r="2">{cells_xml}</row>'})
    )

    df = read_excel_sheet(spark, str(tmp_path), "Data", as_text=["unnamed_3"])

    assert to_tuples(df.drop("path")) == [(0, date(2021, 3, 4), True, 12, "5")]


def test_sheet_ingest_reports_every_file_and_continues_on_errors(spark, tmp_path):
    valid_xlsx = workbook({"Data": [*BANNER_ROWS, ["done"], [True]]})
    # Two of these files are deliberately corrupted.
    files = {
        "a.xlsx": valid_xlsx,
        "b.xlsx": valid_xlsx[:99],
        "c.xlsx": b"",
        "d.xlsx": workbook({"Other": []}),
        "e.xls": valid_xlsx,
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)

    main(
        [
            "sheet-ingest",
            "--input",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/out",
            "--sheet",
            "Data",
        ]
    )

    assert to_tuples(read_published(spark, f"{tmp_path}/out/rows").select("done")) == [
        (True,)
    ]
    status_df = (
        read_published(spark, f"{tmp_path}/out/files")
        .orderBy("path")
        .select("status", "n_rows")
    )
    assert to_tuples(status_df) == [
        ("loaded", 1),
        ("damaged", 0),
        ("damaged", 0),
        ("no_sheet", 0),
        ("skipped", 0),
    ]
