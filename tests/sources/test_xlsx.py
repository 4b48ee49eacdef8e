"""Tests for decoding XLSX files."""

from datetime import date

import pytest

from tamis.operators.columns import (
    drop_columns,
    normalize_column_names,
    round_numeric,
    strip_column_suffix,
)
from tamis.operators.joins import join_by_position
from tamis.plans.reimbursement import melt_monthly
from tamis.sources.typed_sheets import read_excel_sheet
from tamis.sources.xlsx import decode_sheet_rows
from tests.support import assert_same_rows, create_df, to_tuples
from tests.workbook_builder import BANNER_ROWS, workbook


def decoded(spark, *contents):
    return decode_sheet_rows(
        create_df(spark, "file int, content binary", enumerate(contents)), "content"
    )


def test_decodes_all_cell_types(spark):
    shared_strings_xml = "<si><r><t>ri</t></r><r><rPr/><t xml:space='preserve'>ch </t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c><f>1+1</f><v>2</v></c>'
        '<c t="str"><f>A2</f><v>7</v></c><c t="e"><v>#N/A</v></c><c t="b"><v>1</v></c><c><f>0</f></c>'
        '<c t="inlineStr"><is><t>a_x000D_&amp;_x005F_x000D_</t></is></c></row>'
        '<row><c r="AB3"><v>1E-3</v></c></row><row r="9"><c r="A9" s="4"/></row>'
    )

    df = (
        decoded(spark, workbook({"Data": rows_xml}, shared_strings_xml))
        .filter("row_no > 1")
        .select("row_no", "texts", "numbers")
    )

    assert sorted(to_tuples(df)) == [
        (
            2,
            ["rich ", None, None, "7", None, None, None, "a\r&_x000D_"],
            [None, None, 2.0, *[None] * 5],
        ),
        (3, [None] * 28, [*[None] * 27, 0.001]),
    ]


def test_corrupt_file_yields_one_error_and_no_data_rows(spark):
    # These files are synthetic and deliberately corrupted.
    corrupt_files = [None, b"", b"<html>", workbook({"Data": [["a"]]})[:-30]]

    result_df = decoded(spark, *corrupt_files).selectExpr(
        "file", "error IS NOT NULL", "sheet_name"
    )

    assert_same_rows(
        result_df, [(file_id, True, None) for file_id in range(len(corrupt_files))]
    )


def test_corrupt_sheet_yields_one_error_without_affecting_other_sheets(spark):
    # These sheets are synthetic and deliberately corrupted.
    valid_xlsx = workbook(
        {"Broken": [["a"], *[[number] for number in range(3000)]], "Sound": [["a"]]}
    )
    bit_flipped = (
        valid_xlsx[:200]
        + bytes(byte ^ 0xFF for byte in valid_xlsx[200:220])
        + valid_xlsx[220:]
    )
    invalid_sheets = [
        "<row>",
        '<row r="1"><c t="s"><v>5</v></c></row>',
        '<row r="9999999"><c><v>1</v></c></row>',
    ]
    truncated_sheet = "<row><c><v>1</v></c></row>" * 3000 + "<row"
    corrupt_files = [
        bit_flipped,
        *(
            workbook({"Sound": [["a"]], "Broken": xml})
            for xml in (*invalid_sheets, truncated_sheet)
        ),
    ]

    result_df = decoded(spark, *corrupt_files).selectExpr(
        "file", "error IS NOT NULL", "sheet_name"
    )

    expected_per_file = [(False, None), (False, "Sound"), (True, "Broken")]
    assert_same_rows(
        result_df,
        [
            (file_id, *row)
            for file_id in range(len(corrupt_files))
            for row in expected_per_file
        ],
    )


def test_omitted_rows_are_not_materialized(spark):
    df = decoded(spark, workbook({"Data": '<row r="1048576"><c><v>1</v></c></row>'}))

    assert_same_rows(df.select("row_no"), [(None,), (1,), (1_048_576,)])


def test_decodes_long_sheet_across_multiple_batches(spark):
    df = decoded(
        spark, workbook({"Data": [["a"], *[[number] for number in range(10_000)]]})
    )

    assert to_tuples(df.selectExpr("count(row_no)", "sum(get(numbers, 0))")) == [
        (10_001, sum(range(10_000)))
    ]


def test_sheets_can_be_joined_and_melted_as_dataframes(spark, tmp_path):
    for file_stem, month, amount in (("head", "01", 1.015), ("tail", "07", 2)):
        rows = [
            *BANNER_ROWS,
            ["Code", f"Montant remboursé 2021-{month}"],
            ["007", amount],
        ]
        (tmp_path / f"{file_stem}.xlsx").write_bytes(
            workbook({"Other": [["x"]], "Data": rows})
        )
    head_df, tail_df = (
        read_excel_sheet(spark, f"{tmp_path}/{file_stem}.xlsx", "Data", 5, ["Code"])
        for file_stem in ("head", "tail")
    )

    long_df = (
        join_by_position(head_df, tail_df, ["row_pos"])
        .transform(drop_columns, ["row_pos", "path_x", "path_y", "Code_y"])
        .transform(strip_column_suffix, "_x")
        .transform(normalize_column_names)
        .transform(round_numeric)
        .transform(melt_monthly, ["Code"])
    )

    assert to_tuples(long_df) == [
        (
            "007",
            "Montant_remboursé_2021-01",
            date(2021, 1, 1),
            "Montant_remboursé",
            1.01,
        ),
        (
            "007",
            "Montant_remboursé_2021-07",
            date(2021, 7, 1),
            "Montant_remboursé",
            2.0,
        ),
    ]


def test_read_excel_sheet_raises_on_unreadable_file(spark, tmp_path):
    (tmp_path / "broken.xlsx").write_bytes(b"made up for the test")

    with pytest.raises(Exception, match="broken.xlsx: BadZipFile"):
        read_excel_sheet(spark, str(tmp_path), "Data")
