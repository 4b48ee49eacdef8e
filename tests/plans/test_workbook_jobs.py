"""Test the jobs that ingest XLSX files."""

import csv
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import array, lit

from tamis.operators import reshape
from tamis.plans.classes.jobs import export_monthly
from tamis.plans.classes.queries import reimbursement_workbooks_to_monthly
from tamis.plans.products import queries as products
from tamis.plans.products.jobs import (
    PRODUCT_KEY,
    audit_export,
    convert_through_csv,
    export_yearly,
)
from tamis.plans.workbooks.queries import (
    workbook_pair_status,
    workbook_redelivery_changes,
    workbook_sheet_cells,
)
from tamis.sources.outputs import resolve_latest_path, read_published
from tamis.sources.tables import read_table
from tamis.streaming.queries import stream_workbooks_to_monthly
from tests.awkward_tables import PRODUCT_HEADINGS
from tests.plans import workbook_model
from tests.support import (
    assert_declared_columns_and_key,
    assert_same_rows,
    create_df,
    read_table_rows,
    to_tuples,
)
from tests.workbook_builder import BANNER_ROWS, workbook


@pytest.mark.parametrize(
    ("query", "model"),
    [
        (workbook_sheet_cells, workbook_model.cells),
        (workbook_pair_status, workbook_model.statuses),
        (workbook_redelivery_changes, workbook_model.redelivery_changes),
        (reimbursement_workbooks_to_monthly, workbook_model.monthly),
        (stream_workbooks_to_monthly, workbook_model.monthly),
        (products.product_workbooks_to_yearly, workbook_model.product_pairs),
        (products.product_workbooks_to_rows, workbook_model.product_rows),
        (products.product_workbooks_to_long, workbook_model.product_values),
        (products.product_workbooks_to_audit, workbook_model.product_audit),
    ],
)
def test_query_matches_reference(spark, tables, query, model):
    expected = list(model(read_table_rows(tables, "workbooks")))

    result = query(spark, tables).toArrow()

    assert expected
    assert_same_rows(result, expected)
    assert_declared_columns_and_key(query.__name__, result)


def test_products_can_be_joined_on_code_and_rate(spark, tables, tmp_path):
    pairs_df = export_yearly(
        spark,
        read_table(spark, tables, "workbooks"),
        str(tmp_path),
        key_headings=PRODUCT_KEY,
    )

    assert_same_rows(
        pairs_df,
        workbook_model.product_pairs(
            read_table_rows(tables, "workbooks"), key_columns=(0, 9)
        ),
    )


def deliver(folder: Path, relative_path: str, content: bytes) -> None:
    (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (folder / relative_path).write_bytes(content)


def build_class_workbook(
    month: str, amount: float, sheet: str = "2021_atc2_100_non_100"
) -> bytes:
    headers = [
        "Code ATC2",
        "Libellé ATC2",
        "Taux de remboursement",
        f"Montant remboursé {month}",
    ]
    return workbook({sheet: [*BANNER_ROWS, headers, ["L01", "Classe", "65%", amount]]})


def read_csv_records(spark, output_dir: Path, partition_glob: str) -> list[dict]:
    files = sorted(
        Path(resolve_latest_path(spark, str(output_dir))).glob(
            f"{partition_glob}/*.csv"
        )
    )
    return [
        record
        for file in files
        for record in csv.DictReader(file.read_text("utf-8").splitlines(True))
    ]


def test_monthly_export_from_directory_reports_skipped_pairs_and_is_replaced_on_rerun(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "output"
    deliver(
        input_dir, "7/2021_head.xlsx", build_class_workbook("2021-01", 12345678.905)
    )
    deliver(input_dir, "7/2021_tail.xlsx", build_class_workbook("2021-07", 2))
    deliver(input_dir, "8/2021_head.xlsx", build_class_workbook("2021-01", 3))
    # Deliberately truncate a synthetic workbook to make it unreadable.
    deliver(input_dir, "8/2021_tail.xlsx", build_class_workbook("2021-07", 4)[:200])

    export_monthly(
        spark, str(input_dir), str(output_dir), years=[2021], levels=["ATC2"]
    )

    assert sorted(
        record["montant"]
        for record in read_csv_records(spark, output_dir / "monthly", "atc_level=atc2")
    ) == [
        "12345678.90",
        "2.00",
    ]
    skipped_df = read_published(spark, f"{output_dir}/skipped_pairs")
    assert to_tuples(skipped_df) == [
        (8, 2021, "atc2", "ok", "unreadable", 1, None, False)
    ]

    deliver(input_dir, "8/2021_tail.xlsx", build_class_workbook("2021-07", 4))
    export_monthly(
        spark, str(input_dir), str(output_dir), years=[2021], levels=["atc2"]
    )

    assert len(read_csv_records(spark, output_dir / "monthly", "atc_level=atc2")) == 4
    assert read_published(spark, f"{output_dir}/skipped_pairs").isEmpty()


def test_monthly_export_reads_flat_directory_as_one_office_with_custom_sheet_template(
    spark, tmp_path
):
    deliver(
        tmp_path,
        "in/2021_head.xlsx",
        build_class_workbook("2021-01", 1, sheet="atc2 (2021)"),
    )
    deliver(
        tmp_path,
        "in/2021_tail.xlsx",
        build_class_workbook("2021-01", 2, sheet="atc2 (2021)"),
    )

    monthly_df = export_monthly(
        spark, f"{tmp_path}/in/", f"{tmp_path}/out", sheet_template="{kind} ({year})"
    )

    assert to_tuples(monthly_df) == [
        (0, "atc2", "L01", "Classe", "65%", date(2021, 1, 1), None, Decimal(3), None)
    ]


def test_unmatched_head_row_is_kept_only_if_tail_has_later_rows(spark, tmp_path):
    headers = [
        "Code ATC2",
        "Libellé ATC2",
        "Taux de remboursement",
        "Montant remboursé 2021-01",
    ]
    amounts_by_half = {"head": [1, 2, None, 4, 5], "tail": [10, None, 30, 40]}
    for half, amounts in amounts_by_half.items():
        rows = [
            [f"L0{position}", "x", "65%", amount] if amount else []
            for position, amount in enumerate(amounts)
        ]
        deliver(
            tmp_path,
            f"in/2021_{half}.xlsx",
            workbook({"2021_atc2_100_non_100": [*BANNER_ROWS, headers, *rows]}),
        )

    monthly_df = export_monthly(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert_same_rows(
        monthly_df.select("code_atc", "montant"), [("L00", 11), ("L01", 2), ("L03", 44)]
    )


def test_unknown_level_raises_before_reading_input(spark, tmp_path):
    with pytest.raises(ValueError, match="atc6"):
        export_monthly(
            spark, f"{tmp_path}/absent", f"{tmp_path}/out", levels=["atc2", "atc6"]
        )


def test_yearly_export_has_one_column_per_header_and_reports_skipped_years(
    spark, tmp_path
):
    def build_product_workbook(year, month, amount, fixed_headers=PRODUCT_HEADINGS):
        product = [
            3400930000001,
            "Pack",
            "Name",
            "L01",
            "Classe",
            "L01AA01",
            "Substance",
            "X",
            "Y",
            "65%",
        ]
        rows = [
            [*fixed_headers, f"Montant remboursé {month}", "Total"],
            [*product, amount, "n.d."],
            ["Total"],
        ]
        return workbook({f"{year}_cip13_100_non_100": [*BANNER_ROWS, *rows]})

    deliver(tmp_path, "in/2021_head.xlsx", build_product_workbook(2021, "2021-01", 1.5))
    deliver(
        tmp_path, "in/2021_tail.xlsx", build_product_workbook(2021, "2021-07", " 2.5 ")
    )
    deliver(tmp_path, "in/2022_head.xlsx", build_product_workbook(2022, "2022-01", 1))
    deliver(
        tmp_path,
        "in/2022_tail.xlsx",
        build_product_workbook(2022, "2022-07", 1, fixed_headers=["?"] * 10),
    )

    export_yearly(spark, f"{tmp_path}/in", f"{tmp_path}/out", years=[2021, 2022, 2023])

    (record,) = read_csv_records(spark, tmp_path / "out/products", "*")
    assert record["cip13"] == "3400930000001"
    assert list(record.items())[-4:] == [
        ("Montant_remboursé_2021-01", "1.5"),
        ("Montant_remboursé_2021-07", "2.5"),
        ("Total", ""),
        ("Total~2", ""),
    ]
    skipped_df = read_published(spark, f"{tmp_path}/out/skipped_years")
    assert_same_rows(
        skipped_df,
        [(0, 2022, "tail: no_key_column"), (0, 2023, "head: no_file, tail: no_file")],
    )


def test_jobs_handle_workbook_with_one_corrupt_sheet_consistently(spark, tmp_path):
    def build_delivery_row(workbook_id, office, half, corrupt_kind):
        month = {"head": "01", "tail": "07"}[half]
        measure = f"Montant remboursé 2021-{month}"
        sheets = {
            "atc2": [
                *BANNER_ROWS,
                ["Code ATC2", "Libellé ATC2", "Taux de remboursement", measure],
                ["L01", "x", "65%", 1],
            ],
            "cip13": [
                *BANNER_ROWS,
                [*PRODUCT_HEADINGS, measure],
                [*"abcdefghij", 1],
                ["Total"],
            ],
        }
        # Simulate a corrupt sheet with deliberately truncated XML.
        content = {
            f"2021_{kind}_100_non_100": "<row" if kind == corrupt_kind else rows
            for kind, rows in sheets.items()
        }
        return (
            workbook_id,
            office,
            f"2021_{half}.xlsx",
            datetime(2022, 1, 1, tzinfo=UTC),
            workbook(content),
        )

    file_specs = [
        (1, "head", "cip13"),
        (1, "tail", None),
        (2, "head", None),
        (2, "tail", "atc2"),
    ]
    schema = "workbook_id bigint, office_id bigint, file_name string, received_at timestamp, xlsx binary"
    deliveries = [build_delivery_row(i, *spec) for i, spec in enumerate(file_specs)]
    tables = str(tmp_path)
    create_df(spark, schema, deliveries).coalesce(1).write.parquet(
        f"{tables}/workbooks.parquet"
    )

    status_df = workbook_pair_status(spark, tables).filter(
        "report_year = 2021 AND sheet_kind IN ('atc2', 'cip13')"
    )

    assert_same_rows(
        status_df.select("office_id", "sheet_kind", "head_status", "tail_status"),
        [(1, "atc2", "ok", "ok"), (1, "cip13", "unreadable", "ok")]
        + [(2, "atc2", "ok", "unreadable"), (2, "cip13", "ok", "ok")],
    )
    for query in (reimbursement_workbooks_to_monthly, stream_workbooks_to_monthly):
        assert to_tuples(query(spark, tables).select("office_id")) == [(1,), (1,)]
    assert to_tuples(
        products.product_workbooks_to_yearly(spark, tables).select("office_id")
    ) == [(2,)]


def test_audit_omits_year_without_joined_rows(spark, tmp_path):
    for year, rows in (
        (2021, [[*"1bcdefghij", None, 2], ["Total"]]),
        (2022, [["Total"]]),
    ):
        sheet = {
            f"{year}_cip13_100_non_100": [
                *BANNER_ROWS,
                [*PRODUCT_HEADINGS, "Total", "total"],
                *rows,
            ]
        }
        for half in ("head", "tail"):
            deliver(tmp_path, f"in/{year}_{half}.xlsx", workbook(sheet))
    export_yearly(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    audit_df = audit_export(
        spark, f"{tmp_path}/out/products", f"{tmp_path}/audit"
    ).filter("column_kind = 'measure'")

    assert_same_rows(
        audit_df,
        [
            (0, 2021, "measure", *nulls, 1, 10, 1, 0)
            for nulls in (("Total", 1), ("total", 0))
        ],
    )


def test_audit_is_unchanged_when_export_is_split_into_column_groups(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(reshape, "COLUMNS_PER_TABLE", 8)

    audit_df = products.product_workbooks_to_audit(spark, awkward_tables)

    assert_same_rows(
        audit_df,
        workbook_model.product_audit(read_table_rows(awkward_tables, "workbooks")),
    )


@pytest.mark.parametrize("columns_per_table", [2, 100])
def test_csv_round_trip_handles_colliding_headers_and_preserves_duplicate_rows(
    spark, sample_tables, tmp_path, monkeypatch, columns_per_table
):
    monkeypatch.setattr(reshape, "COLUMNS_PER_TABLE", columns_per_table)
    headers = [
        "cip13_number",
        "head_row",
        "office_id",
        "numbers",
        "n_values",
        "row_id",
        "texts",
    ]
    cells = array(
        *(reshape.cell(lit(name), lit(f"{i}.5")) for i, name in enumerate(headers))
    )
    row_df = (
        read_table(spark, sample_tables, "product_rows")
        .limit(1)
        .withColumns({"cip13": lit("007"), "cells": cells})
    )

    summary_df = convert_through_csv(row_df.union(row_df), str(tmp_path))

    assert (
        to_tuples(summary_df.select("cip13", "cip13_number", "n_values", "max_value"))
        == [("007", 7.0, 7, 6.5)] * 2
    )
