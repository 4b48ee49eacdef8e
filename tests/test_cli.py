"""End-to-end CLI tests, from input folders to published outputs."""

from collections import Counter
from decimal import Decimal

import pytest

from tamis.catalog import all_queries
from tamis.cli import main
from tamis.sources.outputs import resolve_latest_path, read_published
from tests.plans import workbook_model
from tests.support import assert_same_rows, read_table_rows, to_tuples
from tests.workbook_builder import workbook


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_dir, output_dir, *options):
        main(
            [
                command,
                "--input",
                f"{tmp_path}/{input_dir}",
                "--output",
                f"{tmp_path}/{output_dir}",
                *options,
            ]
        )
        return lambda output_name: read_published(
            spark, f"{tmp_path}/{output_dir}/{output_name}"
        )

    return run_command


def save(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content or b"")


@pytest.fixture
def workbooks(sample_tables, tmp_path):
    latest_workbooks = workbook_model.get_latest_workbooks(
        read_table_rows(sample_tables, "workbooks")
    )
    for record in latest_workbooks:
        save(
            tmp_path / f"in/{record['office_id']}/{record['file_name']}", record["xlsx"]
        )
    return latest_workbooks


def test_monthly_export_is_readable_by_audit_and_sql_commands(
    run, workbooks, tmp_path, capsys
):
    monthly_rows = workbook_model.monthly(workbooks)
    code = monthly_rows[0][2][:3]

    run("monthly-export", "in", "export")
    read_audit = run("export-audit", "export/monthly", "audit", "--class-code", code)

    totals_df = (
        read_audit("file_summary")
        .groupBy()
        .sum("n_lines", "n_duplicates", "n_bad_codes", f"{code}_montant")
    )
    assert to_tuples(totals_df) == [
        (
            len(monthly_rows),
            0,
            0,
            sum(row[7] or 0 for row in monthly_rows if row[2].startswith(code)),
        )
    ]

    statement = (
        "SELECT concat('lines=', count(*)) FROM monthly WHERE atc_level = :level"
    )
    main(
        [
            "sql",
            statement,
            "--csv",
            "monthly",
            f"{tmp_path}/export/monthly",
            "--parameter",
            "level",
            "atc3",
        ]
    )
    assert (
        f"lines={sum(row[1] == 'atc3' for row in monthly_rows)}|"
        in capsys.readouterr().out
    )


def test_product_export_converts_to_parquet(spark, run, workbooks, tmp_path):
    run("product-export", "in", "export", "--years", "2023")
    run("product-parquet", "export/products", "typed")

    products_df = spark.read.parquet(
        resolve_latest_path(spark, f"{tmp_path}/typed/parquet") + "/2023"
    )
    expected = [
        pair[:4] for pair in workbook_model.product_pairs(workbooks) if pair[1] == 2023
    ]
    assert_same_rows(
        products_df.select("office_id", "report_year", "head_row", "tail_row"), expected
    )
    assert {dtype for name, dtype in products_df.dtypes if "2023-" in name} == {
        "double"
    }


def test_loaded_product_rows_are_readable_by_audit(
    spark, run, workbooks, tmp_path, capsys
):
    rows_per_sheet = Counter(row[:3] for row in workbook_model.product_rows(workbooks))

    run("product-rows", "in", "loaded")
    read_audit = run("product-rows-audit", "loaded/product_rows", "audit")

    summary_df = read_audit("sheet_summary").select(
        "office_id", "report_year", "half", "n_rows"
    )
    assert_same_rows(
        summary_df,
        [(*sheet_key, n_rows - 1) for sheet_key, n_rows in rows_per_sheet.items()],
    )
    main(["current-folder", f"{tmp_path}/loaded/product_rows"])
    assert (
        spark.read.parquet(capsys.readouterr().out.splitlines()[-1]).count()
        == rows_per_sheet.total()
    )


def test_audits_infer_atc_level_from_external_csv_headers(run, tmp_path):
    common_headers = "Taux_de_remboursement,date,Base_de_remboursement,Montant_remboursé,Nombre_de_boites_remboursées"
    save(
        tmp_path / "in/a.csv",
        f'Code_ATC2,Libelle_ATC2,{common_headers}\r\nL01,"a\r\nb",65%,2021-01-01,10.0,6.5,1.0\r\n',
    )
    save(
        tmp_path / "in/b.csv",
        f"Code_ATC3,Libelle_ATC3,{common_headers}\nL01A,c,65%,2021-01-01,1e1,4,1\nL01,NA,,,,,\n",
    )

    read_level_audit = run("level-audit", "in", "levels")
    read_export_audit = run("export-audit", "in", "files")

    summary_df = read_level_audit("level_summary").select(
        "atc_level", "n_lines", "top_label", "l01_gap", "n_bad_codes"
    )
    assert_same_rows(
        summary_df, [("atc2", 1, "a\r\nb", 0, 0), ("atc3", 2, "c", Decimal("-2.5"), 1)]
    )
    assert to_tuples(
        read_level_audit("malformed_code_lines").select("record_no", "code_atc")
    ) == [(2, "L01")]
    assert_same_rows(
        read_export_audit("file_summary").select("atc_level", "n_lines"),
        [("atc2", 1), ("atc3", 2)],
    )


def test_sheet_pair_joins_and_unpivots_arbitrary_workbooks(spark, tmp_path):
    options = [
        "--sheet",
        "Data",
        "--ids",
        "1",
        "--skip-rows",
        "0",
        "--output",
        str(tmp_path),
    ]
    for half, month in (("head", "01"), ("tail", "07")):
        rows = [["Code ATC", f"Montant remboursé 2021-{month}"], ["L01\nA", 1.015]]
        save(tmp_path / f"{half}.xlsx", workbook({"Data": rows}))
        options += [f"--{half}", f"{tmp_path}/{half}.xlsx"]

    main(["sheet-pair", *options])

    long_df = read_published(spark, f"{tmp_path}/long").selectExpr(
        "Code_ATC", "month(month_start)", "valeur"
    )
    assert_same_rows(long_df, [("L01 A", 1, 1.01), ("L01 A", 7, 1.01)])


def test_vehicle_ingest_from_folder_matches_table_query(
    spark, run, sample_tables, tmp_path
):
    for file in read_table_rows(sample_tables, "vehicle_files"):
        save(tmp_path / f"in/{file['file_id']}.csv", file["csv_text"])

    vehicles_df = run("vehicle-ingest", "in", "out")("vehicles")

    expected_df = all_queries()["vehicle_catalogue_ingest"](spark, sample_tables)
    assert_same_rows(vehicles_df.drop("file_id"), expected_df.drop("file_id"))


def test_race_study_from_folder_matches_table_query(
    spark, run, sample_tables, tmp_path
):
    sorted_pages = sorted(
        read_table_rows(sample_tables, "race_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    for page in {page["url"]: page for page in sorted_pages}.values():
        save(tmp_path / f"in/{page['race_id']}/{page['page_id']}.html", page["html"])

    summary_df = run("race-study", "in", "out")("summary")

    assert_same_rows(
        summary_df.drop("race_id"),
        all_queries()["race_time_study"](spark, sample_tables).drop("race_id"),
    )


def test_runs_stream_and_named_query(spark, run, sample_tables, tmp_path, capsys):
    spark.read.parquet(f"{sample_tables}/vehicles.parquet").write.parquet(
        f"{tmp_path}/in/vehicles.parquet"
    )

    run("stream", "in/vehicles.parquet", "live", "energy-report")
    assert "mean_score" in capsys.readouterr().out
    assert_same_rows(
        run("query", "in", "out", "brand_counts")(""),
        all_queries()["brand_counts"](spark, sample_tables),
    )


def test_list_describes_every_query(capsys):
    main(["list"])

    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
