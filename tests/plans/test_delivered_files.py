"""Tests for jobs that ingest external CSV files. The inputs are synthetic, and some are deliberately corrupted."""

import gzip

import pytest

from tamis.cli import main
from tamis.plans.products.jobs import audit_export, convert_to_parquet
from tamis.plans.products.sheets import EXPORTED_COLUMNS
from tamis.plans.products.yearly import SHEET_PAIR_KEY
from tamis.sources.outputs import read_published
from tests.support import assert_same_rows, to_tuples


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, files, *options):
        (tmp_path / "in").mkdir()
        for file_name, content in files.items():
            (tmp_path / "in" / file_name).write_bytes(content)
        main(
            [
                command,
                "--input",
                f"{tmp_path}/in",
                "--output",
                f"{tmp_path}/out",
                *options,
            ]
        )
        return lambda output_name: read_published(
            spark, f"{tmp_path}/out/{output_name}"
        )

    return run_command


def test_catalogue_ingest_reports_load_status_for_every_file(run):
    csv_text = "Marque;Prix véhicule\nŠkoda;1,5\nCitroën;NA\nCitroën\ntoo;many;fields\n"
    files = {
        "a.csv.gz": gzip.compress(csv_text.encode()),
        "old.CSV": csv_text.encode("cp1252"),
        "b.csv": csv_text.encode("cp1252"),
        "c.csv.gz": gzip.compress(csv_text.encode())[:-4],
        "d": b"Marque\n",
        "e.csv": b"",
    }

    read_output = run("vehicle-ingest", files, "--encoding", "old*", "windows-1252")

    loaded_summary = ("loaded", 3, 1, 4, ["Citroën", "Škoda"])
    empty_stats = (0, 0, 0, [])
    empty_summaries = [
        (status, *empty_stats)
        for status in ("bad_encoding", "damaged", "loaded", "empty")
    ]
    summary_df = read_output("files").drop(
        "file_id", "encoding", "compression", "reason"
    )
    assert_same_rows(
        summary_df,
        [
            (name, *summary)
            for name, summary in zip(
                files, [loaded_summary, loaded_summary, *empty_summaries]
            )
        ],
    )
    assert [
        read_output(name).count()
        for name in ("vehicles", "rejected_records", "unloaded_files")
    ] == [6, 2, 3]


def test_product_audit_uses_per_file_headers(run):
    files = {
        "a.csv": 'name,"Jan\r\n21",CIP13_x\r\nx,1,３４\r\nNA,,12 \r\ny\r\nz,2,5,surplus\r\n'.encode(),
        "b.csv": b"CIP13\n",
        "c.csv": b"other\n1\n",
        "d.csv": b"CIP13\n\xff\n",
    }

    read_output = run("product-files-audit", files)

    assert_same_rows(
        read_output("column_audit"),
        [
            *(
                ("a.csv", *column_nulls, 4, 3, 2, 2)
                for column_nulls in (("name", 1), ("Jan\r\n21", 2), ("CIP13_x", 1))
            ),
            ("b.csv", "CIP13", 0, 0, 1, 0, 0),
            ("c.csv", "other", 0, 1, 1, 0, None),
        ],
    )
    assert_same_rows(
        read_output("non_numeric_codes"),
        [("a.csv", 2, "12 ", "NA,,12 "), ("a.csv", 3, None, "y")],
    )
    assert_same_rows(
        read_output("records_with_gaps").select("record_no", "empty_columns"),
        [(2, [0, 1]), (3, [1, 2])],
    )
    assert to_tuples(read_output("overlong_records")) == [("a.csv", 4, "z,2,5,surplus")]
    assert to_tuples(read_output("unloaded_files").select("status")) == [
        ("bad_encoding",)
    ]


def test_yearly_export_audit_and_conversion_require_only_csv_files(spark, tmp_path):
    (tmp_path / "in/2021").mkdir(parents=True)
    header = ",".join([*SHEET_PAIR_KEY, *EXPORTED_COLUMNS, "January", "July"])
    (tmp_path / "in/2021/a.csv").write_text(
        f"{header}\r\n7,2021,7,7,007,{'x,' * 7}1.5,n.d.\r\n", newline=""
    )

    audit_df = audit_export(spark, f"{tmp_path}/in", f"{tmp_path}/out").filter(
        "column_kind = 'measure'"
    )
    conversion = convert_to_parquet(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert_same_rows(
        audit_df,
        [
            (7, 2021, "measure", *column_nulls, 1, 10, 1, 0)
            for column_nulls in (("January", 0), ("July", 1))
        ],
    )
    assert to_tuples(conversion.report_table(spark)) == [("2021", 2, 1, 1, 1)]
