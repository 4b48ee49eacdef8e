"""Tests for jobs that read catalogue CSV files, using Python's csv module as the reference."""

import csv
import io
import random
import re
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tamis.plans.vehicles import expected_sql, jobs, queries
from tamis.plans.vehicles.catalogue import (
    accepted,
    infer_schemas,
    parse_catalogue,
    read_catalogue_files,
    rejected,
)
from tamis.plans.vehicles.cleaning import NUMBER_COLUMNS, TEXT_COLUMNS
from tamis.sources import csv_index
from tamis.sources.outputs import resolve_latest_path, read_published
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    read_table_rows,
    to_tuples,
)

NULL_MARKERS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}
NUMBER_PATTERN = r"[+-]?[0-9]+(,[0-9]+)?"


def clean_name(name):
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if not unicodedata.combining(char)
    )
    return (
        re.sub("[ -]", "_", unaccented)
        .replace("œ", "oe")
        .replace("Œ", "OE")
        .replace("ß", "ss")
    )


def read_csv_files(tables):
    for file in read_table_rows(tables, "vehicle_files"):
        buffer = io.StringIO(
            (file["csv_text"] or "").removeprefix("\ufeff"), newline=""
        )
        header, *records = [
            record for record in csv.reader(buffer, delimiter=";") if record
        ] or [[]]
        yield file["file_id"], header, records


def parse_csv_files(tables):
    """Yield each file's ID, header and accepted records, keyed by record number and padded to the header length."""
    for file_id, header, records in read_csv_files(tables):
        valid_records = [
            (record_no, record)
            for record_no, record in enumerate(records, 1)
            if len(record) <= len(header)
        ]
        yield file_id, header, {
            record_no: record + [""] * (len(header) - len(record))
            for record_no, record in valid_records
        }


def build_expected_ingested_rows(tables):
    for file_id, header, records in parse_csv_files(tables):
        for record_no, record in records.items():
            fields = dict(
                reversed(
                    [
                        (clean_name(name).lower(), field)
                        for name, field in zip(header, record)
                    ]
                )
            )
            text_values = [
                None if fields.get(name, "") in NULL_MARKERS else fields[name]
                for name in TEXT_COLUMNS
            ]
            number_matches = [
                re.fullmatch(NUMBER_PATTERN, fields.get(name, ""))
                for name in NUMBER_COLUMNS
            ]
            yield file_id, record_no, *text_values, *(
                match and float(match[0].replace(",", ".")) for match in number_matches
            )


def test_ingest_matches_csv_module(spark, tables):
    assert_same_rows(
        queries.vehicle_catalogue_ingest(spark, tables),
        build_expected_ingested_rows(tables),
    )


@pytest.mark.parametrize("block_bytes", [7, 90])
def test_splitting_files_into_byte_ranges_preserves_records(
    spark, awkward_tables, tmp_path, monkeypatch, block_bytes
):
    rng = random.Random(0)
    # Supplement the fixture files with synthetic ones whose quotes open and close at random.
    fuzzed_bodies = [
        "".join(rng.choices(["a", ";", '"', '""', "\n", "\r\n"], k=300))
        for _ in range(20)
    ]
    csv_texts = [
        file["csv_text"] or ""
        for file in read_table_rows(awkward_tables, "vehicle_files")
    ]
    prefix = "Marque;Prix véhicule\n" + "A;1\n" * 60
    truncated_texts = [
        bom + prefix + suffix
        for bom in ("", "\ufeff")
        for suffix in ('B;"25000', 'B;"25000\n', "B;25\r", "B;25")
    ]
    csv_texts += [
        *(f"\n\nMarque;Energie\n{body}" for body in fuzzed_bodies),
        *truncated_texts,
    ]
    for i, text in enumerate(csv_texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    file_rows = [(f"file:{tmp_path}/{i}.csv", text) for i, text in enumerate(csv_texts)]
    unsplit_df = create_df(
        spark, "file_name string, csv_text string", file_rows
    ).selectExpr("*", "xxhash64(file_name) AS file_id")
    monkeypatch.setattr(csv_index, "MAX_BLOCK_BYTES", block_bytes)

    split_files = read_catalogue_files(spark, str(tmp_path))

    assert split_files.ranges.count() > 5 * len(csv_texts)
    for filter_records in (accepted, rejected):
        assert_same_rows(
            filter_records(parse_catalogue(split_files)),
            filter_records(parse_catalogue(unsplit_df)),
        )
    assert_same_rows(infer_schemas(split_files), infer_schemas(unsplit_df))


def test_rejects_only_records_with_extra_fields(spark, tables):
    expected = [
        (file_id, record_no)
        for file_id, header, records in read_csv_files(tables)
        for record_no, record in enumerate(records, 1)
        if len(record) > len(header)
    ]

    assert_same_rows(
        queries.catalogue_rejected_records(spark, tables).select(
            "file_id", "record_no"
        ),
        expected,
    )


def test_inferred_schemas_match_csv_module(spark, tables):
    type_patterns = {
        "empty": "",
        "bigint": "[+-]?[0-9]{1,18}",
        "double": NUMBER_PATTERN,
        "string": "(?s).*",
    }
    expected = []
    for file_id, header, records in parse_csv_files(tables):
        for position, name in enumerate(header):
            non_null_values = [
                record[position]
                for record in records.values()
                if record[position] not in NULL_MARKERS
            ]
            dtype = next(
                dtype
                for dtype, pattern in type_patterns.items()
                if all(re.fullmatch(pattern, value) for value in non_null_values)
            )
            expected.append(
                (file_id, position, name, clean_name(name), dtype, len(non_null_values))
            )

    assert_same_rows(queries.catalogue_schema_inference(spark, tables), expected)


def test_emissions_study_matches_csv_module_and_reference_sql(spark, tables, tmp_path):
    fields = [
        ("vehicle_id", pa.int64()),
        *((name, pa.string()) for name in TEXT_COLUMNS),
    ]
    schema = pa.schema([*fields, *((name, pa.float64()) for name in NUMBER_COLUMNS)])
    vehicles = pa.Table.from_pylist(
        [
            dict(zip(schema.names, row[1:]))
            for row in build_expected_ingested_rows(tables)
        ],
        schema,
    )
    pq.write_table(vehicles, tmp_path / "vehicles.parquet")
    means_sql = f"count(*), avg(pgr_cumul), avg(essai_nox) FROM ({expected_sql.VEHICLE_CLEAN_SCORED}) WHERE energie NOTNULL"
    expected = run_sql(
        str(tmp_path),
        f"SELECT energie, NULL, {means_sql} GROUP BY 1 UNION ALL SELECT energie, marque, {means_sql} AND marque NOTNULL "
        "GROUP BY 1, 2",
    )

    assert expected.num_rows
    assert_same_rows(queries.vehicle_emissions_study(spark, tables), expected)


def test_run_study_publishes_reports_and_rejected_records(spark, tmp_path):
    (tmp_path / "in/2024").mkdir(parents=True)
    header = "Marque;Energie;Conso vitesse mixte Min;Essai CO2 type 1;Essai HC"
    # The second record is synthetic and deliberately has one extra field.
    (tmp_path / "in/a.csv").write_text(
        f"\ufeff{header}\r\nA-B;ESSENCE;5;0,5;0,02\r\nA;ESSENCE;5;1;1;1\r\n", "utf-8"
    )
    (tmp_path / "in/2024/b.csv").write_text('Energie;Marque\nELECTRIC;"C\n;D"', "utf-8")

    means_df = jobs.run_study(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    def read_output(name):
        return read_published(spark, f"{tmp_path}/out/{name}")

    def get_hc_null_count(name):
        return read_output(name).filter("column_name = 'essai_hc'").first().n_null

    assert_same_rows(
        means_df, [("ESSENCE", None, 1, 1.0, None), ("ESSENCE", "A_B", 1, 1.0, None)]
    )
    assert to_tuples(read_output("brand_report")) == [
        ("ESSENCE", "A_B", 1, 1.0, 1, 1, True)
    ]
    assert (
        read_output("scored_vehicles").count(),
        read_output("energy_report").count(),
    ) == (1, 1)
    assert (
        get_hc_null_count("missing_before_cleaning"),
        get_hc_null_count("missing_after_cleaning"),
    ) == (1, 0)
    (rejected_record,) = read_output("rejected_records").collect()
    assert rejected_record.file_name.endswith("/in/a.csv")
    assert (rejected_record.record_no, rejected_record.reason) == (
        2,
        "6 fields under a header of 5",
    )


def test_column_profile_matches_brute_force(spark, tables):
    file_counts, values_by_column, n_rows = {}, {}, 0
    for _, header, records in parse_csv_files(tables):
        column_names, n_rows = [
            clean_name(name).lower() for name in header
        ], n_rows + len(records)
        for name in set(column_names) - {""}:
            file_counts[name] = file_counts.get(name, 0) + 1
            column_values = (
                record[column_names.index(name)] for record in records.values()
            )
            values_by_column.setdefault(name, []).extend(
                value for value in column_values if value not in NULL_MARKERS
            )

    def profile_column(name, non_null_values):
        n_text = sum(
            not re.fullmatch(NUMBER_PATTERN, value) for value in non_null_values
        )
        n_null = n_rows - len(non_null_values)
        is_integer = all(
            re.fullmatch("[+-]?[0-9]{1,18}", value) for value in non_null_values
        )
        dtype = (
            "empty"
            if not non_null_values
            else "bigint" if is_integer else "string" if n_text else "double"
        )
        return (
            name,
            dtype,
            file_counts[name],
            n_rows,
            len(non_null_values),
            n_null,
            100 * n_null / n_rows,
            n_text,
        )

    assert_same_rows(
        queries.catalogue_files_profile(spark, tables),
        [profile_column(*item) for item in values_by_column.items()],
    )


def test_full_catalogue_is_written_with_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Modèle;Poids;Poids;;CO2\nZoé;1500;9;x;0\nToo;many;fields;in;this;one\n"
    )
    (tmp_path / "b.csv").write_text("co2;Bonus-Malus\r\n98,5;NA\r\n")

    jobs.profile_catalogues(spark, str(tmp_path), f"{tmp_path}/out")

    output_df = spark.read.parquet(
        resolve_latest_path(spark, f"{tmp_path}/out/catalogue") + "/columns"
    ).drop("file_id", "record_no")
    assert output_df.dtypes == [
        ("bonus_malus", "string"),
        ("co2", "double"),
        ("modele", "string"),
        ("poids", "bigint"),
    ]
    assert_same_rows(output_df, [(None, 0.0, "Zoé", 1500), (None, 98.5, None, None)])
