"""Tests for reading and writing CSV."""

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, transform

from tamis.runtime import new_scratch_path
from tamis.sources import csv_files, delimited
from tamis.sources.folders import list_folder
from tests.support import assert_same_rows, create_df, to_tuples

SPECIAL_CHAR_TEXT = st.text(
    alphabet=',;"\\\r\n\t #\0aé\ufeff\uffff😀', min_size=1, max_size=6
)
FUZZED_CSV = st.lists(st.sampled_from(["a", " ", ";", '"', '""', "\n", "\r\n"])).map(
    "".join
)


@pytest.mark.parametrize("write", [delimited.write_csv, delimited.write_csv_crlf])
@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=60, max_size=120)
)
def test_round_trip_preserves_special_characters(spark, write, rows):
    output_dir = new_scratch_path(spark)

    write(create_df(spark, "a string, `b,\n` string", rows), output_dir)

    assert_same_rows(csv_files.read_csv(spark, output_dir), rows)


def test_single_column_round_trips_with_and_without_index(spark, tmp_path):
    rows = list(zip(["a\r", "\r\n", "\n\n", " ", '"', "#", "\ufeff", None]))
    delimited.write_csv(
        create_df(spark, "only string", rows).coalesce(1), f"{tmp_path}/out"
    )

    for source in (f"{tmp_path}/out", list_folder(spark, f"{tmp_path}/out")):
        assert_same_rows(csv_files.read_csv(spark, source), rows)


def test_round_trip_preserves_schema_and_distinguishes_empty_string_from_null(
    spark, tmp_path
):
    timestamp = datetime(2021, 3, 4, 5, 6, 7, 890123, tzinfo=UTC)
    rows = [
        ("", "007", 0.1 + 0.2, timestamp, True),
        (None, "007", None, None, None),
        ("NA\r", None, 1e-300, None, False),
    ]
    df = create_df(
        spark, "text string, part string, x double, at timestamp, ok boolean", rows
    )

    delimited.write_csv(df, f"{tmp_path}/out", by=["part"])

    result_df = delimited.read_written_csv(spark, f"{tmp_path}/out")
    assert result_df.dtypes == df.dtypes
    assert_same_rows(result_df, rows)


def test_written_files_are_plain_csv(spark, tmp_path):
    row = (' a "b" ', None, date(2021, 1, 1), Decimal("12345678900"), Decimal(0))
    df = create_df(
        spark,
        "t string, n string, d date, big decimal(20,2), zero decimal(20,2)",
        [row],
    )

    delimited.write_csv(df.coalesce(1), f"{tmp_path}/out")

    (file,) = tmp_path.glob("out/*.csv")
    assert (
        file.read_text()
        == 't,n,d,big,zero\n" a ""b"" ",,2021-01-01,12345678900.00,0.00\n'
    )


def test_schema_inference_supports_decimal_comma(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\ufeffn;x;t;code;none\r\n1;1,5;1.5;007;\r\nNA;12;a;008;NA\r\n".encode()
    )

    df = csv_files.read_csv_inferred(
        spark, str(tmp_path), separator=";", decimal=",", as_text=["code"]
    )

    assert df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("t", "string"),
        ("code", "string"),
        ("none", "string"),
    ]
    assert_same_rows(df, [(1, 1.5, "1.5", "007", None), (None, 12.0, "a", "008", None)])


def parse_with_spark(spark, texts):
    fields = transform(
        delimited.split_csv_records("text", ";"),
        lambda record: delimited.split_csv_fields(record, ";"),
    )
    return [
        records
        for (records,) in to_tuples(
            create_df(spark, "text string", [(text,) for text in texts]).select(fields)
        )
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(FUZZED_CSV, min_size=100, max_size=150))
def test_parsing_matches_csv_module_with_unbalanced_quotes(spark, texts):
    expected = [
        list(filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";")))
        for text in texts
    ]

    assert parse_with_spark(spark, texts) == expected


def test_long_quoted_field_and_wide_record_are_not_truncated(spark):
    assert parse_with_spark(spark, ['"' + 'a""\n' * 200_000 + '"' + ";b" * 50_000]) == [
        [['a"\n' * 200_000, *["b"] * 50_000]]
    ]


def test_codes_with_leading_zeros_are_inferred_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "code,n,x\n0340093000001,0,0.5\n3400930000002,10,-0.25\n"
    )

    df = csv_files.read_csv_inferred(spark, str(tmp_path))

    assert_same_rows(df, [("0340093000001", 0, 0.5), ("3400930000002", 10, -0.25)])


def test_partition_columns_are_discovered_only_below_base_path(spark, tmp_path):
    rows = [("1", "é +/%=x"), ("2", None)]
    delimited.write_csv(
        create_df(spark, "n string, part string", rows),
        f"{tmp_path}/run=1",
        by=["part"],
    )

    df = csv_files.read_csv(spark, f"{tmp_path}/run=1")

    assert df.columns == ["n", "part"]
    assert_same_rows(df, rows)


def test_read_csv_raises_on_missing_files_malformed_records_and_header_mismatch(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        csv_files.read_csv(spark, str(tmp_path))

    (tmp_path / "a.csv").write_text("a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="Record 2 of .*a.csv"):
        csv_files.read_csv(spark, str(tmp_path)).collect()

    (tmp_path / "b.csv").write_text("a,c\n")
    with pytest.raises(ValueError, match="different headers"):
        csv_files.read_csv(spark, str(tmp_path))


def test_first_record_in_partition_preserves_leading_bom(spark):
    records_df = spark.range(2, numPartitions=1).select(
        concat(lit("\ufeffa,"), "id").alias("record")
    )

    parsed_df = records_df.select(
        delimited.parse_csv_record("record", ",", 2).alias("fields")
    ).select("fields.*")

    assert to_tuples(parsed_df) == [("\ufeffa", "0", None), ("\ufeffa", "1", None)]
