"""Tests for reading CSV files via a byte-range index. All data is synthetic, much of it deliberately corrupted."""

import bz2
import csv
import gzip
import io
import lzma
import random
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from tamis.sources import csv_index, unpacking
from tamis.sources.csv_files import read_csv, with_fields
from tamis.sources.csv_index import index_csv
from tamis.sources.folders import UnusableFileError, list_folder
from tamis.sources.record_bounds import find_record_bounds
from tests.support import (
    assert_same_rows,
    create_df,
    get_max_partition_fraction,
    plan_of,
    to_tuples,
)

FUZZED_CSV = st.lists(
    st.sampled_from(["a", " ", ",", '"', '""', "\n", "\r\n"]), max_size=40
).map("".join)
CSV_TEXT = "brand,note\r\n" + "".join(
    f'Citroën,"cœur\r\n{number} €"\r\n' for number in range(300)
)
EXPECTED_ROWS = [("Citroën", f"cœur\r\n{number} €") for number in range(300)]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(csv_index, "MAX_BLOCK_BYTES", 100)


def parse_csv(text):
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def build_zip(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_and_list_files(spark, folder, files, pattern="*"):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return list_folder(spark, str(folder), pattern)


@settings(max_examples=1000, deadline=None, database=None)
@given(FUZZED_CSV)
def test_record_bounds_match_csv_module_starting_outside_and_inside_quotes(text):
    for prefix, (starts, ends, ends_in_quotes) in zip(
        ["", '"x'], find_record_bounds(text.encode(), ",")
    ):
        expected = parse_csv(prefix + text)
        assert [
            parse_csv(text[start:end])[0] for start, end in zip(starts, ends)
        ] == expected[bool(prefix) :]
        if text.endswith("\n"):
            assert ends_in_quotes == (
                len(parse_csv(f"{prefix}{text}next")) == len(expected)
            )


@pytest.mark.parametrize(
    "pack",
    [gzip.compress, bz2.compress, lzma.compress, lambda content: build_zip(a=content)],
)
def test_corruption_at_any_byte_is_detected_or_harmless(pack):
    compressed = pack(CSV_TEXT.encode())
    compression = unpacking.detect_compression(io.BytesIO(compressed), "unnamed")

    def read_text_or_status(content):
        try:
            return b"".join(
                unpacking.iter_utf8_chunks(io.BytesIO(content), compression, "utf-8")
            ).decode()
        except UnusableFileError as error:
            return error.status

    assert read_text_or_status(compressed) == CSV_TEXT
    assert {
        read_text_or_status(compressed[:size]) for size in range(len(compressed))
    } == {"damaged"}
    corrupted = (
        compressed[:i] + bytes([compressed[i] ^ 0x55]) + compressed[i + 1 :]
        for i in range(len(compressed))
    )
    assert set(map(read_text_or_status, corrupted)) <= {"damaged", CSV_TEXT}


def test_storage_error_is_not_reported_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError("connection reset")

    with pytest.raises(OSError, match="connection reset"):
        list(
            unpacking.iter_utf8_chunks(
                FailingStream(gzip.compress(b"a")), "gzip", "utf-8"
            )
        )


def test_each_file_is_fully_loaded_or_rejected_with_a_reason(
    spark, tmp_path, small_blocks
):
    utf8 = CSV_TEXT.encode()
    cp1252 = CSV_TEXT.encode("cp1252")
    loadable = {
        "a.CSV": utf8,
        "deep/er 100%/no extension": CSV_TEXT.encode("utf-8-sig"),
        "b.csv.gz": gzip.compress(utf8[:999]) + gzip.compress(utf8[999:]),
        "misnamed.csv": bz2.compress(utf8),
        "c.xz": lzma.compress(utf8),
        "d.zip": build_zip(
            **{"folder/": b"", "folder/d.csv": utf8, "__MACOSX/._d.csv": b"\xff"}
        ),
        "old/e.csv": cp1252,
        "old/f.csv.gz": gzip.compress(cp1252),
        "g.utf16": CSV_TEXT.encode("utf-16"),
    }
    rejected = {
        "undeclared.csv": (cp1252, "bad_encoding"),
        "late.csv": (utf8 + b"\xc3", "bad_encoding"),
        "old/unassigned.csv": (cp1252 + b"\x81", "bad_encoding"),
        "h.odd": (utf8, "bad_encoding"),
        "cut.csv.gz": (gzip.compress(cp1252)[:-9], "damaged"),
        "nothing.csv.gz": (b"", "damaged"),
        "two.zip": (build_zip(a=utf8, b=utf8), "damaged"),
        "nothing.csv": (b"", "empty"),
        "blank.csv.gz": (gzip.compress("\ufeff\r\n\n".encode()), "empty"),
        "_hidden.csv": (utf8, "skipped"),
    }
    folder = write_and_list_files(
        spark,
        tmp_path,
        loadable | {name: content for name, (content, _) in rejected.items()},
    )

    index = index_csv(
        folder,
        encodings={"old/*": "windows-1252", "*.utf16": "utf-16", "*.odd": "no such"},
    )

    expected = [(name, "loaded", 300) for name in loadable] + [
        (name, rejected[name][1], None) for name in rejected
    ]
    assert_same_rows(index.files.select("file_name", "status", "n_records"), expected)
    reasons = dict(to_tuples(index.files.select("file_name", "reason").dropna()))
    assert reasons.keys() == rejected.keys()
    assert reasons["late.csv"] == f"byte 0xC3 at offset {len(utf8)} is not valid utf-8"
    records_df = with_fields(
        index.records(index.files.select("path", "file_name", "header")), ","
    )
    assert_same_rows(
        records_df.select("file_name", "header", "record_no", "fields"),
        [
            (name, ["brand", "note"], number, list(row))
            for name in loadable
            for number, row in enumerate(EXPECTED_ROWS, 1)
        ],
    )


def test_index_supports_encodings_dataframe_and_file_name_pattern(spark, tmp_path):
    folder = write_and_list_files(
        spark,
        tmp_path,
        dict.fromkeys(["a.csv", "b.CSV", "c.csv", "notes.md"], b"\xe9\n"),
        "*.csv",
    )
    encodings = [
        ("a.csv", "latin-1"),
        ("a.csv", "latin-1"),
        ("b.CSV", "latin-1"),
        ("b.CSV", "cp850"),
        ("c.csv", None),
    ]

    index = index_csv(
        folder,
        encodings=create_df(spark, "file_name string, encoding string", encodings),
    )

    assert_same_rows(
        index.files.select("file_name", "header", "reason"),
        [
            ("a.csv", ["é"], None),
            ("b.CSV", None, "the encoding cp850 or latin-1 is unknown"),
            ("c.csv", None, "byte 0xE9 at offset 0 is not valid utf-8"),
            ("notes.md", None, "the name does not match *.csv"),
        ],
    )


def test_multiline_file_is_read_in_parallel_without_shuffling_records(
    spark, tmp_path, small_blocks
):
    rng = random.Random(0)
    rows = [(number, "x\n" * rng.choice([1, 2, 200])) for number in range(500)]
    (tmp_path / "a.csv").write_text(
        "\n" * 300 + 'n,"te\nxt"\n' + "".join(f'{n},"{text}"\n' for n, text in rows)
    )

    df = read_csv(spark, f"{tmp_path}/a.csv", schema="n int, `te\nxt` string")

    assert_same_rows(df, rows)
    assert get_max_partition_fraction(df) <= 2 / spark.sparkContext.defaultParallelism
    downstream_plan = plan_of(df).partition("MapInArrow")[0]
    assert "from_csv" in downstream_plan and "Exchange" not in downstream_plan


@pytest.mark.parametrize(
    "content", ['n,text\n0,"open\n' + "1,plain\n" * 200, "n,text\r" + "1,plain\r" * 200]
)
def test_unterminated_record_over_size_limit_is_rejected(
    spark, tmp_path, small_blocks, monkeypatch, content
):
    monkeypatch.setattr(csv_index, "MAX_RECORD_BYTES", 500)
    (tmp_path / "a.csv").write_bytes(content.encode())

    with pytest.raises(ValueError, match="a.csv .damaged: has a record"):
        read_csv(spark, str(tmp_path))


def test_read_csv_raises_on_bad_encoding_and_logs_files_without_records(
    spark, tmp_path, caplog
):
    write_and_list_files(
        spark,
        tmp_path,
        {"a.csv": CSV_TEXT.encode("cp1252"), "b.csv": b"", "_SUCCESS": b""},
    )

    with pytest.raises(ValueError, match="a.csv .bad_encoding: byte 0xEB at offset 17"):
        read_csv(spark, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), encodings="windows-1252"), EXPECTED_ROWS
    )
    assert "1 of the files give no records" in caplog.text


def test_read_csv_supports_custom_filesystem_and_detects_modified_file(spark, tmp_path):
    write_and_list_files(spark, tmp_path / "inbox", {"a.csv": b"n\n1\n2\n"})
    fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())

    df = read_csv(
        spark,
        list_folder(
            spark, "/inbox", locator=lambda path: (fs, path.removeprefix("file:/"))
        ),
    )

    assert_same_rows(df, [("1",), ("2",)])
    (tmp_path / "inbox/a.csv").write_bytes(b"n\n123\n")
    with pytest.raises(Exception, match="has changed since it was indexed"):
        df.collect()
