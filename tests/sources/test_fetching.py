"""Tests for reading input files from filesystems that Spark supports but Arrow does not. All data is synthetic."""

import gzip
import os
import uuid

import pytest
from pyspark.sql.functions import unix_seconds

from tamis.sources.csv_files import read_csv, with_fields
from tamis.sources.csv_index import index_csv
from tamis.sources.folders import list_folder, locate, read_file
from tests.support import assert_same_rows, to_tuples

CSV_TEXT = 'brand,note\r\nCitroën,"two\nlines"\r\n'


@pytest.fixture
def inbox(spark, tmp_path):
    """Mount ``tmp_path`` in Hadoop ViewFS and return its URI, which Arrow cannot resolve."""
    mount_table = f"m{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./inbox", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/inbox"


def deliver(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (1_000_000_000, 1_000_000_000))


def test_every_file_is_reported_under_its_source_path(spark, tmp_path, inbox):
    files = {
        "a.csv": (CSV_TEXT.encode(), "loaded"),
        "year=2021/b [1] {x} 100%.csv.gz": (gzip.compress(CSV_TEXT.encode()), "loaded"),
        "cut.csv.gz": (gzip.compress(CSV_TEXT.encode())[:-9], "damaged"),
        "windows.csv": (CSV_TEXT.encode("cp1252"), "bad_encoding"),
        "nothing.csv": (b"", "empty"),
        "_hidden.csv": (CSV_TEXT.encode(), "skipped"),
        "notes.md": (b"text", "skipped"),
    }
    deliver(tmp_path, {name: content for name, (content, _) in files.items()})

    folder = list_folder(spark, inbox, "*.csv*")
    index = index_csv(folder)

    assert set(to_tuples(folder.files.select(unix_seconds("modified_at")))) == {
        (1_000_000_000,)
    }
    assert_same_rows(
        index.files.select("path", "file_name", "status"),
        [(f"{inbox}/{name}", name, status) for name, (_, status) in files.items()],
    )
    records_df = with_fields(index.records(index.loaded), ",")
    assert_same_rows(records_df.select("fields"), 2 * [(["Citroën", "two\nlines"],)])
    assert read_file(f"{inbox}/cut.csv.gz", folder.locate) == files["cut.csv.gz"][0]
    with pytest.raises(FileNotFoundError):
        read_file(f"{inbox}/notes.md", folder.locate)
    assert {
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    } == files.keys()


def test_reads_single_file_and_raises_when_spark_ignores_a_file(spark, tmp_path, inbox):
    deliver(tmp_path, dict.fromkeys(["a.csv", "b.csv._COPYING_"], CSV_TEXT.encode()))

    assert_same_rows(read_csv(spark, f"{inbox}/a.csv"), [("Citroën", "two\nlines")])
    with pytest.raises(OSError, match="1 of 2 files"):
        list_folder(spark, inbox)


def test_empty_folder_has_no_files(spark, inbox):
    assert list_folder(spark, inbox).files.isEmpty()


def test_files_are_not_copied_with_arrow_filesystem_or_custom_locator(spark, tmp_path):
    def deny_access(path):
        raise PermissionError(path)

    assert list_folder(spark, str(tmp_path)).locate is locate
    with pytest.raises(FileNotFoundError):
        list_folder(spark, f"{tmp_path}/absent")
    with pytest.raises(PermissionError):
        list_folder(spark, str(tmp_path), locator=deny_access)
