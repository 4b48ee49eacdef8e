"""Tests for HTML charset detection. The markup is synthetic, and some of it is deliberately invalid."""

import codecs
from datetime import UTC, datetime

import pytest

from tamis.cli import main
from tamis.plans.races.pages import parse_pages, read_pages
from tamis.sources.charsets import page_charset, decode_page
from tamis.sources.folders import UnusableFileError
from tamis.sources.outputs import read_published
from tests.support import assert_same_rows, create_df, to_tuples

CHARSET_CASES = {
    b"": "utf-8",
    b"<p>charset=koi8-r</p>": "utf-8",
    b"<meta charset=ISO-8859-15/>": "iso-8859-15",
    b"<META\nCharset = ' Windows-1252 '><meta charset=utf-8>": "windows-1252",
    b'<meta content="text/html; charset=latin1" http-equiv=Content-Type>': "latin1",
    b'<meta name=about content="a > b; charset=koi8-r"><meta charset="">': "utf-8",
    b"<!-- <meta charset=koi8-r> --><script>'<meta charset=gbk>'</script><meta charset=cp850>": "cp850",
    b" " * 100_000 + b"<meta charset=shift_jis>": "shift_jis",
    b"<meta charset=utf-16>": "utf-8",
    codecs.BOM_UTF8 + b"<meta charset=latin1>": "utf-8",
    codecs.BOM_UTF16_BE: "utf-16be",
}
HTML_ROW = "<tr><span>Zoé Lefèvre</span></tr>\r\n"


def test_page_charset_prefers_bom_then_first_valid_declaration():
    assert list(map(page_charset, CHARSET_CASES)) == list(CHARSET_CASES.values())


def test_decode_page_preserves_content_and_rejects_invalid_input():
    assert (
        decode_page("\ufeff\ufeffé\r\n".encode("utf-16le"), "utf-16le") == "\ufeffé\r\n"
    )
    assert decode_page(b"c\x9cur \xe9\x81", "iso-8859-1") == "cœur é\x81"
    for content, charset in [
        (b"\xe9", "utf-8"),
        (b"\xff\xfea", "utf-16le"),
        (b"a", "hex"),
        (b"a", "no\0such"),
    ]:
        with pytest.raises(UnusableFileError):
            decode_page(content, charset)


def test_read_pages_preserves_accents_and_raises_on_bad_encoding(spark, tmp_path):
    (tmp_path / "a.HTM").write_bytes(
        f"<meta charset=iso-8859-1>{HTML_ROW}".encode("latin-1")
    )
    assert to_tuples(parse_pages(read_pages(spark, str(tmp_path))).select("rows")) == [
        ([["Zoé Lefèvre"]],)
    ]

    (tmp_path / "b.html").write_bytes(HTML_ROW.encode("latin-1"))
    with pytest.raises(Exception, match="b.html: byte 0xE9 at offset 12"):
        read_pages(spark, str(tmp_path)).collect()


def test_page_ingest_publishes_race_pages_and_reports_unloaded_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for page_id, content in {
        1: HTML_ROW.encode("utf-16"),
        2: HTML_ROW.encode("latin-1"),
        3: b"",
        9: b"stray",
    }.items():
        (tmp_path / f"in/{page_id}.html").write_bytes(content)
    fetches = [
        (page_id, 7, "same", datetime(2024, 1, page_id, tzinfo=UTC))
        for page_id in (1, 2, 3, 4)
    ]
    create_df(
        spark,
        "page_id bigint, race_id bigint, url string, fetched_at timestamp",
        fetches,
    ).write.parquet(f"{tmp_path}/fetches")

    main(
        [
            "page-ingest",
            "--input",
            f"{tmp_path}/in",
            "--fetches",
            f"{tmp_path}/fetches",
            "--output",
            str(tmp_path),
        ]
    )

    parsed_df = parse_pages(read_pages(spark, f"{tmp_path}/race_pages")).select(
        "page_id", "rows"
    )
    assert_same_rows(parsed_df, [(1, [["Zoé Lefèvre"]]), (2, []), (3, []), (4, [])])
    assert_same_rows(
        read_published(spark, f"{tmp_path}/unloaded_files").drop("reason"),
        [("2.html", "bad_encoding"), ("4.html", "absent"), ("9.html", "skipped")],
    )
