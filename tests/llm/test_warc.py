import gzip
import hashlib
import io
import tracemalloc
import zlib
from base64 import b32encode
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, regexp_extract

from tamis.llm.warc import (
    archive_pages,
    parse_page_id,
    read_archives,
    summarize_records,
    write_archives,
)
from tamis.llm.warc_streams import (
    WRITTEN_COLUMNS,
    Chunk,
    read_records,
    write_partition,
    write_records,
)
from tamis.operators import joins
from tests.llm.corpora import documents
from tests.support import assert_same_rows, create_df, to_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(payload):
    return b32encode(hashlib.sha1(payload).digest()).decode()


def header(content_length, *extra_fields):
    fields = [
        "WARC/1.0",
        "WARC-Type: resource",
        "WARC-Record-ID: <urn:x>",
        f"content-length:{content_length}",
        *extra_fields,
    ]
    return "\r\n".join([*fields, "\r\n"])


def read_record_summaries(spark, folder):
    id_columns = [parse_page_id(col(name)) for name in ("record_id", "refers_to")]
    records = summarize_records(read_archives(spark, str(folder)))
    return to_tuples(
        records.select(
            *id_columns,
            "record_type",
            "url",
            "payload_bytes",
            "payload_digest",
            "error",
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_round_trip_preserves_edge_case_pages(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    nested_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "é😀" * 500_000
    pages = [
        (1, "u", "same"),
        (-2, "u", "same"),
        (None, "u", "same"),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", nested_warc),
    ]
    pages += [
        (7, "u", long_html),
        (7, "u", long_html),
        *((page_id, "u", "hot") for page_id in range(100, 700)),
    ]
    response_ids = {"same": 1, "": 5, nested_warc: 6, long_html: 7, "hot": 699}
    invalid_url_pages = [(8, None, "a"), (9, "é\r\nWARC-Type: x", "b")]

    archive_pages(
        documents(spark, pages + invalid_url_pages, PAGES_SCHEMA),
        str(tmp_path / "é 100%"),
    )

    expected = [
        (8, None, "response", "about:blank", 1, digest(b"a"), None),
        (9, None, "response", "é%0D%0AWARC-Type: x", 1, digest(b"b"), None),
    ]
    for page_id, url, html in pages:
        response_id = response_ids[html or ""]
        payload = (html or "").encode()
        ref_and_type = (
            (None, "response") if page_id == response_id else (response_id, "revisit")
        )
        expected.append(
            (page_id, *ref_and_type, url, len(payload), digest(payload), None)
        )
    assert_same_rows(read_record_summaries(spark, tmp_path / "é 100%"), expected)


def test_archives_are_valid_warc_and_can_be_rewritten_from_unordered_chunks(
    spark, tmp_path
):
    pages = documents(
        spark,
        [(1, "u", "0123456789"), (2, "u", "tiny"), (3, "u", "tiny")],
        PAGES_SCHEMA,
    )
    archive_pages(pages, str(tmp_path / "a"), min_revisit_bytes=5, chunk_bytes=3)

    chunks = read_archives(spark, str(tmp_path / "a"), chunk_bytes=4)
    write_archives(chunks.orderBy(desc("chunk_no")), str(tmp_path / "b"))

    first_page_chunks = chunks.filter(parse_page_id(col("record_id")) == 1)
    assert to_tuples(
        first_page_chunks.select(
            "chunk_no", "is_last", "data", "payload_bytes", "payload_digest"
        )
    ) == [
        (0, False, b"0123", 4, digest(b"0123")),
        (1, False, b"4567", 8, digest(b"01234567")),
        (2, True, b"89", 10, digest(b"0123456789")),
    ]
    assert_same_rows(
        read_record_summaries(spark, tmp_path / "b"),
        read_record_summaries(spark, tmp_path / "a"),
    )
    compressed = b"".join(
        path.read_bytes() for path in (tmp_path / "b").glob("*.warc.gz")
    )
    payloads = []
    while compressed:
        decompressor = zlib.decompressobj(31)
        warc_header, http_header, payload, trailing = decompressor.decompress(
            compressed
        ).split(b"\r\n\r\n")
        assert (
            warc_header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            and not trailing
        )
        assert warc_header.endswith(
            b"Content-Length: %d" % (len(http_header) + 4 + len(payload))
        )
        compressed = decompressor.unused_data
        payloads = [*payloads, payload]
    assert sorted(payloads) == [b"0123456789", b"tiny", b"tiny"]
    with pytest.raises(FileExistsError):
        archive_pages(pages, str(tmp_path / "a"))


def test_corrupt_archives_yield_preceding_valid_records_and_an_error(spark, tmp_path):
    # These archives are deliberately corrupted.
    record = (
        header(4, f"WARC-Payload-Digest: sha1:{digest(b'good')}").encode()
        + b"good\r\n\r\n"
    )
    (tmp_path / "altered.warc").write_bytes(record.replace(b"good", b"evil"))
    (tmp_path / "short.warc").write_bytes(record + record[:-6])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:40]
    )
    (tmp_path / "other.warc").write_bytes(b"not an archive")
    (tmp_path / "empty.warc").write_bytes(b"")

    records = summarize_records(read_archives(spark, str(tmp_path)))

    assert_same_rows(
        records.select(
            regexp_extract("archive", r"(\w+)\.warc", 1), col("error").isNull()
        ),
        [
            ("altered", False),
            ("short", True),
            ("short", False),
            ("cut", True),
            ("cut", False),
            ("other", False),
        ],
    )


@pytest.mark.parametrize("numbers", [(0, 2), (0, 1), (0, 1, 1, 2), (1, 2)])
def test_write_records_rejects_missing_or_duplicate_chunks(numbers):
    chunks = [
        Chunk("<urn:x>", chunk_no, chunk_no == 2, header(3), b"", b"x")
        for chunk_no in numbers
    ]

    with pytest.raises(ValueError, match="urn:x"):
        write_records(chunks, io.BytesIO(), 1)


def test_write_partition_is_idempotent_across_task_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )
    batch = pa.record_batch(
        [[value] for value in ("<urn:x>", 0, True, header(1), b"", b"x")],
        WRITTEN_COLUMNS,
    )

    def fail_after_first_batch():
        yield batch
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        list(write_partition(fail_after_first_batch(), tmp_path.as_uri(), 1))
    for _ in range(2):
        list(write_partition([batch, batch], tmp_path.as_uri(), 1))

    assert (
        to_tuples(read_archives(spark, str(tmp_path)).select("data", "error"))
        == [(b"x", None)] * 2
    )


def test_large_record_is_streamed_with_bounded_memory():
    chunk_data = bytes(1 << 16)
    n_chunks = 1024
    sink = io.BytesIO()
    warc_header = header(len(chunk_data) * n_chunks)

    tracemalloc.start()
    write_records(
        (
            Chunk("<urn:x>", n, n == n_chunks - 1, warc_header, b"", chunk_data)
            for n in range(n_chunks)
        ),
        sink,
        1,
    )
    stream = gzip.GzipFile(fileobj=io.BytesIO(sink.getvalue()))
    cumulative_sizes = [
        chunk.payload_bytes for chunk in read_records(stream, len(chunk_data))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (len(cumulative_sizes), cumulative_sizes[-1]) == (n_chunks, 64 << 20)
    assert peak_bytes < 4 << 20


def test_long_header_is_not_truncated(spark, tmp_path):
    url = "https://example.org/" + "a" * (2 << 20)
    archive_pages(
        create_df(spark, "page_id bigint, url string, html string", [(1, url, "<p>")]),
        f"{tmp_path}/out",
    )

    (chunk,) = read_archives(spark, f"{tmp_path}/out").collect()

    assert (chunk.error, chunk.data) == (
        None,
        b"<p>",
    ) and f" {url}\r\n" in chunk.warc_header
