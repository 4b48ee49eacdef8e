"""Read and write WARC archives as a DataFrame of record chunks.

A record spans one or more rows, keyed by ``record_id`` and a zero-based ``chunk_no``, with ``is_last`` set on the
final one. Each row holds the record's ``warc_header`` and ``http_header`` and one payload chunk in ``data``. Archives
are streamed chunk by chunk and digests are computed incrementally, so a payload may exceed a task's memory.

Tasks open the archives through PyArrow filesystems, which support mounted directories, HDFS and object stores. Pass a
custom ``locator`` for storage that needs its own configuration or credentials.
"""

from __future__ import annotations

from functools import partial
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sequence,
    sha1,
    sha2,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tamis.filesystem import list_names, qualify_path
from tamis.llm.warc_streams import (
    CHUNK_SCHEMA,
    WRITTEN_COLUMNS,
    read_partition,
    write_partition,
)
from tamis.operators.joins import join_lookup
from tamis.sources.folders import Locator, locate

CHUNK_BYTES = 1 << 20
_FASTEST_GZIP_LEVEL = 1


def read_archives(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    locator: Locator = locate,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder`` into a DataFrame of chunks.

    Each row also has its source ``archive`` and the cumulative ``payload_bytes`` and ``payload_digest`` (base32 SHA-1)
    through the end of that chunk. An empty payload produces one empty chunk. A corrupt archive produces the chunks
    before the corruption, followed by one row with ``error`` set.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    read_fn = partial(read_partition, chunk_bytes=chunk_bytes, locator=locator)
    return files_df.select("path").mapInArrow(read_fn, from_arrow_schema(CHUNK_SCHEMA))


def write_archives(
    chunks_df: DataFrame,
    folder: str,
    gzip_level: int = _FASTEST_GZIP_LEVEL,
    locator: Locator = locate,
) -> None:
    """Write a DataFrame of chunks to a new folder as ``.warc.gz`` files. The input need not be sorted.

    The job fails if a record has a missing or duplicate chunk, or does not match the length or digest in its header.
    """
    sorted_df = (
        chunks_df.select(*WRITTEN_COLUMNS)
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
    )
    _write_partitions(sorted_df, folder, gzip_level, locator)


def archive_pages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    chunk_bytes: int = CHUNK_BYTES,
    gzip_level: int = _FASTEST_GZIP_LEVEL,
    locator: Locator = locate,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder. Payloads are UTF-8.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response record, and the others as revisit records that refer to it and have no payload.

    A null ``html`` is treated as empty, and a long one is split into chunks. A null ``url`` becomes ``about:blank``.
    URLs are never truncated, and line breaks in them are percent-encoded. Null ids rank lowest. Duplicate rows produce
    identical records. Empty input produces a folder with no archives. Other columns are ignored.
    """
    records_df = _build_page_records(pages_df, min_revisit_bytes, date)
    last_chunk_no = floor(greatest(octet_length("payload") - 1, lit(0)) / chunk_bytes)
    chunks_df = records_df.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).withColumns(
        {
            "is_last": col("chunk_no") == last_chunk_no,
            "data": substring(
                "payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
            ),
        }
    )
    _write_partitions(chunks_df.select(*WRITTEN_COLUMNS), folder, gzip_level, locator)


def summarize_records(chunks_df: DataFrame) -> DataFrame:
    """Summarize the output of ``read_archives`` as one row per record, without a shuffle.

    Returns ``archive``, ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    and ``error``. Size and digest are computed from the payload, except for revisit records, which report the values
    declared for the referenced payload. A mismatch with the declared SHA-1 digest is reported in ``error``.
    """
    record_type = _extract_header_field("warc_header", "WARC-Type")
    computed_digest = col("payload_digest")
    is_revisit = record_type == "revisit"
    declared_digest = regexp_extract(
        _extract_header_field("warc_header", "WARC-Payload-Digest"),
        "^sha1:([A-Z2-7]{32})$",
        1,
    )
    declared_bytes = _extract_header_field("http_header", "Content-Length").try_cast(
        "bigint"
    )
    has_digest_mismatch = (
        ~is_revisit & (declared_digest != "") & (declared_digest != computed_digest)
    )
    return chunks_df.where("is_last").select(
        "archive",
        "record_id",
        record_type.alias("record_type"),
        _extract_header_field("warc_header", "WARC-Target-URI").alias("url"),
        _extract_header_field("warc_header", "WARC-Refers-To").alias("refers_to"),
        when(is_revisit, declared_bytes)
        .otherwise(col("payload_bytes"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(computed_digest)
        .alias("payload_digest"),
        coalesce(
            "error",
            when(has_digest_mismatch, "the payload does not have its declared digest"),
        ).alias("error"),
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``archive_pages``."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _write_partitions(
    chunks_df: DataFrame, folder: str, gzip_level: int, locator: Locator
) -> None:
    """Write one archive per partition, as is. The ``_archives`` manifest is committed once all files are written."""
    spark = chunks_df.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(folder)
    write_fn = partial(
        write_partition,
        folder=qualify_path(spark, folder),
        level=gzip_level,
        locator=locator,
    )
    chunks_df.mapInArrow(write_fn, "archive string, n_records bigint").write.parquet(
        f"{folder}/_archives"
    )


def _build_page_records(
    pages_df: DataFrame, min_revisit_bytes: int, date: str
) -> DataFrame:
    """Build each page's ``record_id``, headers and stored ``payload``. The join lookup holds only duplicate payloads."""
    payload = col("payload")
    page_id = col("page_id")
    response_id = col("response_id")
    hashed_df = pages_df.select(
        page_id.cast("bigint"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("content", sha2(payload, 256))
    responses_df = (
        hashed_df.where(octet_length(payload) >= min_revisit_bytes)
        .groupBy("content")
        .agg(when(count("*") > 1, F.max(page_id)).alias("response_id"))
        .dropna()
    )
    is_revisit = response_id.isNotNull() & ~page_id.eqNullSafe(response_id)
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        octet_length(payload),
        lit("\r\n\r\n"),
    )
    records_df = join_lookup(hashed_df, responses_df, ["content"], "left").withColumns(
        {
            "sha1": sha1(payload),
            "http_header": http_header.cast("binary"),
            "payload": when(is_revisit, lit(b"")).otherwise(payload),
        }
    )

    def format_record_id(id_col: Column) -> Column:
        return format_string("<urn:page:%s:%s>", id_col, "sha1")

    header_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": lit(date),
        "WARC-Target-URI": replace(
            replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Refers-To": when(is_revisit, format_record_id(response_id)),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("http_header").cast("bigint")
        + octet_length(payload),
    }
    header_lines = [
        concat(lit(f"{name}: "), value) for name, value in header_fields.items()
    ]
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit("\r\n")).alias(
        "warc_header"
    )
    return records_df.select(
        format_record_id(page_id).alias("record_id"),
        warc_header,
        "http_header",
        payload,
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to base32, ten hex digits to eight at a time, then map Spark's alphabet to RFC 4648's."""
    groups = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(
        concat(*groups), digits + ascii_uppercase[:22], ascii_uppercase + "234567"
    )


def _extract_header_field(header_col: str, name: str) -> Column:
    value = regexp_extract(
        col(header_col).cast("string"), rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))
