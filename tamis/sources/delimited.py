"""CSV utilities: write files, read them back, and split CSV text into records and fields.

See ``csv_files`` for reading externally produced folders.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tamis.filesystem import exists, read_text_file, write_text_file
from tamis.functions.names import ColumnOrName, column, columns

# Use RFC 4180 quoting and preserve whitespace; Spark would otherwise escape with backslashes and trim values.
_QUOTE_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_OPTIONS = _QUOTE_OPTIONS | {
    "header": True,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Null is written as an empty field and the empty string as two quotes. Spark's reader distinguishes them only if
# nullValue is non-empty. This sentinel is never written.
_READ_NULL_SENTINEL = "null-7d0c1f52-93b6-4a0e-8f47-c1a95e26b3d8"
_SCHEMA_FILE = "_schema.json"
# Multiline CSV files are not splittable, so keep them small.
_RECORDS_PER_FILE = 1_000_000
_FIELDS_PER_FILE = 32_000_000
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n)'
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_QUOTED_PART = f'(?:"{_INSIDE_QUOTES}"?)?+'


def write_csv(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new folder of comma-separated UTF-8 files with headers, partitioned by the ``by`` columns.

    The schema is saved in a sidecar file for ``read_written_csv``.
    """
    data_columns = df.drop(*by).columns
    schema = df.schema
    if len(data_columns) == 1:
        # In a single-column table, a null would be written as a blank line, which is not a record.
        df = df.withColumn(
            data_columns[0], coalesce(column(data_columns[0]).cast("string"), lit(""))
        )
    max_records = min(_RECORDS_PER_FILE, _FIELDS_PER_FILE // len(data_columns))
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_records).save(
        path, format="csv", partitionBy=list(by) or None
    )
    write_text_file(
        df.sparkSession,
        f"{path}/{_SCHEMA_FILE}",
        json.dumps({"schema": schema.jsonValue(), "by": list(by)}),
    )


def is_written_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder written by ``write_csv``."""
    return exists(spark, f"{path}/{_SCHEMA_FILE}")


def csv_read_options(n_fields: int) -> dict[str, object]:
    """Return Spark reader options that round-trip ``write_csv`` output and fail on anything else."""
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "maxColumns": n_fields + 1,
    }
    if n_fields == 1:
        return _QUOTE_OPTIONS | strict_options | {"header": True, "lineSep": "\n"}
    return _CSV_OPTIONS | strict_options | {"nullValue": _READ_NULL_SENTINEL}


def read_written_csv(
    spark: SparkSession, path: str, as_text: bool = False
) -> DataFrame:
    """Read ``write_csv`` output with Spark's reader, without a header scan, schema inference or shuffle.

    All values round-trip, except that empty strings become null in partition columns and single-column tables.
    """
    metadata = json.loads(read_text_file(spark, f"{path}/{_SCHEMA_FILE}"))
    schema = StructType.fromJson(metadata["schema"])
    if as_text:
        schema = StructType([StructField(name, StringType()) for name in schema.names])
    df = spark.read.options(**csv_read_options(len(schema) - len(metadata["by"]))).csv(
        path, schema
    )
    return df.select(*columns(schema.names)) if metadata["by"] else df


def format_csv_record(values: ColumnOrName) -> Column:
    """Format a string array as a comma-separated record without a line ending. Nulls become empty fields."""

    def quote_if_needed(text: Column) -> Column:
        return when(text.rlike('[",\r\n]'), _quote_field(text)).otherwise(text)

    return array_join(transform(column(values), quote_if_needed), ",", "")


def write_csv_crlf(df: DataFrame, path: str) -> None:
    """Write files like ``write_csv`` does, but with CRLF line endings for tools that expect them.

    Spark's CSV writer would also convert line feeds inside values to CRLF, so records are formatted here and written
    with the text writer. As a result, the files have a ``.txt`` extension.
    """
    # The low 33 bits of the id are the row number within the partition, used to start each file with the header. The
    # explode prevents Catalyst from precomputing ids for a small local relation as if it were a single partition.
    string_values = array(*(value.cast("string") for value in columns(df.columns)))
    records = df.select(
        explode(array(format_csv_record(string_values))).alias("record")
    )
    numbered = records.withColumn("id", monotonically_increasing_id())
    header = when(
        col("id") % (1 << 33) % _RECORDS_PER_FILE == 0,
        format_csv_record(lit(df.columns)),
    )
    lines = numbered.select(concat_ws("\r\n", header, "record"))
    lines.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(
        path, lineSep="\r\n"
    )


def parse_csv_record(record: ColumnOrName, separator: str, n_fields: int) -> Column:
    """Parse a record with ``from_csv`` into strings ``field_0``... and ``misfit`` (null if the field count matches)."""
    record = column(record)
    schema = ", ".join(
        [*(f"field_{i} string" for i in range(n_fields)), "misfit string"]
    )
    # Outside quotes, the parser treats U+FFFF as the end of the record and drops a U+FEFF at the start of a partition.
    all_quoted = array_join(
        transform(split_csv_fields(record, separator), _quote_field), separator
    )
    safe_record = when(
        record.contains("\uffff") | record.startswith("\ufeff"), all_quoted
    ).otherwise(record)
    options = {
        "sep": separator,
        "columnNameOfCorruptRecord": "misfit",
        "maxColumns": n_fields + 20_000,
    }
    return from_csv(safe_record, schema, _QUOTE_OPTIONS | options)


def _quote_field(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def _record_pattern(separator: str) -> str:
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    field = rf"{_QUOTED_PART}(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+"
    return rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_LINE_WITHOUT_QUOTES}|{field}(?:{re.escape(separator)}{field})*+)"


def split_csv_records(text: ColumnOrName, separator: str) -> Column:
    """Split a CSV document into records, header first, dropping the byte order mark and empty lines."""
    return regexp_extract_all(column(text), lit(_record_pattern(separator)), 1)


def extract_csv_header(text: ColumnOrName, separator: str) -> Column:
    """Return the first record of a CSV document, or an empty string if there is none."""
    return regexp_extract(column(text), _record_pattern(separator), 1)


def split_csv_fields(record: ColumnOrName, separator: str) -> Column:
    """Split a record into unquoted fields. Unlike ``from_csv``, this needs no schema and preserves the field count."""
    record, sep = column(record), re.escape(separator)
    raw_fields = regexp_extract_all(
        concat(lit(separator), record), lit(f"{sep}({_QUOTED_PART}[^{sep}]*+)"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, sep)
    )


def _unquote_field(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)
