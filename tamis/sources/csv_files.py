"""Read directories of CSV files with a common header, and parse CSV text stored in a DataFrame column into records.

Directories written by ``write_csv`` use Spark's native reader. All others are read through a ``csv_index``, which
passes each range's records to Spark's parser, so that even a single large file with quoted newlines is read in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    format_string,
    inline,
    isnull,
    lit,
    nullif,
    posexplode,
    raise_error,
    regexp_extract_all,
    replace,
    struct,
    try_url_decode,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tamis.functions.names import column, quoted
from tamis.functions.text import MISSING_TOKENS
from tamis.operators.columns import (
    infer_numeric_columns,
    make_unique_names,
    with_column_no_pushdown,
)
from tamis.runtime import rebalance, repartition_if_small
from tamis.sources.csv_index import DEFAULT_ENCODING, CsvIndex, Encodings, index_csv
from tamis.sources.delimited import (
    split_csv_fields,
    extract_csv_header,
    split_csv_records,
    is_written_csv,
    parse_csv_record,
    read_written_csv,
)
from tamis.sources.folders import (
    BAD_ENCODING,
    DAMAGED,
    EMPTY,
    LOADED,
    FolderListing,
    list_folder,
)

_LOG = logging.getLogger(__name__)
_PARTITION_DIR_PATTERN = r"(?<![^/])([^/=]+)=([^/]*)/"


def with_header(df: DataFrame, separator: str) -> DataFrame:
    """Add the header fields of ``csv_text`` as a ``header`` array, dropping rows that have no header."""
    header_df = with_column_no_pushdown(
        repartition_if_small(df), "header", extract_csv_header("csv_text", separator)
    )
    return header_df.filter(col("header") != "").withColumn(
        "header", split_csv_fields("header", separator)
    )


def explode_records(df: DataFrame, separator: str) -> DataFrame:
    """Explode ``csv_text`` into one row per ``record``, skipping the header and numbering ``record_no`` from 1."""
    records = (
        df.select(
            "*",
            posexplode(split_csv_records("csv_text", separator)).alias(
                "record_no", "record"
            ),
        )
        .filter(col("record_no") > 0)
        .withColumn("record_no", col("record_no").cast("bigint"))
        .drop("csv_text")
    )
    # Input sizes are heavily skewed. Splitting records is cheap, so rebalance afterwards to spread field parsing evenly.
    return rebalance(records)


def with_fields(records: DataFrame, separator: str) -> DataFrame:
    """Split each ``record`` into a variable-length ``fields`` array."""
    return with_column_no_pushdown(
        records, "fields", split_csv_fields("record", separator)
    )


def assert_matches_header(records: DataFrame, matches_header: Column) -> DataFrame:
    """Fail the job if a record does not match its header, reporting its ``path`` and ``record_no``."""
    mismatch_error = raise_error(
        format_string("Record %d of %s does not match its header.", "record_no", "path")
    )
    return records.filter(when(matches_header, True).otherwise(mismatch_error))


def parse_partition_columns() -> Column:
    """Parse the ``name`` and ``value`` of each Hive-style partition directory in ``file_name``, e.g. ``year=2021``."""

    def percent_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    def parse_partition(name: Column, value: Column) -> Column:
        value = nullif(percent_decode(value), lit("__HIVE_DEFAULT_PARTITION__"))
        return struct(percent_decode(name).alias("name"), value.alias("value"))

    return zip_with(
        *(
            regexp_extract_all("file_name", lit(_PARTITION_DIR_PATTERN), group)
            for group in (1, 2)
        ),
        parse_partition,
    )


def validate_indexed_files(index: CsvIndex, **min_max_exprs: Column) -> Row:
    """Raise ``ValueError`` if any file is corrupt or has encoding errors, and log a warning for skipped or empty files.

    Returns the min and max of each of ``min_max_exprs`` over the loaded files, computed in the same pass.
    """
    status = col("status")
    status_message = format_string("%s (%s: %s)", "path", "status", "reason")
    is_invalid = status.isin(DAMAGED, BAD_ENCODING)
    is_hidden = col("file_name").rlike(r"(\A|/)[_.]")
    is_skipped = (status == EMPTY) | (status != LOADED) & ~is_hidden
    min_max_aggs = (
        array(
            *(agg_func(when(status == LOADED, expr)) for agg_func in (F.min, F.max))
        ).alias(name)
        for name, expr in min_max_exprs.items()
    )
    status_aggs = (
        struct(count_if(condition), F.min(when(condition, status_message)))
        for condition in (is_invalid, is_skipped)
    )
    (n_invalid, invalid_example), (n_skipped, skipped_example), *_ = summary = (
        index.files.agg(*status_aggs, *min_max_aggs).first()
    )
    if n_invalid:
        raise ValueError(
            f"{n_invalid} of the files cannot be read, such as {invalid_example}."
        )
    if n_skipped:
        _LOG.warning(
            "%d of the files give no records, such as %s.", n_skipped, skipped_example
        )
    return summary


def read_csv_texts(
    spark: SparkSession,
    path: str | FolderListing,
    separator: str = ",",
    encodings: Encodings = DEFAULT_ENCODING,
) -> DataFrame:
    """Read the CSV files at or under ``path`` as raw string columns named by their common header.

    Partition columns come last. Files may be compressed and have any name; pass a ``list_folder`` result to select a
    subset. Raises if a file is corrupt or has encoding errors, if headers differ, or if no file has a header. A record
    that does not match its header fails the job.
    """
    if isinstance(path, str) and is_written_csv(spark, path):
        return read_written_csv(spark, path, as_text=True)
    index = index_csv(list_folder(spark, path), separator, encodings)
    min_layout, max_layout = validate_indexed_files(
        index, layouts=struct("header", parse_partition_columns()["name"])
    ).layouts
    if min_layout is None:
        raise FileNotFoundError(f"There is no CSV file with a header in {path}.")
    if min_layout != max_layout:
        raise ValueError(
            f"The files in {path} have different headers: {sum(min_layout, [])} and {sum(max_layout, [])}."
        )
    header, partition_cols = min_layout
    records = index.records(
        index.loaded.select("path", parse_partition_columns()["value"].alias("folders"))
    )
    parsed = records.select(
        "*", inline(array(parse_csv_record("record", separator, len(header))))
    )
    value_exprs = [
        *(f"field_{i}" for i in range(len(header))),
        *(f"folders[{i}]" for i in range(len(partition_cols))),
    ]
    select_exprs = (
        f"{expr} AS {quoted(name)}"
        for expr, name in zip(value_exprs, make_unique_names(header + partition_cols))
    )
    return assert_matches_header(parsed, isnull("misfit")).selectExpr(*select_exprs)


def read_csv(
    spark: SparkSession,
    path: str | FolderListing,
    separator: str = ",",
    encodings: Encodings = DEFAULT_ENCODING,
    schema: str | None = None,
) -> DataFrame:
    """Read CSV files with ``read_csv_texts`` and convert common missing-value tokens to null.

    If ``schema`` is given, its columns are selected by name and cast. A value that cannot be cast fails the job.
    """
    raw_df = read_csv_texts(spark, path, separator, encodings)
    missing_tokens_sql = ", ".join(map(repr, MISSING_TOKENS))
    # SQL strings need a single JVM call for thousands of columns, whereas the Column API needs several per column.
    select_exprs = (
        f"if({name} IN ({missing_tokens_sql}), NULL, {name}) AS {name}"
        for name in map(quoted, raw_df.columns)
    )
    df = raw_df.selectExpr(*select_exprs)
    if schema is None:
        return df
    return df.select(
        *(
            column(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str | FolderListing,
    separator: str = ",",
    decimal: str = ".",
    as_text: Sequence[str] = (),
    encodings: Encodings = DEFAULT_ENCODING,
) -> DataFrame:
    """Read external CSV files in any locale, inferring the narrowest type for each column not in ``as_text``."""
    return infer_numeric_columns(
        read_csv(spark, path, separator, encodings), decimal, as_text
    )
