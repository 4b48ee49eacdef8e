"""Audit external product CSV files, whose schema is known only from each file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    when,
)

from tamis.functions.numbers import or_zero
from tamis.functions.text import is_numeric_text, null_if_missing
from tamis.sources.csv_files import with_fields
from tamis.sources.csv_index import CsvIndex

# Name of the product code column in a single sheet, and after joining two sheets.
CODE_HEADINGS = ("CIP13", "CIP13_x")

_RECORD_KEY = ["file_name", "record_no"]


def _code_position() -> Column:
    positions = (
        nullif(array_position("header", heading), lit(0)) for heading in CODE_HEADINGS
    )
    return least(*positions).cast("int") - 1


def validate_records(index: CsvIndex) -> DataFrame:
    """Return each record's product ``code``, zero-based ``empty_columns`` indices and, if it is invalid, its raw text.

    Missing trailing fields are treated as null, and the values of extra fields are ignored. ``is_non_numeric`` is null
    for files without a product code column.
    """
    layouts = index.loaded.withColumns(
        {"width": size("header"), "code_at": _code_position()}
    ).drop("header")
    positions = sequence(lit(0), col("width") - 1)
    code = null_if_missing(get("fields", "code_at"))
    validated = with_fields(index.records(layouts), index.separator).select(
        *_RECORD_KEY,
        "record",
        code.alias("code"),
        when(col("code_at").isNotNull(), ~is_numeric_text(code)).alias(
            "is_non_numeric"
        ),
        F.filter(
            positions, lambda pos: null_if_missing(get("fields", pos)).isNull()
        ).alias("empty_columns"),
        (size("fields") > col("width")).alias("is_overlong"),
    )
    is_invalid = col("is_non_numeric") | _has_missing_values() | col("is_overlong")
    return validated.withColumn("record", when(is_invalid, col("record")))


def column_audit(index: CsvIndex, records: DataFrame) -> DataFrame:
    """Count nulls per file and column.

    Each row also has the file's counts of rows, columns, rows with missing values and non-numeric codes.
    """
    file_stats = records.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count_if(_has_missing_values()).alias("n_rows_with_gaps"),
        count_if("is_non_numeric").alias("n_non_numeric"),
    )
    null_counts = (
        records.select("file_name", explode("empty_columns").alias("place"))
        .groupBy("file_name", "place")
        .count()
    )
    file_columns = index.loaded.join(file_stats, "file_name", "left").select(
        "file_name",
        or_zero("n_rows").alias("n_rows"),
        size("header").alias("n_columns"),
        or_zero("n_rows_with_gaps").alias("n_rows_with_gaps"),
        when(_code_position().isNotNull(), or_zero("n_non_numeric")).alias(
            "n_non_numeric"
        ),
        posexplode("header").alias("place", "column_name"),
    )
    return file_columns.join(null_counts, ["file_name", "place"], "left").select(
        "file_name",
        "column_name",
        or_zero("count").alias("n_null"),
        *("n_rows", "n_columns", "n_rows_with_gaps", "n_non_numeric"),
    )


def split_records_by_error(records: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``validate_records`` into one DataFrame per error type, keyed by output table name."""
    return {
        "non_numeric_codes": records.filter("is_non_numeric").select(
            *_RECORD_KEY, "code", "record"
        ),
        "records_with_gaps": records.filter(_has_missing_values()).select(
            *_RECORD_KEY, "code", "empty_columns", "record"
        ),
        "overlong_records": records.filter("is_overlong").select(
            *_RECORD_KEY, "record"
        ),
    }


def _has_missing_values() -> Column:
    return size("empty_columns") > 0
