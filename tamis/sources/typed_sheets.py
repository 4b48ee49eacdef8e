"""Read a named sheet from many workbooks into one DataFrame, inferring the schema from the cell types."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    posexplode,
    timestamp_millis,
    when,
)

from tamis.operators.columns import infer_numeric_columns, make_unique_names
from tamis.runtime import materialize
from tamis.sources.cell_formats import (
    BOOLEAN,
    DATE,
    DURATION,
    FRACTIONAL,
    TIMESTAMP,
    WHOLE,
)
from tamis.sources.folders import DAMAGED, LOADED, SKIPPED, FolderListing, list_folder
from tamis.sources.xlsx import cell_text, decode_typed_sheet_rows

NO_SHEET = "no_sheet"

_ROW_KEY = ["path", "row_pos"]
# The widened type of a column that mixes two cell kinds. Any other combination falls back to string.
_TYPE_PROMOTIONS = {WHOLE | FRACTIONAL: FRACTIONAL, DATE | TIMESTAMP: TIMESTAMP}


class TypedSheet(NamedTuple):
    """The ``rows`` of all readable sheets, and a report of the ``files`` with ``status``, ``reason`` and ``n_rows``."""

    rows: DataFrame
    files: DataFrame


def read_typed_sheet(
    spark: SparkSession,
    path: str | FolderListing,
    sheet: str,
    skip_rows: int = 0,
    as_text: Sequence[str] = (),
) -> TypedSheet:
    """Read the non-empty rows of ``sheet`` from the workbooks at or under ``path``.

    The first two columns are ``path`` and the zero-based ``row_pos``. The row after ``skip_rows`` is the header.
    Columns are matched by name, so workbooks may order them differently or omit some.

    A column is inferred as ``bigint``, ``double``, ``boolean``, ``date``, ``timestamp`` or an interval if all its cells
    have that type, based on their stored type and number format, in either the 1900 or the 1904 date system. All other
    columns are strings, as are those in ``as_text``; text cells are never parsed as numbers. Timestamps are UTC, with
    millisecond precision.
    """
    folder = list_folder(spark, path, "*.xlsx")
    decoded_df = materialize(decode_typed_sheet_rows(folder, sheet, skip_rows + 1))
    rows_df = decoded_df.withColumn("row_pos", col("row_no") - skip_rows - 2)
    column_kinds = _infer_column_kinds(rows_df)

    headings = lit(list(column_kinds)).cast("array<string>")
    # Avoid a higher-order function here: its lambda would disable whole-stage codegen for this step.
    indices_by_name = array(
        *(
            array_position("headings", heading).cast("int") - 1
            for heading in column_kinds
        )
    )
    col_indices = when(
        col("headings") == headings, lit(list(range(len(column_kinds))))
    ).otherwise(indices_by_name)
    value_cols = [
        _typed_cell_value(col("places")[i], None if heading in as_text else kind).alias(
            name
        )
        for i, ((heading, kind), name) in enumerate(
            zip(column_kinds.items(), make_unique_names(column_kinds, _ROW_KEY))
        )
    ]
    typed_df = (
        rows_df.filter(col("row_pos") >= 0)
        .withColumn("places", col_indices)
        .select(*_ROW_KEY, *value_cols)
    )
    return TypedSheet(typed_df, _build_file_report(folder, rows_df, sheet))


def read_excel_sheet(
    spark: SparkSession,
    path: str | FolderListing,
    sheet: str,
    skip_rows: int = 0,
    as_text: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``read_typed_sheet``, also inferring numeric types for numbers stored as text.

    Raises ``ValueError`` if a workbook is unreadable or lacks the sheet.
    """
    rows_df, files_df = read_typed_sheet(spark, path, sheet, skip_rows, as_text)
    message_by_status = dict(
        files_df.groupBy("status")
        .agg(F.min(concat_ws(": ", "path", "reason")))
        .collect()
    )
    if error_message := message_by_status.get(DAMAGED) or message_by_status.get(
        NO_SHEET
    ):
        raise ValueError(error_message)
    if LOADED not in message_by_status:
        raise FileNotFoundError(f"There is no workbook in {path}.")
    return infer_numeric_columns(rows_df, as_text=["path", *as_text])


def _infer_column_kinds(rows_df: DataFrame) -> dict[str, int | None]:
    """Infer each column's cell kind, in sheet order. The result defines the schema, so it is collected to the driver."""
    row_kinds_df = rows_df.select(
        "headings", when(col("row_pos") >= 0, col("kinds")).alias("kinds")
    )
    cells_df = row_kinds_df.select(
        "kinds", posexplode("headings").alias("place", "heading")
    )
    columns_df = cells_df.groupBy("heading").agg(
        F.min("place").alias("place"), bit_or(get("kinds", "place")).alias("kind")
    )
    sorted_columns = sorted(columns_df.select("place", "heading", "kind").collect())
    return {
        heading: _TYPE_PROMOTIONS.get(kind, kind) for _, heading, kind in sorted_columns
    }


def _typed_cell_value(col_index: Column, kind: int | None) -> Column:
    number = get("numbers", col_index)
    long_value = number.cast("bigint")
    typed_exprs = {
        BOOLEAN: number != 0,
        DATE: date_from_unix_date(floor(number / 86_400_000).cast("int")),
        TIMESTAMP: timestamp_millis(long_value),
        DURATION: expr("INTERVAL 1 MILLISECOND").cast("interval day to second")
        * long_value,
    }
    if kind in (*typed_exprs, WHOLE, FRACTIONAL):
        return (typed_exprs | {WHOLE: long_value, FRACTIONAL: number})[kind]
    # Use timestamp_ntz so that the string matches the cell's value regardless of the session time zone.
    display_exprs = typed_exprs | {
        TIMESTAMP: lit("1970-01-01").cast("timestamp_ntz") + typed_exprs[DURATION]
    }
    string_exprs = (
        when(get("kinds", col_index) == cell_kind, value.cast("string"))
        for cell_kind, value in display_exprs.items()
    )
    return coalesce(get("texts", col_index), *string_exprs, cell_text(col_index))


def _build_file_report(
    folder: FolderListing, rows_df: DataFrame, sheet: str
) -> DataFrame:
    # max() on a string column forces a sort-based aggregation, so pre-aggregate the rows into counts first.
    counts_df = rows_df.groupBy("path", "error", "sheet_name").agg(
        count_if(col("row_pos") >= 0).alias("n_rows")
    )
    file_stats_df = counts_df.groupBy("path").agg(
        F.max("error").alias("error"),
        (count("sheet_name") > 0).alias("has_sheet"),
        F.sum("n_rows").alias("n_rows"),
    )
    reasons = {
        SKIPPED: col("passed_over"),
        DAMAGED: col("error"),
        NO_SHEET: when(~col("has_sheet"), f"there is no sheet {sheet}"),
    }
    status = coalesce(
        *(when(reason.isNotNull(), name) for name, reason in reasons.items()),
        lit(LOADED),
    )
    report_df = folder.files.join(file_stats_df, "path", "left").fillna(0, "n_rows")
    return report_df.select(
        "path",
        status.alias("status"),
        coalesce(*reasons.values()).alias("reason"),
        "n_rows",
    )
