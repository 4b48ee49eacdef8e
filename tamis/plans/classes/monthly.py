"""Reshape half-year class sheets into monthly figures.

The input is *class rows*: ``office_id, report_year, half, atc_level, row_pos, code_atc, libelle_atc, taux, cells``.
The two halves of a year list the same classes in the same order, so they are joined by row position and the head
row supplies the class columns for both. All offices, years and levels are processed in one join and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lead,
    length,
    struct,
    when,
    zip_with,
)

from tamis.functions.conditions import any_null
from tamis.functions.dates import MONTH_PATTERN, date_from_parts, month_name
from tamis.functions.numbers import money_sum, round_half_even, to_money
from tamis.functions.text import regex_extract, to_trimmed_text, underscored
from tamis.operators.columns import with_column_no_pushdown
from tamis.operators.joins import join_by_position
from tamis.operators.reshape import cell, pivot_sum
from tamis.plans.reimbursement import (
    MEASURES,
    code_length,
    parse_heading_measure,
    parse_heading_month,
    paired_cells,
    split_halves,
)
from tamis.plans.workbooks.deliveries import HEADER_ROW
from tamis.sources.xlsx import cell_text

POSITION_KEY = ["office_id", "report_year", "atc_level", "row_pos"]
CLASS = ["code_atc", "libelle_atc", "taux"]
MONTHLY_KEY = ["office_id", "atc_level", *CLASS, "month_start"]


def extract_class_rows(sheets_df: DataFrame) -> DataFrame:
    """Extract the non-blank class rows from decoded sheets whose first three columns are the code, label and rate."""
    return sheets_df.filter(col("row_no") > HEADER_ROW).select(
        "office_id",
        "report_year",
        "half",
        col("sheet_kind").alias("atc_level"),
        (col("row_no") - HEADER_ROW - 1).alias("row_pos"),
        *(cell_text(index).alias(name) for index, name in enumerate(CLASS)),
        zip_with("headings", "numbers", cell).alias("cells"),
    )


def join_halves(class_rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join each head row to the tail row at the same position. Tail columns get the ``_tail`` suffix."""
    return join_by_position(
        *split_halves(class_rows), POSITION_KEY, how, suffixes=("", "_tail")
    )


def has_valid_code() -> Column:
    """Check whether the trimmed code has the expected length for its level. Footers and subtotals usually do not."""
    return length(to_trimmed_text("code_atc")).eqNullSafe(code_length())


def parse_cell_month() -> Column:
    """Parse the month from a class cell's ``heading``, allowing for the extra ``ATC2`` suffix in some sheets."""
    return parse_heading_month("heading", suffix="(?:[ _]ATC2)?")


def monthly_table(class_rows: DataFrame) -> DataFrame:
    """Sum base, amount and boxes per ``MONTHLY_KEY``, joining the halves by position. Unmatched rows are dropped."""
    return build_monthly_table_by_code(
        join_halves(class_rows).withColumn("cells", concat("cells", "cells_tail"))
    )


def build_monthly_table_from_non_blank_rows(non_blank_rows: DataFrame) -> DataFrame:
    """Build ``monthly_table`` from sheets whose blank rows have been removed.

    A head row counts as matched if the tail sheet extends at least to its position. The file format limits the size
    of a sheet, so one window over each pair of sheets replaces the join.
    """
    sheet_pair_window = Window.partitionBy(*POSITION_KEY[:-1])
    position = col("row_pos")
    half = col("half")
    ordered_window = sheet_pair_window.orderBy(position, half)
    tail_cells = when(
        lead(position).over(ordered_window) == position,
        lead("cells").over(ordered_window),
    )
    paired_df = non_blank_rows.withColumns(
        {
            "cells": concat("cells", coalesce(tail_cells, array())),
            "tail_end": F.max(when(half == "tail", position)).over(sheet_pair_window),
        }
    )
    return build_monthly_table_by_code(
        paired_df.filter((half == "head") & (position <= col("tail_end")))
    )


def build_monthly_table_by_code(class_rows: DataFrame) -> DataFrame:
    """Sum base, amount and boxes per ``MONTHLY_KEY``, grouping each row by its own class columns.

    Cells are rounded to cents, then summed exactly. Each cell is assigned to the month in its heading, so a
    correction may apply to the previous year.
    """
    valid_df = class_rows.filter(has_valid_code() & ~any_null(CLASS)).withColumn(
        "code_atc", to_trimmed_text("code_atc")
    )
    cells_df = valid_df.select("office_id", "atc_level", *CLASS, inline("cells"))
    parsed_heading = struct(
        parse_cell_month().alias("month_start"),
        parse_heading_measure("heading").alias("measure"),
    )
    parsed_df = with_column_no_pushdown(
        cells_df.dropna(subset="val"), "meaning", parsed_heading
    ).select("*", "meaning.*")
    pivot_columns = {prefix: name for name, prefix in MEASURES.items()}
    return pivot_sum(
        parsed_df,
        MONTHLY_KEY,
        "measure",
        "val",
        pivot_columns,
        lambda value: money_sum(to_money(value)),
    )


def build_calendar_long_table(class_rows: DataFrame, level: str = "atc2") -> DataFrame:
    """Unpivot a level's paired rows, keeping every cell and adding the year, month, month name and date of its heading."""
    cells_df = paired_cells(join_halves(class_rows.filter(col("atc_level") == level)))
    calendar_df = cells_df.select(
        "office_id",
        "report_year",
        "row_pos",
        "half",
        "cell_no",
        *CLASS,
        underscored("heading").alias("nom_colonne"),
        round_half_even("val").alias("valeur"),
        regex_extract("heading", "(20[0-9]{2})").cast("int").alias("cal_year"),
        regex_extract("heading", rf"({MONTH_PATTERN})\z")
        .cast("int")
        .alias("cal_month"),
    )
    return calendar_df.withColumns(
        {
            "month_name": month_name("cal_month"),
            "month_start": date_from_parts("cal_year", "cal_month"),
        }
    )
