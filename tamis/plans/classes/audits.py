"""Data quality checks for class sheets: half-year alignment, cell outcomes and column fill rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    when,
)

from tamis.functions.conditions import any_null, null_safe_not_equal
from tamis.functions.names import ColumnOrName
from tamis.functions.numbers import MONEY_TYPE, sum_money, to_money
from tamis.functions.text import to_trimmed_text
from tamis.operators.reshape import cell, deduplicate_cells_by_heading, union_by_name
from tamis.plans.classes.monthly import (
    CLASS,
    POSITION_KEY,
    parse_cell_month,
    has_valid_code,
    monthly_table,
    build_monthly_table_by_code,
    join_halves,
)
from tamis.plans.reimbursement import parse_heading_measure


def same_code(head_code: ColumnOrName, tail_code: ColumnOrName) -> Column:
    """Check whether two codes are equal after trimming, using null-safe equality."""
    return to_trimmed_text(head_code).eqNullSafe(to_trimmed_text(tail_code))


def find_misaligned_rows(class_rows: DataFrame) -> DataFrame:
    """Return the positions where joining the halves drops figures or assigns them to the wrong class, and why."""
    problem = (
        when(col("half_tail").isNull(), "head_only")
        .when(col("half").isNull(), "tail_only")
        .when(~same_code("code_atc", "code_atc_tail"), "code_differs")
        .when(null_safe_not_equal("taux", "taux_tail"), "rate_differs")
        .when(null_safe_not_equal("libelle_atc", "libelle_atc_tail"), "label_differs")
    )
    checked_df = join_halves(class_rows, "full").select(
        *POSITION_KEY,
        problem.alias("problem"),
        col("code_atc").alias("head_code"),
        col("code_atc_tail").alias("tail_code"),
    )
    return checked_df.dropna(subset="problem")


def summarize_cell_outcomes(class_rows: DataFrame) -> DataFrame:
    """Count and sum the cells that the monthly table keeps or drops, per office, year, level and drop reason."""
    sheet_pair_key = ["office_id", "report_year", "atc_level"]
    row_drop_reason = (
        when(any_null(["half", "half_tail"]), "unpaired")
        .when(~has_valid_code(), "bad_code")
        .when(any_null(CLASS), "no_key")
    )
    cell_outcome = (
        when(col("val").isNull(), "empty")
        .when(parse_cell_month().isNull(), "no_month")
        .when(parse_heading_measure("heading").isNull(), "no_measure")
        .otherwise("kept")
    )
    return (
        join_halves(class_rows, "full")
        .withColumn("row_fate", row_drop_reason)
        .select(
            *sheet_pair_key,
            "row_fate",
            explode(array("cells", "cells_tail")).alias("cells"),
        )
        .select(*sheet_pair_key, "row_fate", inline("cells"))
        .groupBy(*sheet_pair_key, coalesce("row_fate", cell_outcome).alias("fate"))
        .agg(count("*").alias("n_cells"), sum_money(to_money("val")).alias("total_val"))
    )


def compute_pairing_impact(class_rows: DataFrame) -> DataFrame:
    """Return the classes whose total amount differs between joining the halves by position and aggregating by code."""
    tables_by_method = {
        "by_position": monthly_table(class_rows),
        "by_code": build_monthly_table_by_code(class_rows),
    }
    amounts_df = union_by_name(
        table.withColumnRenamed("montant", name)
        for name, table in tables_by_method.items()
    )
    grouped_by_class = amounts_df.groupBy("office_id", "atc_level", "code_atc")
    totals_df = grouped_by_class.agg(
        *(sum_money(name).alias(name) for name in tables_by_method)
    )
    return totals_df.withColumn(
        "gap", (col("by_position") - col("by_code")).cast(MONEY_TYPE)
    ).filter(col("gap") != 0)


def compute_column_fill_rates(class_rows: DataFrame) -> DataFrame:
    """Compute column fill statistics for the union of each level's sheets, in one pass over the existing cells.

    A sentinel cell with a null heading is appended to every row to count the rows. It appears in the result under a
    null ``column_name``.
    """
    cells_with_sentinel = array_append(
        deduplicate_cells_by_heading("cells"),
        cell(lit(None).cast("string"), lit(None).cast("double")),
    )
    cells_df = class_rows.select("atc_level", inline(cells_with_sentinel))
    column_stats_df = cells_df.groupBy(
        "atc_level", col("heading").alias("column_name")
    ).agg(
        count("*").alias("n_cells"),
        count("val").alias("n_present"),
        F.min("val").alias("min_val"),
        F.max("val").alias("max_val"),
    )
    return column_stats_df.withColumn(
        "n_rows", F.max("n_cells").over(Window.partitionBy("atc_level"))
    ).select(
        "atc_level",
        "column_name",
        "n_rows",
        (col("n_rows") - col("n_cells")).alias("n_absent"),
        (col("n_cells") - col("n_present")).alias("n_empty"),
        "n_present",
        "min_val",
        "max_val",
    )
