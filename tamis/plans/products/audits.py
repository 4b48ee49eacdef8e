"""Data quality checks for product sheets: invalid codes, missing values, and row loss or fan-out in half-year joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    max_by,
    size,
    when,
)

from tamis.functions.conditions import any_null
from tamis.functions.numbers import (
    MONEY_TYPE,
    money_sum,
    sum_money,
    or_zero,
    to_numeric,
)
from tamis.functions.text import is_numeric_text, to_trimmed_text, underscored
from tamis.operators.joins import join_lookup
from tamis.operators.profiling import column_profile
from tamis.operators.reshape import union_by_name
from tamis.plans.products.sheets import (
    DESCRIPTIVE_COLUMNS,
    OFFICE_YEAR_KEY,
    PRODUCT_KEY_COLUMNS,
    SHEET_KEY,
    explode_amount_cells,
    drop_footers,
)
from tamis.plans.reimbursement import CODE_LENGTHS


def _empty_cell_count() -> Column:
    return size("cells") - size(array_compact("cells.val"))


def non_numeric_codes(product_rows: DataFrame) -> DataFrame:
    """Return the rows whose product code is null or not purely numeric. Null codes become empty strings."""
    invalid_rows = product_rows.filter(~is_numeric_text("cip13"))
    return invalid_rows.select(*SHEET_KEY, "row_pos", "cip13", "nom_court").fillna(
        "", "cip13"
    )


def rows_with_gaps(product_rows: DataFrame) -> DataFrame:
    """Return the non-footer rows with missing values, with their null descriptive columns and empty cell count."""
    incomplete_rows = drop_footers(product_rows).filter(
        any_null(DESCRIPTIVE_COLUMNS) | (_empty_cell_count() > 0)
    )
    null_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in DESCRIPTIVE_COLUMNS)
    )
    return incomplete_rows.select(
        *SHEET_KEY,
        "row_pos",
        "cip13",
        null_columns.alias("null_columns"),
        _empty_cell_count().alias("n_empty_cells"),
    )


def sheet_summary(product_rows: DataFrame) -> DataFrame:
    """Summarize each sheet's shape, non-numeric codes and missing values, excluding the footer.

    ``footer_suspect`` flags sheets whose last row looks like a product. A single aggregation counts all rows and
    subtracts the footer's contribution, which avoids the join needed to drop the footer.
    """
    missing_count = sum(
        (col(name).isNull().cast("int") for name in DESCRIPTIVE_COLUMNS),
        _empty_cell_count(),
    )
    flagged_rows = product_rows.withColumns(
        {"gaps": missing_count, "is_numeric": is_numeric_text("cip13")}
    )

    def sum_excluding_footer(value: Column) -> Column:
        return F.sum(value.cast("int")) - max_by(value.cast("int"), "row_pos")

    return flagged_rows.groupBy(*SHEET_KEY).agg(
        F.max("row_pos").alias("footer_pos"),
        max_by("is_numeric", "row_pos").alias("footer_suspect"),
        (count("*") - 1).alias("n_rows"),
        (len(DESCRIPTIVE_COLUMNS) + F.max(size("cells"))).alias("n_columns"),
        sum_excluding_footer(~col("is_numeric")).alias("n_non_numeric"),
        sum_excluding_footer(col("gaps")).alias("n_gaps"),
        sum_excluding_footer(col("gaps") > 0).alias("n_rows_with_gaps"),
    )


def count_missing_values(product_rows: DataFrame) -> DataFrame:
    """Count nulls and non-numeric measure values per year and column."""
    descriptive_profile = column_profile(
        product_rows.select("report_year", *DESCRIPTIVE_COLUMNS), by=["report_year"]
    ).select(
        "report_year",
        lit("descriptive").alias("column_kind"),
        "column_name",
        col("n_rows").alias("n_cells"),
        "n_null",
    )
    measure_profile = (
        product_rows.select("report_year", inline("cells"))
        .dropna(subset="heading")
        .groupBy(
            "report_year",
            lit("measure").alias("column_kind"),
            underscored("heading").alias("column_name"),
        )
        .agg(
            count("*").alias("n_cells"),
            (count("*") - count("val")).alias("n_null"),
            (count("val") - count(to_numeric("val"))).alias("n_not_numeric"),
        )
    )
    return union_by_name([descriptive_profile, measure_profile])


def compute_class_join_inflation(product_rows: DataFrame) -> DataFrame:
    """Compute the row count and amount that joining the half-years on class would produce, without running the join."""
    is_head = col("half") == "head"
    amount = col("amount")
    class_totals = (
        explode_amount_cells(product_rows)
        .groupBy(*OFFICE_YEAR_KEY, "code_atc5")
        .agg(
            count_if(col("starts_row") & is_head).alias("n_head"),
            count_if(col("starts_row") & ~is_head).alias("n_tail"),
            sum_money(when(is_head, amount)).alias("head_montant"),
            sum_money(when(~is_head, amount)).alias("tail_montant"),
        )
    )
    n_head, n_tail, head_amount, tail_amount = map(
        col, ["n_head", "n_tail", "head_montant", "tail_montant"]
    )
    return class_totals.select(
        *OFFICE_YEAR_KEY,
        "code_atc5",
        "n_head",
        "n_tail",
        (n_head * n_tail).alias("n_pairs"),
        (head_amount + tail_amount).cast(MONEY_TYPE).alias("true_montant"),
        (head_amount * n_tail + tail_amount * n_head)
        .cast(MONEY_TYPE)
        .alias("joined_montant"),
    )


def find_listing_changes(product_rows: DataFrame) -> DataFrame:
    """Find products ``withdrawn`` or ``launched`` mid-year, which an inner join of the half-years silently drops."""
    in_head = bool_or(col("half") == "head")
    in_tail = bool_or(col("half") == "tail")
    products = (
        explode_amount_cells(drop_footers(product_rows))
        .groupBy(*OFFICE_YEAR_KEY, *PRODUCT_KEY_COLUMNS)
        .agg(
            when(~in_tail, "withdrawn").when(~in_head, "launched").alias("listing"),
            count_if("starts_row").alias("n_rows"),
            sum_money("amount").alias("montant"),
        )
    )
    full_years = (
        product_rows.groupBy(*OFFICE_YEAR_KEY)
        .agg((in_head & in_tail).alias("is_full"))
        .filter("is_full")
    )
    return join_lookup(
        products.dropna(subset="listing"), full_years, OFFICE_YEAR_KEY, "left_semi"
    )


def reconcile_with_classes(
    product_rows: DataFrame, class_rows: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Reconcile the amount per ATC5 class between the product sheet and the class sheet of the same half-year."""
    rows_by_source = {
        "product": product_rows.withColumn("code_atc5", to_trimmed_text("code_atc5")),
        "class": class_rows.filter(col("atc_level") == "atc5").withColumn(
            "code_atc5", to_trimmed_text("code_atc")
        ),
    }
    amounts = union_by_name(
        explode_amount_cells(
            rows.select(*SHEET_KEY, "code_atc5", "cells")
        ).withColumnRenamed("amount", f"{source}_montant")
        for source, rows in rows_by_source.items()
    )
    class_totals = (
        amounts.filter(length("code_atc5") == CODE_LENGTHS["atc5"])
        .groupBy(*SHEET_KEY, "code_atc5")
        .agg(
            *(
                money_sum(f"{source}_montant").alias(f"{source}_montant")
                for source in rows_by_source
            )
        )
    )
    product_sheets, class_sheets = (
        rows.select(*SHEET_KEY).distinct() for rows in rows_by_source.values()
    )
    amount_diff = (or_zero("product_montant") - or_zero("class_montant")).cast(
        MONEY_TYPE
    )
    comparable_totals = join_lookup(
        class_totals,
        product_sheets.join(class_sheets, SHEET_KEY),
        SHEET_KEY,
        "left_semi",
    )
    return comparable_totals.withColumns(
        {"gap": amount_diff, "agrees": F.abs(amount_diff) <= tolerance}
    )
