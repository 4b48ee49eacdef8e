"""End-to-end jobs that transform drug class inputs and publish the results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tamis.operators import columns
from tamis.operators.joins import join_by_position
from tamis.operators.reshape import stage_cells, build_wide_tables
from tamis.plans.classes.audits import compute_column_fill_rates
from tamis.plans.classes.monthly import (
    extract_class_rows,
    monthly_table,
    build_monthly_table_from_non_blank_rows,
)
from tamis.plans.reimbursement import (
    LEVELS,
    YEARS,
    validate_levels,
    melt_monthly,
    with_underscored_headings,
)
from tamis.plans.workbooks.deliveries import (
    SHEET_TEMPLATE,
    SheetSelection,
    decode_latest_sheets,
    pair_status,
    read_deliveries,
)
from tamis.runtime import materialize, run_concurrently
from tamis.sources.outputs import publish, publish_csv, publish_parts, publish_table
from tamis.sources.typed_sheets import read_excel_sheet


def export_monthly(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output: str,
    years: Sequence[int] = YEARS,
    levels: Sequence[str] = LEVELS,
    sheet_template: str = SHEET_TEMPLATE,
    table: str | None = None,
) -> DataFrame:
    """Aggregate a directory or table of half-year workbooks into monthly figures per class, and return them.

    Publishes ``monthly``, as CSV partitioned by level, and ``skipped_pairs``: the office, year and level combinations
    skipped because one half is missing or unreadable. A rerun overwrites both. If ``table`` is given, that catalog
    table always points to the latest ``monthly`` output.
    """
    selection = SheetSelection(validate_levels(levels), years, sheet_template)
    deliveries_df = read_deliveries(spark, workbooks)
    sheets_df = materialize(decode_latest_sheets(deliveries_df, selection))
    skipped_df = pair_status(deliveries_df, sheets_df, selection).filter(~col("usable"))
    monthly_df = build_monthly_table_from_non_blank_rows(extract_class_rows(sheets_df))
    published_df, _ = run_concurrently(
        spark,
        [
            partial(
                publish_csv,
                monthly_df,
                f"{output}/monthly",
                by=["atc_level"],
                table=table,
            ),
            partial(publish, skipped_df, f"{output}/skipped_pairs"),
        ],
    )
    return published_df


def melt_sheet_pair(
    spark: SparkSession,
    head_path: str,
    tail_path: str,
    sheet_name: str,
    output: str,
    n_id_columns: int,
    skip_rows: int,
) -> DataFrame:
    """Unpivot one sheet from two workbooks with non-standard naming, publish the result as ``long``, and return it.

    The sheets are joined by row position, and the first ``n_id_columns`` columns of the head sheet are the identifier
    columns. Numbers are rounded to cents, and line breaks in strings are replaced with spaces.
    """
    half_dfs = [
        read_excel_sheet(spark, path, sheet_name, skip_rows).drop("path")
        for path in (head_path, tail_path)
    ]
    joined_df = join_by_position(*half_dfs, ["row_pos"])
    duplicate_id_columns = [
        f"{name}_y" for name in half_dfs[0].columns[1 : n_id_columns + 1]
    ]
    wide_df = (
        columns.drop_columns(joined_df, ["row_pos", *duplicate_id_columns])
        .transform(columns.strip_column_suffix, "_x")
        .transform(columns.normalize_column_names)
        .transform(columns.replace_in_strings, r"\R", " ")
        .transform(columns.round_numeric)
    )
    return publish_table(
        melt_monthly(wide_df, wide_df.columns[:n_id_columns]), f"{output}/long"
    )


def store_monthly(class_rows: DataFrame, output: str) -> DataFrame:
    """Publish the monthly table of decoded class rows as ``monthly``, in Parquet partitioned by level, and return it."""
    return publish_table(
        monthly_table(class_rows), f"{output}/monthly", by=["atc_level"]
    )


def stack_sheets(class_rows: DataFrame, output: str) -> DataFrame:
    """Union each level's sheets into one wide table, publish these as ``stacked``, and return the column fill rates."""
    staged_df, headings, _ = stage_cells(
        with_underscored_headings(class_rows), "atc_level"
    )
    publish_parts(
        class_rows.sparkSession,
        build_wide_tables(staged_df, "atc_level", headings),
        f"{output}/stacked",
    )
    return compute_column_fill_rates(staged_df).dropna(subset="column_name")
