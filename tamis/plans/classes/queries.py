"""Class queries that run on a directory of tables. Intermediate job outputs are written to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.classes import audits, jobs, monthly
from tamis.plans.exports.files import read_exports
from tamis.plans.exports.reports import rank_classes_by_cost
from tamis.runtime import new_scratch_path, repartition_if_small
from tamis.sources.tables import read_table


def _read_class_rows(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_small(read_table(spark, tables, "class_rows"))


def reimbursement_workbooks_to_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Run the main job: monthly base, amount and boxes per drug class at four levels, from every office's workbooks."""
    return jobs.export_monthly(
        spark, read_table(spark, tables, "workbooks"), new_scratch_path(spark)
    )


def reimbursement_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly base, amount and boxes per class and rate from already decoded class sheets."""
    return jobs.store_monthly(_read_class_rows(spark, tables), new_scratch_path(spark))


def reimbursement_monthly_by_code(spark: SparkSession, tables: str) -> DataFrame:
    """Build the monthly table from each half's own codes, which stays correct when the halves are misaligned."""
    return monthly.build_monthly_table_by_code(_read_class_rows(spark, tables))


def workbook_class_cost_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank therapeutic classes by cost end to end: export the workbooks to CSV, then read and rank the export."""
    output = new_scratch_path(spark)
    jobs.export_monthly(
        spark, read_table(spark, tables, "workbooks"), output, levels=["atc2"]
    )
    return rank_classes_by_cost(read_exports(spark, f"{output}/monthly"))


def reimbursement_calendar_long(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot all years of the top-level class sheets into one long table with year, month, month name and date."""
    return monthly.build_calendar_long_table(_read_class_rows(spark, tables))


def half_year_alignment_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows that are misaligned when the half-year sheets are joined by position."""
    return audits.find_misaligned_rows(read_table(spark, tables, "class_rows"))


def half_year_pairing_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the amount per class that is dropped or misattributed by joining the half-year sheets by position."""
    return audits.compute_pairing_impact(_read_class_rows(spark, tables))


def class_cell_accounting(spark: SparkSession, tables: str) -> DataFrame:
    """Count and sum the cells that each filter of the monthly job keeps or drops."""
    return audits.summarize_cell_outcomes(read_table(spark, tables, "class_rows"))


def class_sheets_stacked(spark: SparkSession, tables: str) -> DataFrame:
    """Union each level's sheets, whose schemas differ, into one wide table and report the column fill rates."""
    return jobs.stack_sheets(_read_class_rows(spark, tables), new_scratch_path(spark))
