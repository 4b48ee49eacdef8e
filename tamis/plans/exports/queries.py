"""Export queries over a directory of tables. Intermediate job outputs are written to a scratch directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.exports import audits, editions, files, jobs, reports, series
from tamis.plans.reimbursement import YEARS
from tamis.runtime import materialize, new_scratch_path
from tamis.sources.delimited import write_csv, write_csv_crlf
from tamis.sources.tables import read_table


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "export_lines")


def reimbursement_export_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each export file: row count, duplicates, totals, highest-cost class and malformed codes."""
    return jobs.audit_exports(spark, _lines(spark, tables), new_scratch_path(spark))


def export_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the exports as CSV partitioned by level, and read them back with their schema."""
    output_path = new_scratch_path(spark)
    files.write_exports(_lines(spark, tables), output_path)
    return files.read_exports(spark, output_path)


def current_export_table(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each edition in order to the same catalog table, and return its contents: only the latest edition."""
    return jobs.publish_editions(
        _lines(spark, tables), new_scratch_path(spark), f"exports_{uuid.uuid4().hex}"
    )


def level_export_files_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Write each edition as level files (the second with CRLF), then read them back to audit and compare them."""
    output_path = new_scratch_path(spark)
    partition_cols = ["edition", "atc_level"]
    lines = materialize(
        _lines(spark, tables).select(*partition_cols, *files.DATA_COLUMNS),
        partition_by=partition_cols,
    )
    edition_paths = {edition: f"{output_path}/{edition}" for edition in files.EDITIONS}
    for (edition, path), writer in zip(
        edition_paths.items(), (write_csv, write_csv_crlf)
    ):
        files.write_level_files(files.filter_by_edition(lines, edition), path, writer)
    return jobs.audit_level_files(spark, edition_paths, output_path)


def export_sql_class_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Run the auditors' SQL to total each file's amounts for a class code and for code prefixes."""
    return audits.class_totals(_lines(spark, tables))


def export_duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lines that duplicate an earlier line in the same file."""
    return audits.find_duplicate_lines(_lines(spark, tables))


def export_head_and_tail(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first and last five lines of each export."""
    return audits.preview_lines(_lines(spark, tables))


def class_labels_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each export's distinct class labels by first occurrence."""
    return audits.rank_labels_by_first_occurrence(_lines(spark, tables))


def class_label_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Count the label spelling variants that split a class's totals, and report the most frequent one."""
    return audits.find_label_variants(_lines(spark, tables))


def class_family_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lines of the audited class family at the chemical subgroup level."""
    return audits.filter_by_family(_lines(spark, tables))


def short_code_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lines whose class code is too short for its level."""
    return audits.short_code_lines(_lines(spark, tables))


def invalid_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines per code and label for codes with an invalid length."""
    return audits.invalid_code_counts(_lines(spark, tables))


def level_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each therapeutic class's total across the four level exports."""
    return audits.reconcile_levels(_lines(spark, tables))


def amount_rate_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lines whose amount does not match base times rate."""
    return audits.find_rate_mismatches(_lines(spark, tables))


def edition_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare row counts and total amounts between the two editions of each export."""
    return editions.compare_editions(_lines(spark, tables))


def edition_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the monthly figures that the re-export added, removed or revised."""
    return editions.find_changed_figures(_lines(spark, tables))


def monthly_table_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Load the first edition, upsert the re-export, and return the resulting monthly table."""
    return jobs.merge_editions(_lines(spark, tables), new_scratch_path(spark))


def class_cost_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank therapeutic classes by reimbursement cost in the latest edition."""
    return reports.rank_classes_by_cost(
        files.filter_by_edition(_lines(spark, tables), "bis", "atc2")
    )


def class_running_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Compute running totals per class, in file order and in chronological order."""
    return reports.compute_running_amounts(_lines(spark, tables))


def class_hierarchy_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up yearly totals through the ATC hierarchy, with each class's share of its parent."""
    return reports.roll_up_hierarchy(_lines(spark, tables))


def class_yearly_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each therapeutic class's cost per box and year-over-year growth in amount and boxes."""
    return reports.compute_yearly_growth(_lines(spark, tables))


def class_month_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot amounts to one row per class and year and one column per month."""
    return reports.pivot_by_month(_lines(spark, tables))


def approx_amount_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quartiles of the monthly amounts."""
    return reports.estimate_amount_quartiles(_lines(spark, tables))


def class_month_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ranges of missing months in each export's time series."""
    return series.find_month_gaps(_lines(spark, tables))


def class_monthly_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find outliers in the monthly amounts of each office and class."""
    return series.find_monthly_outliers(_lines(spark, tables))


def class_amount_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the last reported year's monthly amounts per office and therapeutic class from the prior three years."""
    return series.forecast_amounts(_lines(spark, tables), year=YEARS[-1])
