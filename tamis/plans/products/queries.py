"""Product queries over a folder of tables. Any job outputs are written to a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.products import audits, jobs, reports, yearly
from tamis.runtime import new_scratch_path, repartition_if_small
from tamis.sources.tables import read_table


def _read_product_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "product_rows")


def product_workbooks_to_yearly(spark: SparkSession, tables: str) -> DataFrame:
    """Join each year's two product sheets on their class code and export one wide numeric table per year."""
    return jobs.export_yearly(
        spark, read_table(spark, tables, "workbooks"), new_scratch_path(spark)
    )


def product_workbooks_to_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Load the workbooks' product sheets into the ``product_rows`` table used by the audits and reports."""
    return jobs.load_rows(
        spark, read_table(spark, tables, "workbooks"), new_scratch_path(spark)
    )


def product_workbooks_to_long(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the workbooks to a long-format table covering all years, with one row per joined pair and value."""
    return jobs.export_long(
        spark, read_table(spark, tables, "workbooks"), new_scratch_path(spark)
    )


def product_workbooks_to_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Export the joined yearly tables, read them back, and count missing values and non-numeric product codes."""
    output = new_scratch_path(spark)
    jobs.export_yearly(spark, read_table(spark, tables, "workbooks"), output)
    return jobs.audit_export(spark, f"{output}/products", output)


def product_export_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count each product sheet's rows, columns, non-numeric codes and missing values, excluding the footer."""
    return jobs.audit_sheets(_read_product_rows(spark, tables), new_scratch_path(spark))


def product_csv_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the yearly product CSV exports to Parquet, with the product code as both a string and a number."""
    return jobs.convert_through_csv(
        _read_product_rows(spark, tables), new_scratch_path(spark)
    )


def product_conversion_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report Parquet conversion metrics for each yearly export, including non-empty cells coerced to null."""
    return jobs.export_and_convert(
        _read_product_rows(spark, tables), new_scratch_path(spark)
    ).report_table(spark)


def product_year_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Build a wide numeric table with one row per product and year, joined on product code and rate."""
    return jobs.export_wide(
        repartition_if_small(_read_product_rows(spark, tables)), new_scratch_path(spark)
    )


def product_long(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the joined product tables for all years into one long table with each value's measure and month."""
    return yearly.build_long_table(
        repartition_if_small(_read_product_rows(spark, tables))
    )


def product_class_join_inflation(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the row fan-out and amount inflation caused by joining product sheets on their class code."""
    return audits.compute_class_join_inflation(_read_product_rows(spark, tables))


def product_listing_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Find products listed in only one half of a year, with the amounts dropped by the half-year join."""
    return audits.find_listing_changes(_read_product_rows(spark, tables))


def product_non_numeric_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Return product rows whose code is not purely numeric."""
    return audits.non_numeric_codes(_read_product_rows(spark, tables))


def product_rows_with_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return product rows with missing values, excluding footers."""
    return audits.rows_with_gaps(_read_product_rows(spark, tables))


def product_missing_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing and non-numeric values per year and product column."""
    return audits.count_missing_values(_read_product_rows(spark, tables))


def product_class_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile product amounts with the most granular class sheet for the same office and half-year."""
    return audits.reconcile_with_classes(
        _read_product_rows(spark, tables), read_table(spark, tables, "class_rows")
    )


def top_products_per_class(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three products by reimbursed amount for each therapeutic class and year."""
    return reports.get_top_products_by_cost(_read_product_rows(spark, tables))


def product_cost_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose each class's year-over-year change in amount into launches, withdrawals, volume and cost per box."""
    return reports.compute_cost_drivers(
        repartition_if_small(_read_product_rows(spark, tables))
    )


def approx_distinct_products(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct product count per therapeutic class and year, with totals over both dimensions."""
    return reports.estimate_distinct_products(_read_product_rows(spark, tables))
