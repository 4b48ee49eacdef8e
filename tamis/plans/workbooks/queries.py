"""Queries over the ``workbooks`` table in a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.workbooks import deliveries
from tamis.runtime import materialize, new_scratch_path
from tamis.sources.outputs import publish
from tamis.sources.tables import read_table


def workbook_sheet_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cells of all delivered sheets with their column headers, and publish a report of unreadable workbooks."""
    sheets = materialize(
        deliveries.decode_all_sheets(read_table(spark, tables, "workbooks"))
    )
    publish(
        deliveries.unreadable_workbooks(sheets),
        f"{new_scratch_path(spark)}/unreadable_workbooks",
    )
    return deliveries.explode_sheet_cells(sheets)


def workbook_pair_status(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether both halves are readable, with any failure reason, per office, year and sheet kind."""
    workbooks = read_table(spark, tables, "workbooks")
    selection = deliveries.SheetSelection()
    return deliveries.pair_status(
        workbooks, deliveries.decode_latest_sheets(workbooks, selection), selection
    )


def workbook_read_errors(spark: SparkSession, tables: str) -> DataFrame:
    """List the deliveries that fail to decode and their errors, so that offices can be asked to resend them."""
    return deliveries.find_read_errors(read_table(spark, tables, "workbooks"))


def workbook_redelivery_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return a cell-level diff between the two latest deliveries of each redelivered workbook."""
    return deliveries.diff_latest_deliveries(read_table(spark, tables, "workbooks"))
