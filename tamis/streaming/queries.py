"""Backfill queries that replay a full table through each streaming job in micro-batches, using a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.classes.monthly import POSITION_KEY
from tamis.runtime import new_scratch_path
from tamis.sources.tables import table_path
from tamis.streaming import classes, exports, races, vehicles, workbooks
from tamis.streaming.runner import replay_as_stream


def stream_workbooks_to_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Build the monthly reimbursement table incrementally, handling late, duplicate and corrected workbooks."""
    stream = replay_as_stream(
        spark, table_path(tables, "workbooks"), by=["workbook_id"]
    )
    return workbooks.update_monthly_table(stream, new_scratch_path(spark))


def stream_half_year_pairing(spark: SparkSession, tables: str) -> DataFrame:
    """Pair head and tail sheet rows that arrive months apart and in either order."""
    stream = replay_as_stream(
        spark, table_path(tables, "class_rows"), by=[*POSITION_KEY, "half"]
    )
    return classes.append_half_year_pairs(stream, new_scratch_path(spark))


def stream_class_monthly_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Update monthly totals per class across all offices as later reports supersede earlier ones."""
    stream = replay_as_stream(spark, table_path(tables, "export_lines"), by=["line_id"])
    return exports.update_class_totals(stream, new_scratch_path(spark))


def stream_energy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Update the mean warming score and NOx per energy type and brand as catalogue records arrive."""
    stream = replay_as_stream(spark, table_path(tables, "vehicles"), by=["vehicle_id"])
    return vehicles.update_energy_report(stream, new_scratch_path(spark))


def stream_finish_line_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Count finishers per race in 4-minute tumbling windows, from a stream with duplicate and late rows."""
    stream = replay_as_stream(spark, table_path(tables, "finishers"), by=["result_id"])
    return races.update_finish_windows(stream, new_scratch_path(spark))


def stream_race_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Update each race's top ten as results and corrections arrive."""
    stream = replay_as_stream(spark, table_path(tables, "finishers"), by=["result_id"])
    return races.update_leaderboard(stream, new_scratch_path(spark))
