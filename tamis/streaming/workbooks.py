"""Incrementally update the monthly table, handling late, duplicate and corrected workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tamis.functions.numbers import MONEY_TYPE
from tamis.plans.classes.monthly import (
    MONTHLY_KEY,
    POSITION_KEY,
    extract_class_rows,
    build_monthly_table_from_non_blank_rows,
)
from tamis.plans.reimbursement import LEVELS, YEARS, validate_levels
from tamis.plans.workbooks.deliveries import (
    FILE_KEY,
    RECENCY_COLUMNS,
    SheetSelection,
    decode_sheets,
)
from tamis.runtime import cached
from tamis.sources.keyed_table import KeyedTable
from tamis.streaming.runner import for_each_batch

_WORKBOOKS_SCHEMA = "office_id bigint, file_name string, received_at timestamp, workbook_id bigint, error string"
_CLASS_SCHEMA = "office_id bigint, atc_level string, code_atc string, libelle_atc string, taux string"
_CLASS_ROWS_SCHEMA = f"{_CLASS_SCHEMA}, report_year int, half string, row_pos bigint, cells array<struct<heading string, val double>>"
_MONTHLY_SCHEMA = f"{_CLASS_SCHEMA}, month_start date, base {MONEY_TYPE}, montant {MONEY_TYPE}, boites {MONEY_TYPE}"


def update_monthly_table(
    workbooks: DataFrame,
    folder: str,
    years: Sequence[int] = YEARS,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Update the ``monthly`` table from a stream of workbook deliveries, and return it.

    A delivery newer than the stored version of its file is decoded once, and its rows replace that version's rows
    in ``class_rows``. A workbook may correct months of another year, so all figures for its office are then
    recomputed from ``class_rows``, and only the changed ones are written. Other offices are unaffected.
    """
    spark = workbooks.sparkSession
    selection = SheetSelection(validate_levels(levels), years)
    workbooks_table = _open_workbooks_table(spark, folder)
    class_rows = KeyedTable(
        spark,
        f"{folder}/class_rows",
        StructType.fromDDL(_CLASS_ROWS_SCHEMA),
        [*POSITION_KEY, "half"],
    )
    monthly = KeyedTable(
        spark, f"{folder}/monthly", StructType.fromDDL(_MONTHLY_SCHEMA), MONTHLY_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        newer_deliveries = workbooks_table.newer(batch.drop("xlsx"))
        with cached(
            decode_sheets(
                batch.join(newer_deliveries, "workbook_id", "left_semi"), selection
            )
        ) as sheets:
            opened_workbooks = sheets.filter(col("sheet_kind").isNull())
            class_rows.replace(
                opened_workbooks.select("office_id", "report_year", "half"),
                extract_class_rows(sheets),
                batch_id,
            )
            affected_offices = opened_workbooks.select("office_id")
            monthly.replace(
                affected_offices,
                build_monthly_table_from_non_blank_rows(
                    class_rows.read(affected_offices)
                ),
                batch_id,
            )
            # Write the workbooks table last: until the others commit, a replayed batch must select the same deliveries.
            errors = sheets.groupBy("workbook_id").agg(F.min("error").alias("error"))
            workbooks_table.upsert(
                batch.drop("xlsx").distinct().join(errors, "workbook_id"), batch_id
            )

    for_each_batch(
        workbooks.filter(selection.wants_file()).select(
            *FILE_KEY, *RECENCY_COLUMNS, "xlsx"
        ),
        folder,
        process_batch,
    )
    return monthly.read()


def _open_workbooks_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/workbooks",
        StructType.fromDDL(_WORKBOOKS_SCHEMA),
        FILE_KEY,
        RECENCY_COLUMNS,
    )


def unreadable_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files whose latest delivery ``update_monthly_table`` could not fully decode, with the ``error``."""
    return _open_workbooks_table(spark, folder).read().dropna(subset="error")
