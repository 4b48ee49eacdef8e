"""End-to-end jobs that audit, publish and merge exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tamis.functions.conditions import any_null
from tamis.operators.reshape import union_by_name
from tamis.plans.exports import audits, editions
from tamis.plans.exports.files import (
    DATA_COLUMNS,
    EDITIONS,
    FIGURE_KEY,
    LINE_COLUMNS,
    filter_by_edition,
    read_export_files,
    read_exports,
    write_exports,
)
from tamis.runtime import materialize, run_concurrently
from tamis.sources.outputs import publish, publish_tables


def audit_exports(
    spark: SparkSession,
    exports: str | DataFrame,
    output_path: str,
    class_code: str = audits.AUDITED_CLASS,
) -> DataFrame:
    """Audit export lines from a DataFrame or CSV files.

    Publishes ``file_summary`` and ``malformed_code_lines``, and returns ``file_summary``.
    """
    lines = read_exports(spark, exports)
    audit_tables = {
        "file_summary": audits.file_summary(lines, class_code),
        "malformed_code_lines": audits.malformed_code_lines(lines),
    }
    return publish_tables(output_path, audit_tables)["file_summary"]


def audit_level_files(
    spark: SparkSession,
    edition_paths: Mapping[str, str],
    output_path: str,
    class_code: str = audits.AUDITED_CLASS,
) -> DataFrame:
    """Audit each edition's CSV files by level, and compare the results across levels and editions.

    Publishes ``level_summary`` and ``malformed_code_lines`` (with source locations), and returns ``level_summary``.
    """
    lines = materialize(
        union_by_name(
            read_export_files(spark, path, edition)
            for edition, path in edition_paths.items()
        )
    )
    audit_tables = {
        "level_summary": audits.level_summary(lines, class_code),
        "malformed_code_lines": audits.malformed_code_lines(
            lines, ["path", "record_no", "atc_level", *DATA_COLUMNS]
        ),
    }
    return publish_tables(output_path, audit_tables)["level_summary"]


def publish_editions(lines: DataFrame, output_path: str, table: str) -> DataFrame:
    """Publish the editions as successive versions of ``exports``, and return the latest from the catalog ``table``.

    Each edition is written once, as CSV. An empty edition does not replace the previous one.
    """
    for edition in EDITIONS:
        if edition == EDITIONS[0] or not filter_by_edition(lines, edition).isEmpty():
            write_exports(
                filter_by_edition(lines, edition), f"{output_path}/exports", table
            )
    return lines.sparkSession.table(table).select(*LINE_COLUMNS)


def merge_editions(lines: DataFrame, output_path: str) -> DataFrame:
    """Load the first edition into the ``figures`` table, upsert the second, and return the table.

    Lines with a null in ``FIGURE_KEY`` are published as ``rejected_lines``. An interrupted run is safe to retry.
    """
    spark = lines.sparkSession
    table_path = f"{output_path}/figures"

    def upsert_editions() -> None:
        for edition in EDITIONS:
            editions.upsert_lines(filter_by_edition(lines, edition), table_path)

    run_concurrently(
        spark,
        [
            upsert_editions,
            lambda: publish(
                lines.filter(any_null(FIGURE_KEY)), f"{output_path}/rejected_lines"
            ),
        ],
    )
    return editions.read_current_figures(spark, table_path)
