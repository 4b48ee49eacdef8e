"""End-to-end workbook jobs that read inputs and publish output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.sources.folders import FolderListing
from tamis.sources.outputs import publish_tables
from tamis.sources.typed_sheets import read_typed_sheet


def ingest_sheet(
    spark: SparkSession,
    workbooks: str | FolderListing,
    sheet_name: str,
    skip_rows: int,
    output_path: str,
) -> DataFrame:
    """Load one sheet from each workbook in a directory into a single table, inferring the schema from cell types.

    Publishes ``rows``, which is also returned, and ``files``, which holds each file's load status and failure reason.
    """
    return publish_tables(
        output_path, read_typed_sheet(spark, workbooks, sheet_name, skip_rows)._asdict()
    )["rows"]
