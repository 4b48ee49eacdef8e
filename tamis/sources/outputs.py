"""Publish job outputs atomically: a rerun replaces them in one step and a failed run changes nothing.

An output is a folder of numbered versions. Spark writes each version to a new subfolder, which is then committed by
creating an empty marker file::

    monthly/_published/v0000000001-3fa85f64
    monthly/v0000000001-3fa85f64/part-....csv
    monthly/_CURRENT

``_CURRENT`` holds the name of the latest subfolder, so that other tools can look it up at a fixed path. An output can
also be registered as a table in the Spark catalog, whose location tracks the latest version.

This module never deletes data. Readers of the previous version can finish, and retention is left to the storage owner.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tamis.filesystem import create_marker, list_names, write_text_file
from tamis.functions.names import columns
from tamis.runtime import run_concurrently
from tamis.sources.delimited import read_written_csv, csv_read_options, write_csv
from tamis.sources.named_tables import get_layout_digest, register_external_table
from tamis.sources.tables import write_parquet

_LOG = logging.getLogger(__name__)
_MARKERS = "_published"

Writer = Callable[[DataFrame, str], None]


class OutputVersion(NamedTuple):
    """A committed version of an output."""

    number: int
    folder: str


def list_versions(spark: SparkSession, output: str) -> list[OutputVersion]:
    """Return the committed versions of ``output``, oldest first."""
    names = list_names(spark, f"{output}/{_MARKERS}")
    return [
        OutputVersion(int(name[1:].partition("-")[0]), f"{output}/{name}")
        for name in names
    ]


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest version if ``path`` is a published output, otherwise ``path`` itself."""
    versions = list_versions(spark, path)
    return versions[-1].folder if versions else path


def publish_folder(
    spark: SparkSession, output: str, fill: Callable[[str], object]
) -> str:
    """Call ``fill`` to write a new folder, commit it as the latest version of ``output`` and return its path."""
    latest_number = max(
        (version.number for version in list_versions(spark, output)), default=-1
    )
    return add_version(spark, output, fill, latest_number + 1)


def add_version(
    spark: SparkSession, output: str, fill: Callable[[str], object], number: int
) -> str:
    """Like ``publish_folder``, but skip listing the versions. The caller must ensure that ``number`` is the latest."""
    name = f"v{number:010d}-{uuid.uuid4().hex[:8]}"
    fill(f"{output}/{name}")
    create_marker(spark, f"{output}/{_MARKERS}/{name}")
    write_text_file(spark, f"{output}/_CURRENT", f"{name}\n")
    _LOG.info("Published %s/%s", output, name)
    return f"{output}/{name}"


def publish(df: DataFrame, output: str, write: Writer = write_parquet) -> str:
    """Publish ``df`` as the latest version of ``output`` and return that version's folder."""
    return publish_folder(df.sparkSession, output, partial(write, df))


def publish_parts(
    spark: SparkSession,
    parts: Mapping[object, DataFrame],
    output: str,
    write: Writer = write_parquet,
) -> dict[object, str]:
    """Publish DataFrames with different schemas as subfolders of one version, and return the folder of each."""

    def write_parts(folder: str) -> None:
        run_concurrently(
            spark,
            [partial(write, df, f"{folder}/{name}") for name, df in parts.items()],
        )

    version_folder = publish_folder(spark, output, write_parts)
    return {name: f"{version_folder}/{name}" for name in parts}


def publish_csv(
    df: DataFrame, output: str, by: Sequence[str] = (), table: str | None = None
) -> DataFrame:
    """Publish ``df`` as CSV, partitioned by the ``by`` columns, and return a typed scan of the written files.

    If ``table`` is given, that catalog table is pointed at the new version.
    """
    options = csv_read_options(len(df.columns) - len(by))
    return read_written_csv(
        df.sparkSession,
        _publish_and_register(df, output, by, table, write_csv, "csv", options),
    )


def publish_table(
    df: DataFrame, output: str, by: Sequence[str] = (), table: str | None = None
) -> DataFrame:
    """Like ``publish_csv``, but write Parquet files."""
    folder = _publish_and_register(df, output, by, table, write_parquet, "parquet", {})
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder)
        .select(*columns(df.columns))
    )


def _publish_and_register(
    df: DataFrame,
    output: str,
    by: Sequence[str],
    table: str | None,
    write: Callable[[DataFrame, str, Sequence[str]], None],
    file_format: str,
    options: Mapping[str, object],
) -> str:
    if table:
        # Fail on a table name conflict before anything is written.
        get_layout_digest(df.sparkSession, table)
    folder = publish(df, output, partial(write, by=by))
    if table:
        register_external_table(
            df.sparkSession, table, folder, df.schema, by, file_format, options
        )
    return folder


def publish_tables(
    folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run ``publish_table`` concurrently for several tables, each under its own name in ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(publish_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of a Parquet output."""
    return spark.read.parquet(resolve_latest_path(spark, output))
