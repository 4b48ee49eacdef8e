"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def write_parquet(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new Parquet folder, partitioned by the ``by`` columns."""
    df.write.parquet(path, partitionBy=list(by) or None)
