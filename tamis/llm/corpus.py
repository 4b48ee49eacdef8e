"""Document schema, join keys and materialization helpers shared by the corpus operators.

A documents table has an integer ``doc_id`` and a string ``text``. Operators select these two columns first, so
additional columns may have any name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    struct,
    trim,
)

from tamis.functions.names import column, columns
from tamis.operators.joins import join_null_safe
from tamis.runtime import new_scratch_path

# Results are joined back on the id and a hash of the text, so null or duplicate ids do not cause mismatches.
DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id bigint, text_hash int"
WORD_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
# Parquet options for multi-megabyte rows. By default, the writer buffers 100 rows before checking their size.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of shuffle cleanup settings, one per active ``materialize`` call. The first is the original value.
_saved_settings: dict[SparkSession, list[str]] = defaultdict(list)
_settings_lock = Lock()


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """Return the hash of ``text``, the second ``DOC_KEY`` column."""
    return F.hash(_text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        _text_or_empty().alias("text"),
    )


def take_doc_keys(batch: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    """Return the ``DOC_KEY`` columns for the rows at ``indices``."""
    return {name: batch[name].take(indices) for name in DOC_KEY}


def join_on_doc_key(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per key, on ``DOC_KEY`` using null-safe equality."""
    return join_null_safe(df, results, DOC_KEY, "left")


def join_results_as_struct(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, Column]:
    """Like ``join_on_doc_key``, but for the caller's original table.

    Returns the joined DataFrame and a struct column of the results, named to avoid collisions with ``docs`` columns.
    """
    struct_name = "_" * max(map(len, docs.columns)) + "found"
    result_col = column(struct_name)
    packed = results.select(struct(*columns(results.columns)).alias(struct_name))
    join_condition = col("doc_id").cast("bigint").eqNullSafe(result_col["doc_id"]) & (
        text_hash() == result_col["text_hash"]
    )
    return docs.join(packed, join_condition, "left"), result_col


def normalize_whitespace(col_name: str) -> Column:
    """Trim a text column and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(col_name, r"\s{2,}|[\t-\r]", " "))


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    Spark's default suits short rows. Documents fill batches to that limit, and both the JVM and the Python workers
    then retain buffers of that size.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def downsample_by_hash(
    df: DataFrame, hash_col: Column, n_rows: int, sample_size: int
) -> DataFrame:
    """Keep about ``2 * sample_size`` of the ``n_rows`` rows: those with the smallest 64-bit ``hash_col`` values.

    This keeps the cost of a subsequent sort and limit constant at any scale. Without it, every task would send a
    full-size sample to the driver.
    """
    fraction = 2 * sample_size / max(n_rows, 1)
    return df.filter(hash_col < (2 * fraction - 1) * 2.0**63)


def materialize(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory, where it survives executor loss, and read it back.

    The upstream shuffle files are never read again, so Spark is configured to clean them up immediately. Peak disk
    usage is then that of the job's largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    path = new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**(options or {})).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. Threads share the session config, so the last to exit restores it."""
    with _settings_lock:
        _saved_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false"))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())
