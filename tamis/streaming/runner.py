"""Shared helpers for streaming jobs: sources, checkpoints and output tables.

A job takes a streaming DataFrame and a folder for its checkpoint and tables. Each call processes all available data
and returns the output table; a later call with the same folder resumes from the checkpoint, including after a
crash. Writes are tagged with the micro-batch ID, so replaying a batch is idempotent.

No job sets a watermark: corrections can arrive a year late and must not be dropped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tamis.runtime import is_local, new_scratch_path
from tamis.sources.keyed_table import KeyedTable

# State is never evicted, so keep it on executor disk with RocksDB and upload only the changelog after each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream. If omitted, ``schema`` is inferred from existing files."""
    schema = schema or spark.read.parquet(folder, recursiveFileLookup=True).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession, table: str, by: Sequence[str], n_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``n_batches`` micro-batches, to backfill a job.

    The file source reads whole files. A table with too few files, or with partition columns, is first copied and
    partitioned by a hash of ``by`` and each row's index in its file, which spreads duplicates across batches.
    """
    df, folder = spark.read.parquet(table), table
    unpartitioned_df = spark.read.parquet(table, recursiveFileLookup=True)
    if len(df.inputFiles()) < n_batches or unpartitioned_df.columns != df.columns:
        folder = new_scratch_path(spark, "feed")
        batch_index = pmod(xxhash64(*by, "_metadata.row_index"), lit(n_batches))
        df.withColumn("batch", batch_index).write.parquet(folder, partitionBy="batch")
    n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_parquet_stream(spark, folder, df.schema, max(n_files // n_batches, 1))


@contextmanager
def _use_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for unset configs. A query started inside the context retains them."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Stateful partitions are never coalesced, and a single machine gains nothing from Spark's default of 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def _inherit_aqe_setting(
    caller: SparkSession, stream_session: SparkSession
) -> Iterator[None]:
    """Apply the caller's AQE setting to the stream's session while an already planned micro-batch is written.

    Spark disables AQE for stateful streams, whose partitioning must stay fixed, and then ignores rebalance hints,
    so every task would write a small file to every bucket. The setting is restored before the next batch is planned.
    """
    original_value = stream_session.conf.get(_AQE_ENABLED_KEY)
    stream_session.conf.set(_AQE_ENABLED_KEY, caller.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        stream_session.conf.set(_AQE_ENABLED_KEY, original_value)


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch(batch, batch_id)`` on new or updated rows until all available data is processed."""
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _use_stream_defaults(stream.sparkSession):
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    query.awaitTermination()


def upsert_aggregate(
    aggregate: DataFrame, folder: str, table_name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into ``table_name``, and return the full table."""
    table = KeyedTable(
        aggregate.sparkSession, f"{folder}/{table_name}", aggregate.schema, key
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_change:
            with _inherit_aqe_setting(table.spark, updates.sparkSession):
                table.upsert(updates, batch_id)
        else:
            # A replayed batch is already committed, but it must be recomputed for the state store to advance.
            updates.write.format("noop").mode("append").save()

    for_each_batch(aggregate, folder, process_batch)
    return table.read()


def read_aggregate_state(
    spark: SparkSession, folder: str, buffer_schema: str
) -> DataFrame:
    """Read each group's key and aggregation buffers (DDL ``buffer_schema``) from an ``upsert_aggregate`` checkpoint."""
    state = spark.read.format("statestore").load(f"{folder}/checkpoint")
    return state.withColumn(
        "value", col("value").cast(StructType.fromDDL(buffer_schema))
    ).select("key.*", "value.*")
