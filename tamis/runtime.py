"""Cluster runtime utilities: shared scratch storage, materialized intermediate tables and parallelism."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tamis.filesystem import create_temp_folder
from tamis.functions.names import columns

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 8
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_BYTES_PER_TASK = 64 << 20

T = TypeVar("T")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to the local temp directory."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _scratch_root(spark: SparkSession, parent: str) -> str:
    root = f"{parent}/tamis-{uuid.uuid4().hex}"
    create_temp_folder(spark, root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path in the shared directory, valid until the application ends."""
    return (
        f"{_scratch_root(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss and gives later steps column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path).select(*columns(df.columns))


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Collect ``aggregates`` as observed metrics while ``df`` is written, avoiding a separate pass.

    Write the returned DataFrame before calling the returned function to get the metrics. Their size must be bounded.
    """
    observation = Observation()

    def get_metrics() -> dict:
        # Spark reports no metrics when the optimizer can determine that the input is empty.
        if observation._jo.getRow().length() == 0:
            return df.limit(0).agg(*agg_exprs).first().asDict()
        return observation.get

    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *agg_exprs), get_metrics


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully use the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return the task count for ``n_bytes`` of input: one per core, or more for large inputs to keep tasks short."""
    return max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK)


def _is_too_small_to_parallelize(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is under one split per core. An unknown size counts as large."""
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return n_bytes < df.sparkSession.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits to use them. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if _is_too_small_to_parallelize(df) else df


def rebalance(df: DataFrame) -> DataFrame:
    """Shuffle rows into evenly sized partitions. Use before work that costs far more than the shuffle.

    A small table gets one partition per core, which adaptive query execution would otherwise coalesce. A large one is
    partitioned by size, so that tasks stay short and are cheap to retry after executor loss.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if _is_too_small_to_parallelize(df)
        else df.hint("rebalance")
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool so that a job's writes do not block each other."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value with their tasks, so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
