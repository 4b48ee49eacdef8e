"""Distributed count aggregation for many small keys, where Spark's per-row overhead would dominate.

Each task pre-aggregates its counts, hash-partitions the keys into buckets and shuffles each bucket as one row of
arrays. A task emits even a hot key at most once per million input keys, and each bucket is aggregated incrementally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tamis.llm.arrays import (
    Batches,
    batch_by_size,
    build_list_array,
    release_memory,
    runs,
)
from tamis.llm.corpus import materialize
from tamis.runtime import target_task_count

KEYS_PER_BUCKET = 1 << 20


def find_frequent_keys(
    df: DataFrame,
    report: Callable[[Batches], Batches],
    key_ddl: str,
    max_reported_rows: int,
    min_count: int,
) -> DataFrame:
    """Return a materialized DataFrame of the keys whose total ``count`` is at least ``min_count``.

    ``report`` maps batches of ``df`` to batches with the key columns declared in ``key_ddl``, a ``count`` and a
    ``hash`` of the key. ``max_reported_rows`` is an upper bound on the rows it yields, used to size the buckets.
    """
    schema = StructType.fromDDL(f"{key_ddl}, count bigint")
    packed_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in schema
    )
    n_buckets = max(
        target_task_count(df.sparkSession), max_reported_rows // KEYS_PER_BUCKET
    )
    column_names = schema.names

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flattened, totals = (
            pa.record_batch({name: batch[name].flatten() for name in column_names})
            for batch in batches
        ), []
        for chunk in batch_by_size(flattened, len, KEYS_PER_BUCKET):
            totals = _sum_counts_by_key([*totals, *chunk]).to_batches()
        yield from (
            batch.filter(pc.greater_equal(batch["count"], min_count))
            for batch in totals
        )
        release_memory()

    bucketed_df = df.mapInArrow(
        partial(_partition_into_buckets, report=report, n_buckets=n_buckets),
        f"bucket bigint, {packed_ddl}",
    )
    return materialize(
        bucketed_df.groupBy("bucket").applyInArrow(aggregate_bucket, schema)
    )


def _sum_counts_by_key(batches: list[pa.RecordBatch]) -> pa.Table:
    counts = pa.Table.from_batches(batches)
    grouped = counts.group_by(
        counts.drop_columns("count").column_names, use_threads=False
    )
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _partition_into_buckets(
    batches: Batches, report: Callable[[Batches], Batches], n_buckets: int
) -> Batches:
    for chunk in batch_by_size(report(batches), len, KEYS_PER_BUCKET):
        counts = _sum_counts_by_key(chunk)
        bucket_ids = counts["hash"].to_numpy().astype(np.int64) % n_buckets
        sort_order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
        )
        (starts, sizes), counts = runs(bucket_ids[sort_order]), counts.drop_columns(
            "hash"
        ).take(sort_order)
        list_columns = {
            name: build_list_array(sizes, counts[name].combine_chunks())
            for name in counts.column_names
        }
        yield pa.record_batch(
            {"bucket": bucket_ids[sort_order[starts]], **list_columns}
        )
    release_memory()
