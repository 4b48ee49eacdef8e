"""Skew-tolerant row numbers and running aggregates for groups of any size.

A plain window processes each group in a single task, and one group may hold a third of the table, or all of it.
``accumulate`` counts the rows per group and splits skewed groups into slices at sampled boundaries. It evaluates the
window within each slice, then merges in the aggregates of the group's other slices. The boundaries become literals in
the query plan: they affect load balancing but never the result, and a retried task sees the same slices.

A task sorts all the groups and slices in its partition, so the partition count also scales with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    lit,
    parse_json,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tamis.functions.names import ColumnOrName, column, columns
from tamis.operators.columns import with_column_no_pushdown
from tamis.operators.joins import join_lookup
from tamis.runtime import run_concurrently, target_task_count

MIN_ROWS_PER_SLICE = 10_000
ROWS_PER_TASK = 1_000_000
_SLICES_PER_TASK = 8
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 20


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that supports partial aggregation: ``merge`` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column] = F.sum
    merge: Callable[[Column, Column], Column] = _null_safe_add
    running: bool = True


def row_number() -> MergeableAggregate:
    """Return an aggregate for the 1-based row number within the group, as a bigint."""
    return MergeableAggregate(lit(1))


def running_sum(value: ColumnOrName) -> MergeableAggregate:
    """Return an aggregate for the sum of ``value`` up to and including the current row."""
    return MergeableAggregate(column(value))


def running_min(value: ColumnOrName) -> MergeableAggregate:
    """Return an aggregate for the minimum of ``value`` up to and including the current row."""
    return MergeableAggregate(column(value), F.min, least)


def group_sum(value: ColumnOrName) -> MergeableAggregate:
    """Return an aggregate for the sum of ``value`` over the whole group."""
    return MergeableAggregate(column(value), running=False)


def group_max(value: ColumnOrName) -> MergeableAggregate:
    """Return an aggregate for the maximum of ``value`` over the whole group."""
    return MergeableAggregate(column(value), F.max, greatest, running=False)


def nulls_last(value: ColumnOrName) -> list[Column]:
    """Return sort expressions that order ``value`` ascending with nulls last."""
    return [column(value).isNull(), column(value)]


@dataclass(frozen=True)
class WindowAggregation:
    """Aggregates keyed by output column name, over a window partitioned by ``by`` and sorted by ``order``.

    An empty ``by`` treats the whole table as one group, and a null key forms a group like any other. The sort is
    ascending with nulls first, and ``order`` must be unique within a group; negate a number to sort descending.
    """

    by: Sequence[str]
    order: Sequence[ColumnOrName]
    tallies: Mapping[str, MergeableAggregate]

    def group_hash(self) -> Column:
        """Return a hash of the group key, for cheap comparisons where a collision only affects load balancing."""
        return xxhash64(lit(0), *columns(self.by))

    def sort_key(self) -> Column:
        """Return the key used to split the table into slices: the group hash, then the sort expressions."""
        sort_exprs = [
            expr.alias(f"term_{index}")
            for index, expr in enumerate(columns(self.order))
        ]
        return struct(self.group_hash().alias("group"), *sort_exprs)


def accumulate_bounded(df: DataFrame, sweep: WindowAggregation) -> DataFrame:
    """Like ``accumulate``, but use a plain window. Intended for groups whose size is known to be bounded."""
    window = Window.partitionBy(*columns(sweep.by)).orderBy(*columns(sweep.order))

    def apply_window(agg: MergeableAggregate) -> Column:
        frame_end = Window.currentRow if agg.running else Window.unboundedFollowing
        return agg.aggregate(agg.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return df.withColumns(
        {name: apply_window(agg) for name, agg in sweep.tallies.items()}
    )


def accumulate(df: DataFrame, *sweeps: WindowAggregation) -> DataFrame:
    """Add the aggregates of each ``WindowAggregation`` as columns, using plain windows if no group is skewed.

    ``df`` is read more than once, so materialize it if it is expensive to compute.
    """
    all_boundaries, n_partitions = run_concurrently(
        df.sparkSession,
        [
            partial(_find_slice_boundaries, df, sweeps),
            partial(_estimate_sort_partitions, df),
        ],
    )
    result, partition_keys = df, None
    for sweep, boundaries in zip(sweeps, all_boundaries):
        if boundaries:
            result = _accumulate_sliced(result, df, sweep, boundaries, n_partitions)
            partition_keys = None
            continue
        # If the data is partitioned by a subset of this window's keys, its groups are already co-located.
        if not partition_keys or not partition_keys.issubset(sweep.by):
            result = _repartition_for_window(result, sweep.by, n_partitions)
            partition_keys = set(sweep.by)
        result = accumulate_bounded(result, sweep)
    return result


def _estimate_sort_partitions(df: DataFrame) -> int | None:
    """Return the partition count needed to sort ``ROWS_PER_TASK`` rows per task, or None if Spark's default suffices.

    Adaptive query execution never adds partitions to a window, and it coalesces them by compressed size, down to one
    per core.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    return (
        max(n_partitions, cores)
        if n_partitions
        > min(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
        else None
    )


def _repartition_for_window(
    df: DataFrame, by: Sequence[str], n_partitions: int | None
) -> DataFrame:
    """Repartition ``df`` by ``by`` so that a subsequent window over those keys needs no shuffle of its own."""
    return df.repartition(n_partitions, *columns(by)) if n_partitions and by else df


def _accumulate_sliced(
    rows: DataFrame,
    source_df: DataFrame,
    sweep: WindowAggregation,
    boundaries: _SliceBoundaries,
    n_partitions: int | None,
) -> DataFrame:
    """Evaluate the window within each slice, then merge in the aggregates of the group's other slices.

    ``source_df`` holds the same rows as ``rows``, without the cost of the earlier window aggregations.
    """
    slice_keys = ["_group", *sweep.by, "_slice"]
    local_df = accumulate_bounded(
        _repartition_for_window(
            boundaries.locate(rows, sweep), slice_keys, n_partitions
        ),
        replace(sweep, by=slice_keys),
    )
    offsets_df = _compute_slice_offsets(
        boundaries.locate(source_df, sweep).filter(boundaries.is_in_cut_group()), sweep
    )
    merged_columns = {
        name: agg.merge(column(name), column(f"_other_{name}"))
        for name, agg in sweep.tallies.items()
    }
    return (
        join_lookup(local_df, offsets_df, slice_keys, "left")
        .withColumns(merged_columns)
        .select(*columns([*rows.columns, *merged_columns]))
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The ordered, JSON-encoded sort keys at which a table is split into slices."""

    keys: Sequence[str]
    key_type: DataType

    def _constant(self, keys: Sequence[str]) -> Column:
        # Catalyst folds this cast into one literal, whereas from_json would parse the text again for every row.
        return parse_json(lit(f"[{','.join(keys)}]")).cast(
            ArrayType(self.key_type).toNullable()
        )

    def locate(self, df: DataFrame, sweep: WindowAggregation) -> DataFrame:
        """Add ``_group``, the group hash, and ``_slice``, the number of boundaries at or below the row's sort key.

        A binary search computes the slice index one bit at a time, and each step needs only a subset of the boundaries.
        """
        sliced_df = df.withColumns({"_key": sweep.sort_key(), "_slice": lit(0)})
        for bit in reversed(range(len(self.keys).bit_length())):
            pivot = get(
                self._constant(self.keys[2**bit - 1 :: 2 ** (bit + 1)]), "_slice"
            )
            bit_value = when(pivot <= col("_key"), 1).otherwise(0)
            sliced_df = sliced_df.withColumn("_slice", 2 * col("_slice") + bit_value)
        return with_column_no_pushdown(sliced_df, "_slice", col("_slice")).withColumn(
            "_group", col("_key.group")
        )

    def is_in_cut_group(self) -> Column:
        """Check whether a row from ``locate`` is in the same group as either boundary of its slice."""
        group_hashes = self._constant(self.keys)["group"]
        return col("_group").isin(
            get(group_hashes, col("_slice") - 1), get(group_hashes, "_slice")
        )


def _find_slice_boundaries(
    df: DataFrame, sweeps: Sequence[WindowAggregation]
) -> list[_SliceBoundaries | None]:
    """Return the slice boundaries of each window's skewed groups, or None for a window without any.

    Group sizes are counted once for windows that have the same partition keys.
    """
    skew_checks = {
        tuple(sweep.by): partial(_find_skewed_groups, df, sweep.group_hash())
        for sweep in sweeps
    }
    skew_by_keys = dict(
        zip(skew_checks, run_concurrently(df.sparkSession, skew_checks.values()))
    )
    return [
        _sample_slice_boundaries(df, sweep, *skew_by_keys[tuple(sweep.by)])
        for sweep in sweeps
    ]


def _find_skewed_groups(df: DataFrame, group_hash: Column) -> tuple[list[int], float]:
    """Return the hashes of the groups large enough to fill two slices, and the target rows per slice.

    There are always fewer such groups than slices in the table.
    """
    group_sizes = df.groupBy(group_hash).count()
    group_size = col("count")
    largest_groups = (
        group_sizes.filter(group_size >= 2 * MIN_ROWS_PER_SLICE)
        .orderBy(group_size.desc())
        .take(_MAX_SLICES)
    )
    total_rows = df.count() if largest_groups else 0
    n_tasks = max(target_task_count(df.sparkSession), total_rows / ROWS_PER_TASK)
    rows_per_slice = max(
        MIN_ROWS_PER_SLICE, total_rows / min(_SLICES_PER_TASK * n_tasks, _MAX_SLICES)
    )
    return [
        group for group, n_rows in largest_groups if n_rows >= 2 * rows_per_slice
    ], rows_per_slice


def _sample_slice_boundaries(
    df: DataFrame,
    sweep: WindowAggregation,
    skewed_groups: list[int],
    rows_per_slice: float,
) -> _SliceBoundaries | None:
    if not skewed_groups:
        return None
    keys_df = df.filter(sweep.group_hash().isin(skewed_groups)).select(
        sweep.sort_key().alias("key")
    )
    boundary_keys = F.filter(
        sort_array(collect_list("key")),
        lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0,
    )
    sample_df = keys_df.sample(min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), seed=0)
    return _SliceBoundaries(
        sample_df.agg(transform(boundary_keys, lambda key: to_json(key))).first()[0],
        keys_df.schema["key"].dataType,
    )


def _compute_slice_offsets(sliced_df: DataFrame, sweep: WindowAggregation) -> DataFrame:
    """For each group and slice, aggregate the preceding slices (and the following ones, for whole-group aggregates)."""
    group_keys = columns(["_group", *sweep.by])
    partials_df = sliced_df.groupBy(*group_keys, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in sweep.tallies.items())
    )
    preceding, following = (
        Window.partitionBy(*group_keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (asc, desc)
    )

    def compute_offset(name: str, agg: MergeableAggregate) -> Column:
        agg_expr = agg.aggregate(column(name))
        return (
            agg_expr.over(preceding)
            if agg.running
            else agg.merge(agg_expr.over(preceding), agg_expr.over(following))
        )

    offset_columns = [
        compute_offset(name, agg).alias(f"_other_{name}")
        for name, agg in sweep.tallies.items()
    ]
    return partials_df.select(*group_keys, "_slice", *offset_columns)
