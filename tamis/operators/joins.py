"""Null-safe and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tamis.functions.conditions import all_of
from tamis.functions.names import column, columns
from tamis.operators.key_sketch import build_key_sketch
from tamis.runtime import materialize, target_task_count

MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_TILE = 256
_PAIRS_PER_TASK = 4_000_000
_SALTS_PER_TASK = 4
_TILE = ["_key", "_left_band", "_right_band"]


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping the left side's join keys."""
    aliases = {key: f"_right_{key}" for key in on}
    join_condition = all_of(
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    position: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on the ``position`` columns, which identify a table and a row number within it.

    Positions are unique on each side, so the join cannot be skewed. Overlapping non-key columns get ``suffixes``.
    """
    left, right = _suffix_overlapping_columns(left, right, position, suffixes)
    return left.join(right, list(position), how)


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Perform a null-safe many-to-many inner join. Overlapping non-key columns get ``suffixes``.

    Adaptive query execution (AQE) only detects skew in a join's input, but duplicate keys can turn a small input into
    a huge output. The key distribution is therefore sketched first, and each hot key's row pairs are split into tiles
    that run in different tasks.
    """
    return _join_skewed(
        *_suffix_overlapping_columns(left, right, on, suffixes), on, "inner"
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using any left-sided join type. The join is null-safe.

    The lookup is materialized to measure its size. A small lookup is broadcast, which avoids shuffling ``rows``; with
    a large one, the hot keys of ``rows`` are salted. Inner joins also allow duplicate keys in the lookup.
    """
    lookup = materialize(lookup)
    if lookup.agg(_fits_broadcast()).first()[0]:
        return join_null_safe(rows, broadcast(lookup), on, how)
    return _join_skewed(rows, lookup, on, how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a lazy ``join_lookup``, for loops where materializing and sizing a lookup per iteration is too costly.

    Rows are salted with a hash of their content, and each lookup row is replicated only to the salts its key uses.
    A rare key therefore needs one replica, while a hot key is spread across all tasks. ``rows`` is scanned twice.
    """
    n_salts = _SALTS_PER_TASK * target_task_count(rows.sparkSession)
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(*columns(rows.columns)), n_salts)
    )
    replicated_lookup_df = join_null_safe(
        salted_df.select(*columns(on), "_salt").distinct(), lookup, on
    )
    return join_null_safe(salted_df, replicated_lookup_df, [*on, "_salt"], how).drop(
        "_salt"
    )


def _fits_broadcast() -> Column:
    """Return an aggregate expression that checks whether a table is small enough to broadcast.

    Rows are measured as JSON, since compressed file size is a poor estimate of in-memory size.
    """
    return (
        coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))
        <= MAX_BROADCAST_BYTES
    )


def _suffix_overlapping_columns(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    suffixes: tuple[str, str],
) -> tuple[DataFrame, DataFrame]:
    overlapping_cols = [
        name for name in left.columns if name in right.columns and name not in join_keys
    ]
    return (
        left.withColumnsRenamed(
            {name: name + suffixes[0] for name in overlapping_cols}
        ),
        right.withColumnsRenamed(
            {name: name + suffixes[1] for name in overlapping_cols}
        ),
    )


def _join_skewed(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on key and tile, scanning each side once. Hot keys are split into many tiles; other keys use one."""
    # Cast both sides to the same key type, or equal keys would hash differently and the join would shuffle again.
    join_key = struct(*columns(on)).cast(
        left.select(*columns(on)).union(right.select(*columns(on))).schema.toNullable()
    )
    spark = left.sparkSession
    sketch = build_key_sketch(left, right, join_key)
    hot_cells, (n_left, n_right) = sketch.heavy_cells(ROWS_PER_TILE)
    if not len(hot_cells):
        return join_null_safe(left, right, on, how)

    max_tiles = 4 * np.maximum(
        target_task_count(spark),
        np.ceil((n_left + 1.0) * (n_right + 1.0) / _PAIRS_PER_TASK),
    )
    left_bands = np.minimum(n_left // ROWS_PER_TILE + 1, max_tiles)
    # Only inner joins can split the right side: other join types need all of a left row's matches in one tile.
    right_bands = np.minimum(
        n_right // ROWS_PER_TILE * (how == "inner") + 1, np.ceil(max_tiles / left_bands)
    )
    band_counts = {
        "_cell": hot_cells,
        "_left_bands": left_bands.astype(np.int64),
        "_right_bands": right_bands.astype(np.int64),
    }
    band_counts_df = broadcast(spark.createDataFrame(pa.table(band_counts)))
    # An explicit partition count stops AQE from coalescing the tiles because of their small input size.
    n_partitions = max(
        target_task_count(spark),
        int((sketch.n_pairs() + sketch.counts.sum()) // _PAIRS_PER_TASK),
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to one band of its own side and replicate it to every band of the other side."""
        band = when(
            col(f"{side}_bands") > 1,
            pmod(xxhash64(*columns(df.columns)), f"{side}_bands"),
        )
        return (
            df.join(band_counts_df, sketch.cell(join_key) == col("_cell"), "left")
            .withColumn(f"{side}_band", band.otherwise(0))
            .withColumn(
                f"{other_side}_band",
                explode(sequence(lit(0), coalesce(f"{other_side}_bands", lit(1)) - 1)),
            )
            .select(
                *columns(df.columns),
                join_key.alias("_key"),
                "_left_band",
                "_right_band",
            )
            .repartition(n_partitions, *_TILE)
        )

    return (
        assign_tiles(left, "_left", "_right")
        .join(assign_tiles(right, "_right", "_left").drop(*on), _TILE, how)
        .drop(*_TILE)
    )
