"""A mergeable sketch of a join's key distribution, whose size is independent of the data volume.

Keys are hashed into a fixed number of cells (hash buckets), each holding a row count for both sides. The counts are
aggregated map-side and then merged, so no keys are shuffled. Infrequent keys spread roughly evenly across the cells,
and a hot key shows up as its cell's excess over the minimum count. As long as any cell is empty, that excess is an
upper bound on the key's row count.

At high key cardinality, cell counts vary randomly, so only an excess above this noise is reported. An undetected key
produces less than a third of a task's usual row pairs, since there are ``_CELLS_PER_TASK`` cells per task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from tamis.runtime import target_task_count

FEWEST_CELLS, MOST_CELLS = 1 << 16, 1 << 21
_CELLS_PER_TASK = 256


class KeySketch(NamedTuple):
    """Row ``counts`` for a join, indexed by ``[side, cell]``."""

    counts: np.ndarray

    def cell(self, key: Column) -> Column:
        """Return the index of the cell that ``key`` hashes to."""
        return _cell(key, self.counts.shape[1])

    def heavy_cells(self, min_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells that may contain a key with at least ``min_rows`` rows on either side.

        Returns the cell indices and their excess row counts, indexed by ``[side, cell]``.
        """
        excess = self.counts - self.counts.min(axis=1, keepdims=True)
        noise_threshold = 2 * np.median(excess, axis=1, keepdims=True)
        hot_cells = np.flatnonzero(
            ((excess >= min_rows) & (excess > noise_threshold)).any(axis=0)
        )
        return hot_cells, excess[:, hot_cells]

    def n_pairs(self) -> float:
        """Estimate the inner join's row count as the row pairs sharing a cell, minus the expected hash collisions."""
        left, right = self.counts - self.counts.mean(axis=1, keepdims=True)
        return max(float(left @ right), 0.0)


def build_key_sketch(left: DataFrame, right: DataFrame, key: Column) -> KeySketch:
    """Build a sketch of ``key``, which must have the same type on both sides. Only the key columns are read."""
    n_cells = min(
        max(_CELLS_PER_TASK * target_task_count(left.sparkSession), FEWEST_CELLS),
        MOST_CELLS,
    )
    cell = _cell(key, n_cells).alias("cell")
    is_left = col("is_left")
    cells_df = left.select(cell, lit(True).alias("is_left")).union(
        right.select(cell, lit(False))
    )
    cell_ids, *counts_by_side = (
        cells_df.groupBy("cell")
        .agg(count_if(is_left), count_if(~is_left))
        .toArrow()
        .columns
    )
    counts = np.zeros((len(counts_by_side), n_cells), np.int64)
    counts[:, cell_ids.to_numpy()] = [
        side_counts.to_numpy() for side_counts in counts_by_side
    ]
    return KeySketch(counts)


def _cell(key: Column, n_cells: int) -> Column:
    return pmod(xxhash64(key), n_cells)
