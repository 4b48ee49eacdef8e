"""Multiply pairs of row blocks of the incidence matrix within a single task.

Each tile is one row with the columns ``left_rows`` and ``right_rows``. Both are arrays of structs with the fields
``doc_id``, ``size``, ``copies`` and ``entries``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tamis.llm.arrays import Batches

_COLUMNS_PER_SLICE = 2048


class _Block(NamedTuple):
    """A block of matrix rows, with its entries in sparse coordinate (COO) format."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def dense(self, column_ids: np.ndarray, weighted: bool) -> np.ndarray:
        """Return the block as a dense matrix restricted to ``column_ids``, which must be sorted."""
        column_idx = np.searchsorted(column_ids, self.columns)
        is_selected = column_ids.take(column_idx, mode="clip") == self.columns
        matrix = np.zeros((len(self.doc_ids), len(column_ids)))
        matrix[self.rows[is_selected], column_idx[is_selected]] = (
            self.weights[is_selected] if weighted else 1
        )
        return matrix


def _read_blocks(block_array: pa.ListArray) -> Iterator[_Block]:
    rows = block_array.values
    entries = block_array.values.field("entries")
    row_fields = [rows.field(name).to_numpy() for name in ("doc_id", "size", "copies")]
    column_ids, weights = (
        entries.values.field(name).to_numpy() for name in ("column", "weight")
    )
    row_offsets = block_array.offsets.to_pylist()
    entry_offsets = entries.offsets.to_numpy()
    n_entries = np.diff(entry_offsets)
    for start, stop in zip(row_offsets, row_offsets[1:]):
        entry_slice = slice(entry_offsets[start], entry_offsets[stop])
        row_idx = np.repeat(np.arange(stop - start), n_entries[start:stop])
        yield _Block(
            *(values[start:stop] for values in row_fields),
            row_idx,
            column_ids[entry_slice],
            weights[entry_slice],
        )


def link_tiles(batches: Batches, percent: int) -> Batches:
    """Yield a (``node``, ``root``) edge for each document connected to a smaller document ID within a tile."""
    for batch in batches:
        tiles = zip(_read_blocks(batch["left_rows"]), _read_blocks(batch["right_rows"]))
        edges = np.concatenate(
            [_compute_tile_links(left, right, percent) for left, right in tiles], axis=1
        )
        yield pa.record_batch(
            list(np.unique(edges[:, edges[0] != edges[1]], axis=1)), ["node", "root"]
        )


def count_tiles(batches: Batches, percent: int) -> Batches:
    """Yield ``n`` for each ``doc_id`` in each tile: the total ``copies`` of the other similar rows in that tile."""
    for batch in batches:
        counts = []
        for left, right in zip(
            _read_blocks(batch["left_rows"]), _read_blocks(batch["right_rows"])
        ):
            adjacency = _find_similar_pairs(left, right, percent) & (
                left.doc_ids[:, None] != right.doc_ids
            )
            counts.append([left.doc_ids, adjacency @ right.copies])
            if left.doc_ids[0] not in right.doc_ids:
                counts.append([right.doc_ids, left.copies @ adjacency])
        yield pa.record_batch(list(np.concatenate(counts, axis=1)), ["doc_id", "n"])


def _find_similar_pairs(left: _Block, right: _Block, percent: int) -> np.ndarray:
    """Return a mask of the pairs in a tile whose Jaccard similarity is at least ``percent`` percent.

    Intersection sizes are accumulated over slices of the common columns.
    """
    common_columns = np.intersect1d(left.columns, right.columns)
    overlap = np.zeros((len(left.doc_ids), len(right.doc_ids)))
    for start in range(0, len(common_columns), _COLUMNS_PER_SLICE):
        column_ids = common_columns[start : start + _COLUMNS_PER_SLICE]
        overlap += (
            left.dense(column_ids, weighted=True)
            @ right.dense(column_ids, weighted=False).T
        )
    return (100 + percent) * overlap >= percent * (left.sizes[:, None] + right.sizes)


def _compute_tile_links(left: _Block, right: _Block, percent: int) -> np.ndarray:
    """Return a two-row array: the tile's document IDs, and the minimum ID in each one's connected component in the tile."""
    adjacency = _find_similar_pairs(left, right, percent) | (
        left.doc_ids[:, None] == right.doc_ids
    )
    left_roots = left.doc_ids
    right_roots = right.doc_ids
    while True:
        right_roots = np.minimum(
            right_roots,
            np.where(adjacency, left_roots[:, None], right_roots).min(axis=0),
        )
        new_left_roots = np.minimum(
            left_roots,
            np.where(adjacency, right_roots, left_roots[:, None]).min(axis=1),
        )
        if np.array_equal(new_left_roots, left_roots):
            return np.concatenate(
                [[left.doc_ids, left_roots], [right.doc_ids, right_roots]], axis=1
            )
        left_roots = new_left_roots
