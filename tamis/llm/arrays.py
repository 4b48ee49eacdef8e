"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

# Multipliers from the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a bijection with full avalanche."""
    mixed = values.view(np.uint64)
    mixed = mixed ^ (mixed >> np.uint64(30))
    for multiplier, shift in zip(_HASH_MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(shift)
    return mixed.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of positions where any key differs from its previous value. The first position is always true."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(is_run_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def is_duplicate_key(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once. The input must be sorted."""
    is_start = is_run_start(sorted_keys)
    return ~(is_start & np.roll(is_start, -1))


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, which must be sorted by start. Adjacent spans are not merged."""
    running_max_end = np.maximum.accumulate(ends)
    is_start = starts >= np.roll(running_max_end, 1)
    is_start[:1] = True
    return starts[is_start], running_max_end[np.roll(is_start, -1)]


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def build_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def build_span_list_array(
    sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array of ``struct<start, end>`` with the given list sizes."""
    return build_list_array(
        sizes, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def unpacked(binary_column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column into one flat NumPy array of ``dtype``."""
    return np.frombuffer(b"".join(binary_column.to_pylist()), dtype)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused and would otherwise retain peak memory while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
