"""Find all runs (maximal periodic substrings) in integer sequences by recursive frequency splitting and a lag scan.

A run spans at least two periods, so each of its symbols occurs in it at least twice. A symbol that is unique within a
segment cannot be part of a run, so the segment is split there. Splitting can make more symbols unique within the
subsegments, so it repeats until convergence. Typical prose is eliminated in a few iterations, and only the remaining
segments are scanned.

Processing is vectorized across all segments of a block. Worst-case complexity is O(n log^2 n) for ``n`` symbols.
"""

from __future__ import annotations

import numpy as np

from tamis.llm.arrays import sizes_to_offsets, is_run_start, ranges, slices_by_size

_FIRST_REACH, _REACH_GROWTH = 32, 8
_PROBES_AT_ONCE = 1 << 19


def find_maximal_runs(
    symbols: np.ndarray, bounds: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the starts, lengths and smallest periods of the runs in the sequences delimited by ``bounds``.

    A run spans at least ``min_length`` symbols and two periods, and cannot be extended in either direction. Results
    are sorted by start, then period.
    """
    starts, ends = find_stable_segments(symbols, bounds, min_length)
    runs = _scan_lags(symbols, starts, ends - starts, min_length)
    # Deduplicate: the scan reports a run at every multiple of its period that fits into it twice.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, is_run_start(runs[0], runs[1])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def find_stable_segments(
    symbols: np.ndarray, bounds: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the starts and ends of the maximal segments of at least ``min_length`` in which every symbol repeats.

    Each new segment is searched in a window at both ends, which grows only if it contains no unique symbol. This keeps
    the cost of a split proportional to its smaller part, even if a long segment loses only a symbol or two per
    iteration.
    """
    prev_pos, next_pos = _find_prev_next_occurrences(symbols)
    pending = np.stack([bounds[:-1], bounds[1:], np.diff(bounds)])
    stable = [np.empty((2, 0), np.int64)]
    while (pending := pending[:, pending[1] - pending[0] >= min_length]).size:
        starts, ends, window = pending
        n_scanned = np.minimum(ends - starts, 2 * window)
        segment_idx = np.repeat(np.arange(len(starts)), n_scanned)
        offset = ranges(0, n_scanned)
        positions = offset + np.where(
            offset < window[segment_idx],
            starts[segment_idx],
            (ends - n_scanned)[segment_idx],
        )
        is_unique = (prev_pos[positions] < starts[segment_idx]) & (
            next_pos[positions] >= ends[segment_idx]
        )

        split_points = positions[is_unique]
        is_split = np.bincount(segment_idx[is_unique], minlength=len(starts)) > 0
        is_fully_scanned = n_scanned == ends - starts
        stable.append(pending[:2, ~is_split & is_fully_scanned])
        to_rescan = pending[:, ~is_split & ~is_fully_scanned] * [
            [1],
            [1],
            [_REACH_GROWTH],
        ]
        subsegments = np.sort(np.append(starts[is_split], split_points + 1)), np.sort(
            np.append(split_points, ends[is_split])
        )
        pending = np.hstack(
            [
                to_rescan,
                np.stack([*subsegments, np.full(len(subsegments[0]), _FIRST_REACH)]),
            ]
        )
    return np.hstack(stable)


def _find_prev_next_occurrences(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each symbol's previous and next occurrence, or -1 and ``len(symbols)`` if there is none."""
    size = len(symbols)
    sorted_symbols, positions = np.divmod(
        np.sort(symbols.astype(np.int64) * size + np.arange(size)), max(size, 1)
    )
    repeat_idx = np.flatnonzero(~is_run_start(sorted_symbols))
    prev_pos = np.full(size, -1)
    next_pos = np.full(size, size)
    prev_pos[positions[repeat_idx]], next_pos[positions[repeat_idx - 1]] = (
        positions[repeat_idx - 1],
        positions[repeat_idx],
    )
    return prev_pos, next_pos


def _scan_lags(
    symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the start, length and lag of each maximal substring that matches itself at a lag of up to half its length.

    Such a substring matches at ``lag`` or more consecutive positions, so probing every ``lag`` positions finds it.
    """
    # Concatenate the segments, separated by unique sentinels that never match.
    offsets = sizes_to_offsets(sizes + 1) + 1
    packed = np.arange(offsets[-1]) + symbols.max(initial=0) + 1
    packed[ranges(offsets[:-1], sizes)] = symbols[ranges(starts, sizes)]
    ids_by_level = _compute_block_ids(packed)

    segments = np.repeat(np.arange(len(sizes)), sizes // 2)
    lags = ranges(1, sizes // 2)
    n_probes = sizes[segments] // lags - 1
    runs = [np.empty((3, 0), np.int64)]
    for batch in slices_by_size(n_probes, _PROBES_AT_ONCE):
        segment = np.repeat(segments[batch], n_probes[batch])
        lag = np.repeat(lags[batch], n_probes[batch])
        probe = offsets[segment] + lag * ranges(1, n_probes[batch]) - 1
        hits = np.flatnonzero(packed[probe] == packed[probe + lag])
        segment = segment[hits]
        lag = lag[hits]
        probe = probe[hits]
        match_start, match_end = _extend_match(ids_by_level, probe, lag)
        length = match_end + lag - match_start
        is_new_run = (probe - match_start < lag) & (
            length >= np.maximum(min_length, 2 * lag)
        )
        runs.append(
            np.stack([match_start - offsets[segment] + starts[segment], length, lag])[
                :, is_new_run
            ]
        )
    return np.hstack(runs)


def _compute_block_ids(symbols: np.ndarray) -> list[np.ndarray]:
    """Assign ids to the blocks of 1, 2, 4... symbols at each position by prefix doubling, until no block repeats.

    Equal blocks get equal ids.
    """
    ids_by_level, keys = [], symbols
    while True:
        unique_keys, block_ids = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(keys):
            return ids_by_level
        keys = block_ids * len(block_ids) + np.roll(
            block_ids, -(1 << len(ids_by_level))
        )
        ids_by_level.append(block_ids.astype(np.int32))


def _extend_match(
    ids_by_level: list[np.ndarray], probe: np.ndarray, lag: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range around each ``probe`` whose symbols repeat ``lag`` positions later, using binary lifting."""
    start, end = probe.copy(), probe.copy()
    for level, block_ids in reversed(list(enumerate(ids_by_level))):
        end += (block_ids[end] == block_ids[end + lag]) * (1 << level)
        candidate_start = np.maximum(start - (1 << level), 0)
        start = np.where(
            block_ids[candidate_start] == block_ids[candidate_start + lag],
            candidate_start,
            start,
        )
    return start, end
