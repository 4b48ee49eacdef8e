"""Build suffix arrays and longest common prefix (LCP) arrays for integer sequences, using linear memory.

The sequence must end with a sentinel that is smaller than every other symbol.
"""

from __future__ import annotations

import numpy as np

from tamis.llm.arrays import is_duplicate_key, is_run_start

_COMPARISONS_PER_BATCH = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Uses prefix doubling and re-sorts only tied suffixes."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    positions = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    depth = 1
    while len(positions):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        suffix_array[positions] = suffixes
        rank[suffixes] = np.maximum.accumulate(positions * is_run_start(keys))
        tied = np.flatnonzero(is_duplicate_key(keys))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length between each suffix in ``suffix_array`` and its predecessor.

    Only irreducible pairs (adjacent suffixes preceded by different symbols) are compared. Any other match is a suffix of
    the match one position earlier and has the same end (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    irreducible = np.flatnonzero(is_run_start(symbols[suffix_array - 1]))[1:]
    suffixes = suffix_array[irreducible]
    predecessors = suffix_array[irreducible - 1]
    ends = np.arange(len(symbols))
    ends[suffixes] += _compute_match_lengths(symbols, suffixes, predecessors)
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of the repeated substrings not contained in a longer repeat.

    The length of the longest repeat at a position is the depth of the innermost LCP interval containing its suffix. The
    repeat is maximal unless the one starting a position earlier extends just as far.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, starts + repeat_lengths[starts]


def _compute_match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of distinct positions. The stride grows as fewer pairs remain."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active, stride = np.flatnonzero(lengths), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        next_symbols = [
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        ]
        mismatches = next_symbols[0] != next_symbols[1]
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = max(1, min(2 * stride, _COMPARISONS_PER_BATCH // max(len(active), 1)))
    return lengths
