"""Build subtrees of a sparse word-level suffix tree and find the repeats represented by their deep nodes.

Suffixes are sampled by minimizer: each window of ``min_words`` words selects the suffix whose head (its first few
words) has the smallest fingerprint. Identical windows select the same offset, so every occurrence of a long repeat has
a leaf at the same offset within the repeat (Grabowski and Raniszewski, 2015). Each leaf is truncated at the end of the
last window that selected it and stores the left context back to the first, which is enough to check those windows.
"""

from __future__ import annotations

import numpy as np

from tamis.llm.arrays import is_duplicate_key, runs
from tamis.llm.words import TokenizedTexts

_POSITION_MASK = np.int64(0xFFFFFFFF)


def get_head_length(min_words: int) -> int:
    """Return the head length in words. Longer heads match by chance less often; shorter ones give a sparser sample."""
    return (min_words + 2) // 3


def sample_suffixes(
    words: TokenizedTexts, head_hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start of each sampled suffix, and the start and end of the range of windows that selected it.

    ``head_hashes`` holds the fingerprint of the head starting at each word. Ties within a window go to the leftmost head.
    """
    rolling_min = (head_hashes & ~_POSITION_MASK) | np.arange(len(head_hashes))
    heads_per_window = min_words - get_head_length(min_words) + 1
    width = 1
    while width < heads_per_window:
        step = min(width, heads_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    window_starts = words.window_starts(min_words)
    minimizers = rolling_min[window_starts] & _POSITION_MASK
    run_starts, n_windows = runs(minimizers)
    return (
        minimizers[run_starts],
        window_starts[run_starts],
        window_starts[run_starts] + n_windows - 1 + min_words,
    )


class Subtree:
    """A compacted trie of word sequences, stored as its sorted leaves and the branching depth between adjacent leaves."""

    def __init__(self, sequences: list[bytes], backwards: bool = False) -> None:
        words = TokenizedTexts(sequences)
        height = int(words.counts.max()) + 1
        paths = np.zeros((len(sequences), height), np.int32)
        if backwards:
            paths[:, ::-1][np.arange(height) >= height - words.counts[:, None]] = (
                words.codes() + 1
            )
        else:
            paths[np.arange(height) < words.counts[:, None]] = words.codes() + 1
        self._leaves = np.argsort(paths.view(f"S{paths.strides[0]}").ravel())
        paths = paths[self._leaves]
        is_branch = (paths[1:] != paths[:-1]) | (paths[1:] == 0)
        self._branch_depths = np.append(-1, is_branch.argmax(axis=1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the ID of each sequence's shallowest node at ``depth`` or deeper. A shared ID is an internal node."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = np.cumsum(self._branch_depths < depth)
        return node_ids


def compute_repeat_extents(
    suffixes: list[bytes], left_contexts: list[bytes], min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute how far repeats of at least ``min_words`` words extend to the left and right of each suffix's start.

    The common prefix length of the leaves under an internal node equals the node's depth. The repeat is then extended
    to the left: it reaches ``min_words`` for the leaves that also share a sufficiently deep node in the trie of reversed
    left contexts. Both extents are 0 for a suffix that is not part of such a repeat.
    """
    suffix_trie = Subtree(suffixes)
    context_trie = Subtree(left_contexts, backwards=True)
    left, right = np.zeros((2, len(suffixes)), np.int64)
    for depth in range(get_head_length(min_words), min_words + 1):
        node_pair_keys = suffix_trie.nodes_at(depth) * (
            len(suffixes) + 1
        ) + context_trie.nodes_at(min_words - depth)
        order = np.argsort(node_pair_keys)
        repeat_idx = order[is_duplicate_key(node_pair_keys[order])]
        left[repeat_idx] = np.maximum(left[repeat_idx], min_words - depth)
        right[repeat_idx] = depth
    return left, right
