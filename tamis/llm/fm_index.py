"""A bidirectional FM-index (Lam et al., 2009) for enumerating the phrases in a sequence of word ids.

The index consists of the Burrows-Wheeler transforms (BWTs) of the sequence and of its reverse. A phrase corresponds to
a row interval in each BWT, whose size is the phrase count. The ids in one BWT's interval are the phrase's extensions on
one side, and they determine the intervals of the extended phrases in both. The sequence itself is not stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tamis.llm.arrays import sizes_to_offsets, ranges, runs
from tamis.llm.suffix_array import build_suffix_array

# Phrases never span this id. Every sequence starts and ends with it.
SEPARATOR_ID = 0
LEFT, RIGHT = range(2)
_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1


class PhraseBatch(NamedTuple):
    """Equal-length phrases: ``words[position, phrase]``, interval starts ``rows[side, phrase]``, and ``counts``."""

    words: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def chosen(self, mask: np.ndarray) -> PhraseBatch:
        """Return the phrases selected by a boolean mask."""
        return PhraseBatch(*(values.compress(mask, axis=-1) for values in self))


def compute_bidirectional_bwt(sequence: np.ndarray) -> list[np.ndarray]:
    """Return the BWTs of the sequence and of its reverse, indexed by ``LEFT`` and ``RIGHT``."""

    def compute_bwt(ids: np.ndarray) -> np.ndarray:
        # Unique separator keys stop suffix comparisons at a separator, so duplicate texts add no sorting rounds.
        separator_positions = np.flatnonzero(ids == SEPARATOR_ID)
        keys = ids.astype(np.int64) + len(separator_positions)
        keys[separator_positions[::-1]] = np.arange(len(separator_positions))
        return ids[build_suffix_array(keys) - 1]

    return [compute_bwt(sequence), compute_bwt(sequence[::-1])]


class FmIndex:
    """An index over the output of ``compute_bidirectional_bwt`` that supports batched phrase extension."""

    def __init__(self, bwts: list[np.ndarray]) -> None:
        self._n_occurrences = np.bincount(bwts[LEFT])
        self._first_column = np.sort(bwts[LEFT])
        self._last_to_first = [_last_to_first(bwt) for bwt in bwts]

    def single_words(self) -> PhraseBatch:
        """Return all single-word phrases."""
        ids = np.flatnonzero(self._n_occurrences)[1:]
        first_rows = sizes_to_offsets(self._n_occurrences)[ids]
        return PhraseBatch(
            ids[None].astype(np.int32),
            np.stack([first_rows, first_rows]),
            self._n_occurrences[ids],
        )

    def extensions(self, phrases: PhraseBatch, side: int) -> PhraseBatch:
        """Return all phrases in the sequence that extend one of ``phrases`` by one word on ``side``."""
        phrase_indices = np.repeat(np.arange(len(phrases.counts)), phrases.counts)
        target_rows = self._last_to_first[side][
            ranges(phrases.rows[side], phrases.counts)
        ]
        target_rows = np.sort(phrase_indices << _ROW_BITS | target_rows) & _ROW_MASK
        neighbour_ids = self._first_column[target_rows]
        starts, counts = runs(phrase_indices, neighbour_ids)
        parents = phrase_indices[starts]
        added_ids = neighbour_ids[starts]
        # In the opposite BWT, a phrase's interval is partitioned among its extensions in word id order.
        opposite_rows = (
            phrases.rows[1 - side] - sizes_to_offsets(phrases.counts)[:-1]
        )[parents] + starts
        side_order = slice(None, None, 1 if side == LEFT else -1)
        words = [added_ids, phrases.words.take(parents, axis=1)]
        rows = [target_rows[starts], opposite_rows]
        return PhraseBatch(
            np.vstack(words[side_order]), np.stack(rows[side_order]), counts
        ).chosen(added_ids != SEPARATOR_ID)

    def phrases(
        self, max_words: int, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[PhraseBatch]:
        """Yield one batch of phrases per length, up to ``max_words``.

        A phrase is kept only if its ``words``, and those of all its subphrases, satisfy ``predicate``. A multi-word
        phrase must therefore be both the left extension of one retained phrase and the right extension of another.
        Both extensions produce the same interval.
        """
        batch = self.single_words()
        for n_words in range(1, max_words + 1):
            if n_words > 1:
                is_right_extension = np.zeros(len(self._first_column), bool)
                is_right_extension[self.extensions(batch, RIGHT).rows[LEFT]] = True
                batch = self.extensions(batch, LEFT)
                batch = batch.chosen(is_right_extension[batch.rows[LEFT]])
            batch = batch.chosen(predicate(batch.words))
            yield batch


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Compute the LF mapping: for each row, the number of smaller ids plus the row's rank among equal ids."""
    rows = np.arange(len(bwt))
    mapping = np.empty(len(bwt), np.uint32)
    mapping[np.sort(bwt.astype(np.int64) << _ROW_BITS | rows) & _ROW_MASK] = rows
    return mapping
