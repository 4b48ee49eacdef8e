"""Single-pass byte-pair encoding (BPE) that does not apply merges to the input text.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*, meaning that encoding
the pair's concatenated text yields the same two tokens. Therefore, exactly one of the pieces that end a prefix is
compatible with the last token before it. An Aho-Corasick automaton enumerates the candidates, a dynamic programming
table stores the compatible one, and the ids are recovered by backtracking (van Antwerpen and Neubeck, 2024). Runtime is
linear in the text length, even for text without spaces.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

from tamis.llm.piece_model import NORMAL, UNKNOWN, USER_DEFINED, PieceModel

_NO_MERGE_RANK = math.inf
_MAX_CACHE_SIZE = 1 << 18


class _MergeStep(NamedTuple):
    """One step in a token's merge sequence: the rank of the next merge, and the first and last symbols before it."""

    rank: float
    first: str
    last: str


def _build_automaton(pieces: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for piece in pieces:
        automaton.add_word(piece, piece)
    automaton.make_automaton()
    return automaton


class PrefixEncoder:
    """Per-task BPE encoder. Its LRU caches are bounded and do not affect results."""

    def __init__(self, model: PieceModel) -> None:
        self._ids = model.ids_of(NORMAL)
        self._byte_ids = model.byte_ids()
        self._ranks = {
            piece: -model.scores[piece_id]
            for piece, piece_id in self._ids.items()
            if len(piece) > 1
        }
        self._marker_ids = model.ids_of(USER_DEFINED)
        self._unknown_ids = list(model.ids_of(UNKNOWN).values())
        self._automaton, self._markers = _build_automaton(
            self._ranks
        ), _build_automaton(self._marker_ids)
        self.packed_ids = lru_cache(_MAX_CACHE_SIZE)(self.packed_ids)
        self.are_compatible = lru_cache(_MAX_CACHE_SIZE)(self.are_compatible)
        self._steps = lru_cache(_MAX_CACHE_SIZE)(self._steps)

    def packed_ids(self, text: str) -> bytes:
        """Encode ``text`` as packed 32-bit token ids. Markers (user-defined pieces) are never merged."""
        parts, start = [], 0
        for marker_start, marker in self._markers_in(text) if self._marker_ids else ():
            parts += [
                self._merged_ids(text[start:marker_start]),
                array("i", [self._marker_ids[marker]]),
            ]
            start = marker_start + len(marker)
        return b"".join([*parts, self._merged_ids(text[start:])])

    def _markers_in(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield the start offset and text of each marker, resolving overlaps by leftmost-longest match."""
        longest_by_start = {
            end + 1 - len(marker): marker for end, marker in self._markers.iter(text)
        }
        prev_end = 0
        for start, marker in sorted(longest_by_start.items()):
            if start >= prev_end:
                yield start, marker
                prev_end = start + len(marker)

    def _merged_ids(self, text: str) -> array:
        """Encode marker-free text. Out-of-vocabulary characters use byte fallback if available, else the unknown id."""
        last_tokens = self.last_tokens(text)
        ids = array("i")
        end = len(text)
        while end:
            token = last_tokens[end - 1]
            if token in self._ids:
                ids.append(self._ids[token])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(token.encode()))
            else:
                ids.extend(self._unknown_ids)
            end -= len(token)
        ids.reverse()
        return ids

    def last_tokens(self, text: str) -> list[str]:
        """Return the last token of each prefix's encoding, or its last character if no longer piece is compatible."""
        table = list(text)
        resolved_end = -1
        are_compatible = self.are_compatible
        for end, piece in self._automaton.iter(text) if self._ranks else ():
            if end != resolved_end:
                prev_end = end - len(piece)
                if are_compatible(table[prev_end] if prev_end >= 0 else "", piece):
                    table[end], resolved_end = piece, end
        return table

    def are_compatible(self, left: str, right: str) -> bool:
        """Return whether ``right`` can follow the token ``left``, or start a text if ``left`` is empty.

        Replays the merges of both tokens in rank order, breaking ties leftmost first. The tokens are compatible unless
        a merge across their boundary would be applied.
        """
        right_steps = self._steps(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps = self._steps(left)
        left_idx = 0
        right_idx = 0
        while True:
            left_step = left_steps[left_idx]
            right_step = right_steps[right_idx]
            boundary_rank = self._ranks.get(
                left_step.last + right_step.first, _NO_MERGE_RANK
            )
            if boundary_rank < left_step.rank and boundary_rank <= right_step.rank:
                return False
            if left_step.rank == right_step.rank == _NO_MERGE_RANK:
                return True
            if left_step.rank <= right_step.rank:
                left_idx += 1
            else:
                right_idx += 1

    def _steps(self, token: str) -> list[_MergeStep]:
        """Return the merge steps that build ``token`` from its characters, or an empty list if it is unreachable."""
        symbols, steps = list(token), []
        while True:
            merges = (
                (self._ranks.get(left + right, _NO_MERGE_RANK), i)
                for i, (left, right) in enumerate(pairwise(symbols))
            )
            rank, i = min(merges, default=(_NO_MERGE_RANK, 0))
            steps.append(_MergeStep(rank, symbols[0], symbols[-1]))
            if rank == _NO_MERGE_RANK:
                return steps if len(symbols) == 1 else []
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
