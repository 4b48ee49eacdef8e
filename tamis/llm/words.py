"""Vectorized word tokenization. Words are offsets into a shared buffer, which avoids a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamis.llm.arrays import (
    Batches,
    sizes_to_offsets,
    ranges,
    release_memory,
    mix64,
    slices_by_size,
)

# Texts are processed in blocks of this size to bound task memory and keep the arrays in the CPU cache.
BLOCK_BYTES = 1 << 19

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)

# Byte translation tables for normalizing text. Each maps its word delimiters to a space.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``block_bytes`` each, without splitting any text."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, block_bytes
    )


def iter_word_blocks(
    batches: Batches, translation_table: bytes
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    """Split batches into size-bounded blocks and yield each block with its tokenized ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"]):
            yield batch[row_slice], TokenizedTexts(
                to_utf8_bytes(batch["text"][row_slice]), translation_table
            )
    release_memory()


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each shingle of ``width`` consecutive words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    shingle_hashes = np.full(n_shingles, width, np.int64)
    for offset in range(width):
        shingle_hashes *= _ODD_MULTIPLIER
        shingle_hashes += word_hashes[offset : offset + n_shingles]
    return mix64(shingle_hashes)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[text_starts[t]]`` and has ``counts[t]``
    words, starting at word index ``bounds[t]``.
    """

    def __init__(
        self, texts: list[bytes], translation_table: bytes = CASE_SENSITIVE_TABLE
    ) -> None:
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self._in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self.starts = word_boundaries[::2] + 1
        self.ends = word_boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self._single_spaced = None

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def codes(self) -> np.ndarray:
        """Return each word's zero-based dictionary code. Codes identify distinct words only within this batch."""
        return self.dictionary_encoded().indices.to_numpy()

    def dictionary_encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary array that maps ``codes`` to word bytes."""
        offsets = sizes_to_offsets(self.ends - self.starts)
        word_bytes = self.data.translate(None, b" ")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()

    def fingerprints(
        self, word_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a 64-bit hash of the full bytes of each selected word (default: all), stable across tasks."""
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=1)

        def hash_segment(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (int64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                ^ (remaining * _ODD_MULTIPLIER)
            )

        starts = self.starts[word_indices]
        lengths = self.ends[word_indices] - self.starts[word_indices]
        hashes = hash_segment(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_segments = (lengths[long_words] - 1) >> 3
        segment_to_word = np.repeat(long_words, n_extra_segments)
        offsets = 8 * ranges(1, n_extra_segments)
        np.add.at(
            hashes,
            segment_to_word,
            hash_segment(
                starts[segment_to_word] + offsets, lengths[segment_to_word] - offsets
            ),
        )
        return hashes

    def phrases(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> pa.StringArray:
        """Return the words in each ``[start, stop)`` index range, joined by single spaces."""
        if self._single_spaced is None:
            compacted = np.frombuffer(self.data, np.uint8)[
                self._in_word | np.roll(self._in_word, 1)
            ]
            self._single_spaced = compacted.tobytes(), sizes_to_offsets(
                self.ends - self.starts + 1
            )
        buffer, offsets = self._single_spaced
        starts = offsets[start_indices]
        ends = np.maximum(offsets[stop_indices] - 1, starts)
        phrase_bytes = [
            buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.array(phrase_bytes, pa.binary()).view(pa.string())
