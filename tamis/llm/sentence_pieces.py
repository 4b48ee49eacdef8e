"""Encode a corpus to SentencePiece token ids and decode ids to text, matching the SentencePiece library's output.

The fixed-size model is serialized with the tasks, and no shuffle is required. Each task splits its texts at boundaries
that no piece can span, then encodes each distinct segment with ``prefix_table``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tamis.functions.names import column
from tamis.llm.arrays import (
    Batches,
    build_list_array,
    sizes_to_offsets,
    ranges,
    release_memory,
    slices_by_size,
)
from tamis.llm.corpus import select_keyed_texts, limit_arrow_batch_size
from tamis.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tamis.llm.prefix_table import PrefixEncoder
from tamis.llm.words import block_slices, to_utf8_bytes

_BLOCK_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 20
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row of ``docs``, without BOS or EOS tokens.

    Null or empty text has no tokens. Literal control pieces such as ``<s>`` are encoded as ordinary text, and invalid
    UTF-8 bytes are treated as U+FFFD. Merges with equal scores are applied leftmost first. Rows are encoded
    independently, so null and duplicate document ids are allowed. Other columns are ignored, and empty input returns
    no rows.

    Text that matches a user-defined piece, such as a chat marker, is always encoded as that piece. If the model has no
    byte fallback, consecutive out-of-vocabulary characters produce a single unknown id.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_encode_batches, model=model), "doc_id bigint, ids array<int>"
    )


def with_decoded_text(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", name: str = "text"
) -> DataFrame:
    """Add or replace the column ``name`` with the text decoded from the token ids in ``ids_col``.

    Control ids produce no text, the unknown id decodes to the model's placeholder, and each invalid UTF-8 byte decodes
    to U+FFFD. A null or empty array decodes to an empty string. A null or out-of-range id fails the job.
    """

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for batch in batches:
            blocks = slices_by_size(_list_lengths(batch), _IDS_PER_BATCH)
            yield pa.concat_arrays([decoder.texts(batch[block]) for block in blocks])

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(name, decode_ids(column(ids_col).cast("array<int>")))


def _encode_batches(batches: Batches, model: PieceModel) -> Batches:
    encoder = PrefixEncoder(model)
    split_table = _build_split_table(model)
    unknown_id = None if model.byte_ids() else model.kinds.index(UNKNOWN)
    for batch in batches:
        for block in block_slices(batch["text"], _BLOCK_BYTES):
            texts = [
                _normalize_spaces(text, model)
                for text in to_utf8_bytes(batch["text"][block])
            ]
            segments, bounds = _split_into_segments(texts, split_table)
            packed = list(
                map(
                    encoder.packed_ids,
                    segments.dictionary.to_numpy(zero_copy_only=False),
                )
            )
            ids = np.frombuffer(b"".join(packed), np.int32)
            n_ids = np.fromiter(map(len, packed), np.int64) // ids.itemsize
            dict_indices = segments.indices.to_numpy()
            token_ids = ids[
                ranges(sizes_to_offsets(n_ids)[dict_indices], n_ids[dict_indices])
            ]
            bounds = sizes_to_offsets(n_ids[dict_indices])[bounds]
            if unknown_id is not None:
                token_ids, bounds = _collapse_repeated_id(token_ids, bounds, unknown_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block],
                    "ids": build_list_array(np.diff(bounds), token_ids),
                }
            )
    release_memory()


def _normalize_spaces(text: bytes, model: PieceModel) -> bytes:
    """Apply the model's space normalization. A literal ``SPACE_MARK`` becomes a space, stripped only if trailing."""
    if model.squeezes_spaces:
        text = b" ".join(filter(None, text.split(b" ")))
    text = text and b" " * model.adds_leading_space + text.replace(
        SPACE_MARK.encode(), b" "
    )
    return text.rstrip(b" ") if model.squeezes_spaces else text


def _collapse_repeated_id(
    ids: np.ndarray, bounds: np.ndarray, target_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``target_id`` within each text, and return the updated ids and ``bounds``."""
    duplicate_idx = np.setdiff1d(
        np.flatnonzero((ids[1:] == target_id) & (ids[:-1] == target_id)) + 1, bounds
    )
    return np.delete(ids, duplicate_idx), bounds - np.searchsorted(
        duplicate_idx, bounds
    )


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split, indexed by the pair as a big-endian integer.

    A pair is safe to split if its second byte starts a character and no piece contains the pair.
    """
    split_table = np.ones((256, 256), bool)
    split_table[:, 0x80:0xC0] = False
    # 0xFF is a safe separator because it never occurs in UTF-8.
    piece_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in model.ids_of(NORMAL, USER_DEFINED)),
        np.uint8,
    )
    split_table[piece_bytes[:-1], piece_bytes[1:]] = False
    return split_table.ravel()


def _split_into_segments(
    texts: list[bytes], split_table: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split where no token can span. Return the dictionary-encoded segments and each text's first segment index."""
    data = b"".join([*texts, b" "])
    text_starts = sizes_to_offsets([len(text) for text in texts])
    is_boundary = np.append(
        True, split_table.take(np.ndarray(len(data) - 1, ">u2", data, strides=1))
    )
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return segments.dictionary_encode(), np.searchsorted(offsets, text_starts)


def _list_lengths(id_lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy()


class _Decoder:
    """Vectorized decoder that stores three surface forms per id: default, start of text, and after a control id."""

    def __init__(self, model: PieceModel) -> None:
        special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
        default = [
            special_surfaces.get(kind, piece).encode()
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        for byte, piece_id in enumerate(model.byte_ids()):
            default[piece_id] = bytes([byte])
        dummy_prefix = b" " * (model.adds_leading_space or model.squeezes_spaces)
        text_kinds = (NORMAL, USER_DEFINED)
        at_start = [
            text.removeprefix(dummy_prefix) if kind in text_kinds else text
            for text, kind in zip(default, model.kinds)
        ]
        after_control = [
            "\ufffd".encode() if b"\x80" <= text < b"\xc0" else text for text in default
        ]
        self._surfaces = pa.array([*default, *at_start, *after_control], pa.binary())
        self._is_control = np.array(model.kinds) == CONTROL
        self._squeezed_id = (
            model.ids_of(*text_kinds).get(" ") if model.squeezes_spaces else None
        )

    def texts(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        n_pieces = len(self._is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < n_pieces:
            raise ValueError(f"An id is null or outside the model's {n_pieces} pieces.")
        emitted_idx = np.flatnonzero(~self._is_silent(ids, _list_lengths(id_lists)))
        bounds = np.searchsorted(emitted_idx, sizes_to_offsets(_list_lengths(id_lists)))
        variant = 2 * (np.diff(emitted_idx, prepend=-1) > 1)
        variant[bounds[bounds < len(emitted_idx)]] = 1
        surfaces = self._surfaces.take(ids[emitted_idx] + n_pieces * variant)
        joined = pc.binary_join(build_list_array(np.diff(bounds), surfaces), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    text.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                    for text in to_utf8_bytes(joined)
                ]
            )

    def _is_silent(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Flag the ids that produce no text: control ids, and leading space tokens if the model collapses spaces."""
        is_control = self._is_control[ids]
        if self._squeezed_id is None:
            return is_control
        content_cumsum = sizes_to_offsets(
            (~is_control & (ids != self._squeezed_id)).astype(np.int64)
        )
        return is_control | (
            content_cumsum[1:]
            == np.repeat(content_cumsum[sizes_to_offsets(lengths)[:-1]], lengths)
        )
