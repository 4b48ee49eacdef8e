"""Load the vocabulary and settings of a SentencePiece model from its ``.model`` file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_ESCAPES_SPACES = 5
_BPE_MODEL_TYPE = 2
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by id. ``SPACE_MARK`` is replaced with a plain space."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_leading_space: bool = True
    unknown_surface: str = " ⁇ "
    squeezes_spaces: bool = False

    def ids_of(self, *kinds: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece types."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] in kinds
        }

    def byte_ids(self) -> list[int]:
        """Return the ids for bytes 0 to 255, or an empty list if the model has no byte fallback."""
        ids = self.ids_of(BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)] if ids else []


def load_piece_model(file_name: str, folder: str | None = None) -> PieceModel:
    """Load a model from ``folder``, which defaults to ``$TOKENIZER_DIR``. Only the driver needs access to the file.

    The model must be a BPE model that normalizes no characters other than spaces. Any other model raises
    ``ValueError``, since its token ids would differ from those of the SentencePiece library.
    """
    content = Path(
        os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, file_name
    ).read_bytes()
    fields = list(_fields(content))
    entries = [
        dict(_fields(payload))
        for field_number, payload in fields
        if field_number == _PIECES
    ]
    # An embedded message may be split into several parts, with later values overriding earlier ones.
    trainer, normalizer, denormalizer = (
        dict(
            _fields(
                b"".join(
                    payload
                    for field_number, payload in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
    error_conditions = {
        "is not of the merge type": trainer.get(_ALGORITHM) != _BPE_MODEL_TYPE,
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "marks spaces in another way": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPES_SPACES, True),
        "has unused pieces": UNUSED in kinds,
        "has no piece for unknown text": UNKNOWN not in kinds,
    }
    if errors := [error for error, applies in error_conditions.items() if applies]:
        raise ValueError(f"The model {file_name} {' and '.join(errors)}.")
    return PieceModel(
        tuple(entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries),
        tuple(struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries),
        kinds,
        bool(normalizer.get(_ADDS_SPACE, True)),
        trainer.get(_UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()).decode(),
        bool(normalizer.get(_SQUEEZES_SPACES, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            (_WIRE_TYPE_WIDTHS[wire_type], offset)
            if wire_type in _WIRE_TYPE_WIDTHS
            else _read_varint(message, offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
