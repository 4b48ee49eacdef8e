"""Test BPE models with different settings, derived from the public model, against the SentencePiece library."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tamis.llm.piece_model import BYTE, USER_DEFINED, _fields, load_piece_model
from tamis.llm.sentence_pieces import encode_texts, with_decoded_text
from tests.llm.corpora import documents
from tests.support import assert_same_rows

# Synthetic chat special tokens that overlap with each other and with regular pieces.
MARKERS = ["<|user|>", "<|user|>\n", "|><|", "▁<tool>", "theth"]
FRAGMENTS = [
    *MARKERS,
    "<|user",
    "<tool>",
    " ",
    "  ",
    "▁",
    "the",
    "e",
    "\n",
    "\t",
    "é",
    "🦤",
    "\U0010ffff",
    "<s>",
]


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def field(number, value):
    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value


def build_modified_model(
    markers=(), byte_fallback=True, squeezes_spaces=False, adds_leading_space=True
):
    model_fields = _fields(
        Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    )
    if not byte_fallback:
        model_fields = [
            (number, body)
            for number, body in model_fields
            if number != 1 or dict(_fields(body)).get(3) != BYTE
        ]
    added_pieces = [
        (1, field(1, marker.encode()) + field(3, USER_DEFINED)) for marker in markers
    ]
    settings = [
        (2, field(35, byte_fallback)),
        (3, field(3, adds_leading_space) + field(4, squeezes_spaces)),
    ]
    return b"".join(
        field(*entry) for entry in [*model_fields, *added_pieces, *settings]
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"markers": MARKERS},
        {"byte_fallback": False, "adds_leading_space": False},
        {"squeezes_spaces": True},
        {
            "markers": MARKERS,
            "byte_fallback": False,
            "squeezes_spaces": True,
            "adds_leading_space": False,
        },
    ],
    ids="+".join,
)
def test_encode_and_decode_match_sentencepiece(spark, tmp_path, settings):
    (tmp_path / "edited.model").write_bytes(
        model_bytes := build_modified_model(**settings)
    )
    model = load_piece_model("edited.model", str(tmp_path))
    reference = SentencePieceProcessor(model_proto=model_bytes)
    rng = random.Random(0)
    texts = [
        None,
        "🦤",
        "🦤" * 9000,
        "the" * 9000,
        *("".join(rng.choices(FRAGMENTS, k=n % 12)) for n in range(3000)),
    ]
    edge_case_ids = [
        0,
        1,
        2,
        *5 * [reference.piece_to_id("▁")],
        *reference.encode("".join(FRAGMENTS)),
    ]
    id_lists = [
        *reference.encode(texts[1:]),
        *(rng.choices(edge_case_ids, k=n % 7) for n in range(3000)),
    ]

    encoded_df = encode_texts(documents(spark, list(enumerate(texts))), model)
    decoded_df = with_decoded_text(
        documents(spark, list(zip(id_lists)), "ids array<int>"), model, name="decoded"
    )

    assert_same_rows(
        encoded_df,
        [(doc_id, reference.encode(text or "")) for doc_id, text in enumerate(texts)],
    )
    assert_same_rows(
        decoded_df.select("ids", "decoded"),
        [(ids, reference.decode(ids)) for ids in id_lists],
    )
