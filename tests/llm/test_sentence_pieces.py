import random
from array import array
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tamis.llm.piece_model import BYTE, NORMAL, PieceModel, load_piece_model
from tamis.llm.prefix_table import PrefixEncoder
from tamis.llm.sentence_pieces import encode_texts, with_decoded_text
from tests.llm.corpora import documents, edge_case_rows, rows_with_bad_ids
from tests.support import assert_same_rows, plan_of, to_tuples


@pytest.fixture(scope="module")
def model():
    return load_piece_model("piece_bpe_32k.model")


def reference_bpe_merge(text, scores):
    """Merge the highest-scoring adjacent pair, leftmost on ties, until no mergeable pair remains."""
    symbols = list(text)
    while pairs := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        index = min(pairs)[1]
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(0, 4), max_size=20
    ),
    st.lists(st.text("ab", max_size=20), max_size=3).map("é".join),
)
def test_prefix_encoder_matches_reference_bpe_with_ties_and_unreachable_pieces(
    scores, text
):
    pieces = (*(f"<0x{byte:02X}>" for byte in range(256)), *scores)
    piece_types = (BYTE,) * 256 + (NORMAL,) * len(scores)
    encoder = PrefixEncoder(
        PieceModel(pieces, tuple(scores.get(piece, 0) for piece in pieces), piece_types)
    )

    assert encoder.last_tokens(text) == [
        reference_bpe_merge(text[: end + 1], scores)[-1] for end in range(len(text))
    ]
    ids = [
        [pieces.index(token)] if token in scores else list(token.encode())
        for token in reference_bpe_merge(text, scores)
    ]
    assert array("i", encoder.packed_ids(text)).tolist() == sum(ids, [])


def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, model, sentence_piece
):
    rng = random.Random(0)
    pieces = list(model.ids_of(NORMAL))
    texts = [
        *(
            " " * n_spaces + suffix
            for n_spaces in range(70)
            for suffix in ("", "the", "\r")
        ),
        *(
            "".join(rng.choices(pieces[:3000] if seed % 2 else pieces, k=40))
            for seed in range(400)
        ),
        *(
            "▁a▁ ▁",
            "<s></s><unk><0x41>",
            "\ufeff\ufffd\U0010ffff",
            "日本語のテキスト" * 3000,
            "ab" * 50_000,
        ),
    ]
    rows = [*edge_case_rows(), *rows_with_bad_ids(), *enumerate(texts, 2000)]

    result = with_decoded_text(encode_texts(documents(spark, rows), model), model)

    encoded = [(doc_id, sentence_piece.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        result, [(doc_id, ids, sentence_piece.decode(ids)) for doc_id, ids in encoded]
    )


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model, sentence_piece):
    rng = random.Random(0)
    byte_to_id = model.byte_ids()
    edge_case_ids = [
        0,
        1,
        2,
        *sentence_piece.encode(" the  end"),
        *(byte_to_id[byte] for byte in " é▁😀".encode() + b"\xff\xed"),
    ]
    id_lists = [rng.choices(edge_case_ids, k=seed % 9) for seed in range(3000)]

    result = with_decoded_text(
        documents(spark, [(None,), *zip(id_lists)], "ids array<bigint>"),
        model,
        name="score",
    )

    expected = [(None, ""), *((ids, sentence_piece.decode(ids)) for ids in id_lists)]
    assert_same_rows(result.select("ids", "score"), expected)


def test_invalid_utf8_is_encoded_as_replacement_character(spark, model, sentence_piece):
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )

    assert to_tuples(encode_texts(docs, model)) == [
        (0, sentence_piece.encode("a\ufffdb"))
    ]
    assert "Exchange" not in plan_of(
        with_decoded_text(encode_texts(docs, model), model)
    )


@pytest.mark.parametrize("wrong", [-1, 32_000, None])
def test_decode_raises_on_out_of_vocabulary_id(spark, model, wrong):
    with pytest.raises(Exception, match="outside the model"):
        with_decoded_text(
            documents(spark, [([5, wrong],)], "ids array<int>"), model
        ).collect()


def test_load_rejects_unsupported_model_type(tmp_path):
    # A synthetic unigram model file with a character map and no pieces.
    (tmp_path / "unigram.model").write_bytes(b"\x12\x02\x18\x01\x1a\x03\x12\x01x")

    with pytest.raises(
        ValueError,
        match="not of the merge type and rewrites characters and has no piece for unknown",
    ):
        load_piece_model("unigram.model", str(tmp_path))
