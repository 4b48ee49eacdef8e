import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.llm.arrays import batch_by_size, slices_by_size, merge_overlapping_spans
from tamis.llm.words import LOWERCASE_TABLE, TokenizedTexts, hash_shingles
from tests.llm.brute_force import ascii_lower, sliding_windows, words_of

TEXT_LISTS = st.lists(
    st.text("aAbé\x00😀 \t\n\x0b ", max_size=40), min_size=1, max_size=6
)


def get_equivalence_classes(values):
    first_index = {}
    return [first_index.setdefault(value, index) for index, value in enumerate(values)]


@given(TEXT_LISTS)
@settings(deadline=None)
def test_tokenization_and_hashing_match_string_reference(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts], LOWERCASE_TABLE)
    expected = [words_of(ascii_lower(text)) for text in texts]
    all_words = [word for words in expected for word in words]

    assert tokenized.phrases(
        tokenized.bounds[:-1], tokenized.bounds[1:]
    ).to_pylist() == [" ".join(words) for words in expected]
    assert (
        get_equivalence_classes(tokenized.codes())
        == get_equivalence_classes(tokenized.fingerprints())
        == get_equivalence_classes(all_words)
    )
    assert get_equivalence_classes(
        hash_shingles(tokenized.fingerprints(), 2)
    ) == get_equivalence_classes(sliding_windows(all_words, 2))


def test_fingerprint_depends_on_every_byte_and_ignores_adjacent_words():
    variants = [
        b"x" * position + b"y" + b"x" * (99 - position) for position in range(100)
    ]

    fingerprints = TokenizedTexts(variants).fingerprints()

    assert len(set(fingerprints)) == 100
    assert (
        fingerprints[37]
        == TokenizedTexts([b"before " + variants[37] + b"\nafter"]).fingerprints()[1]
    )


def test_merges_overlapping_spans_but_not_adjacent_spans():
    starts, ends = merge_overlapping_spans(
        np.array([0, 1, 2, 9, 20]), np.array([9, 3, 5, 12, 21])
    )

    assert list(zip(starts, ends)) == [(0, 9), (9, 12), (20, 21)]


def test_batching_by_size_preserves_all_items():
    assert list(slices_by_size(np.array([2, 2, 9, 1, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(batch_by_size([2, 2, 9, 1], int, 4)) == [[2, 2], [9], [1]]
