import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.llm import phrase_index
from tamis.llm.collocations import mine_collocations, score_phrases
from tamis.llm.fm_index import (
    SEPARATOR_ID,
    LEFT,
    RIGHT,
    FmIndex,
    compute_bidirectional_bwt,
)
from tamis.llm.phrase_index import build_phrase_index, find_frequent_phrases
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, rows_with_bad_ids
from tests.support import assert_same_rows, create_df

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def counted(phrases):
    return dict(zip(map(tuple, phrases.words.T.tolist()), phrases.counts.tolist()))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.lists(st.sampled_from([LEFT, RIGHT]), min_size=5, max_size=5),
)
def test_counts_all_phrases_for_any_extension_order(ids, sides):
    index = FmIndex(
        compute_bidirectional_bwt(
            np.array([SEPARATOR_ID, *ids, SEPARATOR_ID], np.int32)
        )
    )
    phrases = index.single_words()

    for width, side in enumerate(sides, 1):
        assert counted(phrases) == Counter(
            ngram
            for ngram in brute_force.sliding_windows(ids, width)
            if SEPARATOR_ID not in ngram
        )
        phrases = index.extensions(phrases, side)


def test_prunes_phrases_with_rejected_prefix_or_suffix():
    index = FmIndex(
        compute_bidirectional_bwt(
            np.array([SEPARATOR_ID, 1, 2, 3, 4, 5, 6, SEPARATOR_ID], np.int32)
        )
    )

    phrases_by_length = index.phrases(
        4, lambda words: ~((len(words) == 2) & (words[0] == 3))
    )

    assert [set(counted(phrases)) for phrases in phrases_by_length][2:] == [
        {(1, 2, 3), (4, 5, 6)},
        set(),
    ]


def make_phrase_rows():
    """Return small-vocabulary synthetic texts with fixed phrases, punctuation and several languages, plus edge cases."""
    rng = random.Random(0)
    fragments = [
        *"a b c É é 😀 ￮ . , ?".split(),
        "\n",
        "\t",
        "New York",
        "one Two three four five six",
        "b\x0bc",
        "a\xa0b",
    ]
    rows = (
        [(seed, " ".join(rng.choices(fragments, k=60))) for seed in range(150)]
        + edge_case_rows()
        + rows_with_bad_ids()
    )
    return [(*row, rng.choice(["en", "en", "fr", "und", None, ""])) for row in rows]


def corpus(spark):
    return documents(
        spark, make_phrase_rows(), "doc_id bigint, text string, lang string"
    )


@pytest.mark.parametrize("max_slots", [1, phrase_index.MAX_FILTER_SLOTS])
def test_counts_are_exact_across_shards_regardless_of_filter_saturation(
    spark, monkeypatch, max_slots
):
    monkeypatch.setattr(phrase_index, "MAX_FILTER_SLOTS", max_slots)
    counts = brute_force.phrase_counts(
        [(lang, text) for _, text, lang in make_phrase_rows()], 4
    )

    index = build_phrase_index(corpus(spark), shard_bytes=1000)

    assert index.count() > 30
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
        if count >= 6
    ]
    assert_same_rows(find_frequent_phrases(index, 6, 4), expected)


@pytest.mark.parametrize("parameters", [(3, 5, 100, 40), (2, 3, 60, 10_000)])
def test_ranking_matches_brute_force(spark, parameters):
    expected = brute_force.collocations(
        [(lang, text) for _, text, lang in make_phrase_rows()], *parameters
    )

    assert_same_rows(
        mine_collocations(corpus(spark), *parameters).drop(
            "left_extension", "right_extension"
        ),
        expected,
    )


def test_scoring_is_exact_beyond_64_bits_and_reports_extensions(spark):
    total = 10**15 + 7
    n_prefix = 10**13 + 1
    n_suffix = 3 * 10**12 + 1
    n_phrase = 10**12 + 3
    rows = [
        ("", 0, total),
        ("a", 1, n_prefix),
        ("b", 1, n_suffix),
        ("a b", 2, n_phrase),
        ("b b", 2, 5),
        ("a b b", 3, 5),
    ]

    scored_df = score_phrases(
        create_df(spark, COUNTS_SCHEMA, [("en", *row) for row in rows])
    )

    assert_same_rows(
        scored_df.select("phrase", "score", "left_extension", "right_extension"),
        [
            (
                "a b",
                1000 * n_phrase * total // (n_prefix * n_suffix),
                None,
                {"count": 5, "word": "b"},
            ),
            ("a b b", 0, None, None),
        ],
    )


def test_handles_missing_lang_column_and_single_repeated_word(spark):
    result = mine_collocations(documents(spark, [(1, "la " * 50_000)]), max_words=3)

    assert_same_rows(
        result.select("lang", "phrase", "count"),
        [("und", "la la", 49_999), ("und", "la la la", 49_998)],
    )
