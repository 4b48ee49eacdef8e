from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.llm.quality_rules import drop_low_quality, quality_report
from tamis.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.brute_force import (
    base_signals,
    count_repeated_words,
    sliding_windows,
    words_of,
)
from tests.llm.corpora import documents, edge_case_rows, random_text, rows_with_bad_ids
from tests.support import assert_same_rows, plan_of, to_tuples

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@given(st.lists(st.integers(0, 2), max_size=40))
@settings(deadline=None)
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(values):
    symbols = [*values, -1]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp = [
        0,
        *(
            len(commonprefix([symbols[a:], symbols[b:]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]
    repeats = {
        (start, end)
        for start in range(len(values))
        for end in range(start + 2, len(values) + 1)
        if sliding_windows(values, end - start).count(tuple(values[start:end])) > 1
    }
    maximal_repeats = [
        (start, end)
        for start, end in repeats
        if not {(start - 1, end), (start, end + 1)} & repeats
    ]

    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
    assert build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist() == lcp
    assert list(zip(*find_maximal_repeats(np.array(symbols), 2))) == sorted(
        maximal_repeats
    )


def test_quality_signals_match_brute_force_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        *rows_with_bad_ids(),
        (1, "a b\n\na b\n \n \na b\r\n# <b> & 5%"),
        (2, "again " * 50_000),
        *((seed, random_text(seed, 80, vocabulary=seed)) for seed in range(3, 12)),
    ]

    report = quality_report(documents(spark, rows)).select(
        "doc_id", *BASE_SIGNAL_COLUMNS, "n_passage_words"
    )

    assert_same_rows(
        report,
        [
            (doc_id, *base_signals(text), count_repeated_words(words_of(text), 20))
            for doc_id, text in rows
        ],
    )


def text_with_repeated_passage(n_passage_words, n_filler_words):
    passage = random_text("passage", n_passage_words, 10**9)
    filler = random_text("other", n_filler_words, 10**9)
    return f"{passage} {filler} {passage}"


def test_rules_accept_at_threshold_and_reject_just_beyond_it(spark):
    texts = [
        *(random_text(0, 50), random_text(0, 49)),
        *(text_with_repeated_passage(30, 140), text_with_repeated_passage(30, 139)),
        *(text_with_repeated_passage(19, 38), text_with_repeated_passage(19, 37)),
        *(" ".join(["la"] * n + [random_text(1, 400)]) for n in (101, 102)),
    ]

    report = (
        quality_report(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.kept for row in report] == [True, False] * 4
    assert [row.doc_id for row in report if row.base_failed] == [1, 5]
    assert (report[2].longest_repeat, to_tuples(report[2].passages)) == (
        30,
        [(0, 30), (170, 200)],
    )


def test_drop_low_quality_preserves_passing_rows_and_adds_no_shuffle(spark):
    docs = documents(
        spark,
        [
            (1, random_text(1, 60)),
            (1, random_text(1, 60)),
            (None, random_text(2, 60)),
            (3, "spam " * 60),
            (4, None),
        ],
    )

    filtered_df = drop_low_quality(docs)

    assert_same_rows(
        filtered_df, [row for row in to_tuples(docs) if row[0] in (1, None)]
    )
    assert plan_of(filtered_df).count("Exchange") == plan_of(docs).count("Exchange")
