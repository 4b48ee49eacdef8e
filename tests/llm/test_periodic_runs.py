import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.llm import run_search
from tamis.llm.arrays import sizes_to_offsets, ranges
from tamis.llm.periodic_runs import collapse_runs, longest_run
from tamis.llm.run_search import find_maximal_runs, find_stable_segments
from tests.llm.brute_force import periodic_runs, collapse_periodic_runs, words_of
from tests.llm.corpora import documents, edge_case_rows, random_text, rows_with_bad_ids
from tests.support import assert_same_rows, to_tuples

LOOPS = st.lists(
    st.tuples(st.lists(st.integers(0, 5), min_size=1, max_size=9), st.integers(1, 30)),
    max_size=6,
)
SEQUENCES = LOOPS.map(
    lambda runs: [
        pattern[i % len(pattern)] for pattern, length in runs for i in range(length)
    ]
)


def find_runs(sequences, min_length=12):
    symbols = np.array(sum(sequences, []), np.int32)
    offsets = sizes_to_offsets([len(seq) for seq in sequences])
    return list(map(tuple, find_maximal_runs(symbols, offsets, min_length).T.tolist()))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(SEQUENCES, min_size=1, max_size=3), st.sampled_from([2, 5, 12]))
def test_finds_all_runs_without_crossing_sequence_boundaries(sequences, min_length):
    expected = [
        (offset + start, length, period)
        for offset, sequence in zip(
            sizes_to_offsets([len(seq) for seq in sequences]), sequences
        )
        for start, length, period in periodic_runs(sequence, min_length)
    ]

    assert find_runs(sequences, min_length) == expected


def test_finds_all_nested_runs_in_fibonacci_word(monkeypatch):
    monkeypatch.setattr(run_search, "_PROBES_AT_ONCE", 100)
    previous, word = [0], [0, 1]
    while len(word) < 1500:
        previous, word = word, word + previous

    assert find_runs([word]) == periodic_runs(word)


def test_handles_very_long_runs_and_periods():
    assert find_runs([[7] * 200_000]) == [(0, 200_000, 1)]
    assert find_runs([[*range(90_000)] * 2]) == [(0, 180_000, 90_000)]
    assert find_runs([([0] * 50_000 + [1]) * 2]) == [
        (0, 50_000, 1),
        (0, 100_002, 50_001),
        (50_001, 50_000, 1),
    ]


def test_segment_splitting_converges_at_linear_cost(monkeypatch):
    # Each symbol becomes unique in its segment only after the previous one is removed.
    chain = [symbol for number in range(10, 3010) for symbol in (number + 2, number)]
    symbols = np.array([1, 2] * 8 + chain)
    scan_sizes = []
    monkeypatch.setattr(
        run_search,
        "ranges",
        lambda *args: scan_sizes.append(args[1].sum()) or ranges(*args),
    )

    assert find_stable_segments(symbols, np.array([0, len(symbols)]), 12).tolist() == [
        [0],
        [16],
    ]
    assert len(scan_sizes) > 500 and sum(scan_sizes) < 30 * len(symbols)


def test_collapses_runs_and_preserves_other_whitespace(spark):
    rows = [
        (1, " Start\n" + "buy now " * 7 + "buy\tEnd\n"),
        (2, "é " * 11),
        (3, "x " * 6 + "X " * 6),
        (4, "é\n" * 12),
    ]

    result = collapse_runs(documents(spark, rows)).select(
        "doc_id", "n_dropped", "text", longest_run("runs")
    )

    assert_same_rows(
        result,
        [
            (
                1,
                13,
                " Start\nbuy now\tEnd\n",
                {"start": 1, "length": 15, "period": 2, "exponent_milli": 7500},
            ),
            *((doc_id, 0, text, None) for doc_id, text in rows[1:3]),
            (
                4,
                11,
                "é\n",
                {"start": 0, "length": 12, "period": 1, "exponent_milli": 12_000},
            ),
        ],
    )


def test_longest_run_breaks_ties_by_earliest_start(spark):
    docs = documents(spark, [(1, "a " * 12 + "b c d " * 5 + "e " * 15)])

    assert to_tuples(collapse_runs(docs).select(longest_run("runs")["start"])) == [
        (12,)
    ]


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(0)
    patterns_by_text = [
        [random_text(seed + i, 1 + i * 3, 4) + " " for i in range(5)]
        for seed in range(40)
    ]
    repetitive_texts = [
        " ".join(pattern * rng.randrange(6) for pattern in patterns)
        for patterns in patterns_by_text
    ]
    rows = [*edge_case_rows(), *rows_with_bad_ids(), *enumerate(repetitive_texts)]

    def build_expected_row(doc_id, text):
        words = words_of(text)
        # Skip the very long text: its random words contain no runs, and brute force would be too slow.
        runs = periodic_runs(words) if len(words) < 10_000 else []
        collapsed_words = collapse_periodic_runs(words, runs)
        return (
            doc_id,
            len(words),
            runs,
            len(words) - len(collapsed_words),
            collapsed_words,
        )

    result = [
        (
            doc_id,
            n_words,
            [tuple(run.values()) for run in runs],
            n_dropped,
            words_of(text),
        )
        for doc_id, n_words, runs, n_dropped, text in to_tuples(
            collapse_runs(documents(spark, rows))
        )
    ]

    assert_same_rows(result, [build_expected_row(*row) for row in rows])


def test_handles_empty_input_and_rejects_min_words_below_two(spark):
    assert collapse_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        collapse_runs(documents(spark, []), min_words=1)
