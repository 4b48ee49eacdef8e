import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tamis.llm.corpus import is_in_fold
from tamis.llm.hidden_markov import HiddenMarkovModel
from tamis.llm.language_model import score_texts, train_language_model
from tamis.llm.words import TokenizedTexts
from tests.llm.brute_force import unigram_scores
from tests.llm.corpora import documents, edge_case_rows, random_text, rows_with_bad_ids
from tests.support import assert_same_rows, to_tuples

SEQUENCES = [[0], [2, 1, 1, 3, 0], [3, 3], [1, 0, 2, 2, 1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])
MODEL = HiddenMarkovModel.from_counts(np.random.default_rng(0).random((1 + 3 + 4, 3)))


def path_probabilities(sequence):
    for path in product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.transition[state_pair] for state_pair in zip(path, path[1:])
        )
        yield path, MODEL.initial[path[0]] * transition_prob * MODEL.emission[
            sequence, path
        ].prod()


def test_forward_algorithm_sums_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in path_probabilities(sequence)))
        for sequence in SEQUENCES
    ]

    assert MODEL.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_weight_paths_by_posterior_probability():
    expected = MODEL.no_counts()
    for sequence in SEQUENCES:
        path_probs = dict(path_probabilities(sequence))
        for path, prob in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (rows, path * 2), prob / sum(path_probs.values()))

    assert MODEL.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(expected, rel=1e-5)


def forward(model, sequence):
    """Return the scaled forward probabilities after each symbol and the sequence's log10 likelihood."""
    alphas = []
    prior = model.initial
    log_likelihood = 0.0
    for symbol in sequence:
        joint = prior * model.emission[symbol]
        alphas.append(joint / joint.sum())
        prior = alphas[-1] @ model.transition
        log_likelihood = log_likelihood + math.log10(joint.sum())
    return alphas, log_likelihood


def test_long_sequence_counts_match_single_chain_forward_backward():
    model = HiddenMarkovModel.first_guess(np.ones(4), 3, 0)
    lengths = np.array([1000, 256, 3, 257, 2049])
    symbols = np.random.default_rng(0).integers(4, size=lengths.sum())
    expected = model.no_counts()
    for sequence in np.split(symbols, lengths.cumsum()[:-1]):
        alphas = forward(model, sequence)[0]
        beta = np.ones(3)
        for step in reversed(range(len(sequence))):
            transition_probs = (
                alphas[step - 1][:, None] * model.transition
                if step
                else model.initial[None]
            )
            joint = transition_probs * model.emission[sequence[step]] * beta
            expected[slice(1, 4) if step else slice(1)] += joint / joint.sum()
            expected[4 + sequence[step]] += joint.sum(axis=0) / joint.sum()
            beta = (
                model.transition @ (model.emission[sequence[step]] * beta) / joint.sum()
            )

    counts = model.expected_counts(symbols, lengths)

    assert counts == pytest.approx(expected, rel=1e-4)
    assert (counts[0].sum(), counts[1:4].sum()) == pytest.approx(
        (5, lengths.sum() - 5), rel=1e-5
    )


def test_score_combines_hmm_likelihood_and_within_class_token_probabilities(spark):
    train_texts = [
        random_text(seed, 80, 12) + " " + random_text(seed, 30) for seed in range(12)
    ]
    model = train_language_model(
        documents(spark, list(enumerate(train_texts))), n_states=3, n_rounds=1
    )
    counts = Counter(
        token for text in train_texts for token in [*text.encode().split(), b" "]
    )
    rank_by_fingerprint = {
        fingerprint: rank
        for rank, fingerprint in enumerate(model.alphabet.frequent.fingerprints)
    }

    def get_symbol_and_prob(token):
        if counts[token] >= 20:
            return (
                256 + rank_by_fingerprint[TokenizedTexts([token]).fingerprints().sum()],
                1,
            )
        class_counts = [
            count
            for other, count in counts.items()
            if count < 20 and other[-1] == token[-1]
        ]
        return token[-1], (counts[token] + 0.1) / (
            sum(class_counts) + 0.1 * (len(class_counts) + 1)
        )

    def compute_expected_score(text):
        symbols, token_probs = zip(
            *map(get_symbol_and_prob, [*text.encode().split(), b" "])
        )
        return forward(model.chain, symbols)[1] + sum(map(math.log10, token_probs))

    rows = list(
        enumerate([train_texts[0], "", random_text("new", 700, 40), "never seen"])
    )
    scored_df = score_texts(documents(spark, rows), model).select("doc_id", "score")
    assert_same_rows(
        scored_df, [(doc_id, compute_expected_score(text)) for doc_id, text in rows]
    )


def test_em_counts_every_symbol_of_long_sequences_and_never_decreases_likelihood():
    symbols = np.tile([0, 0, 1, 2, 3], 400)
    lengths = np.array([1500, 500])
    model = MODEL
    scores = []
    for _ in range(6):
        counts = model.expected_counts(symbols, lengths)
        model = HiddenMarkovModel.from_counts(counts)
        scores.append(model.log10_likelihoods(symbols, lengths).sum())

    assert counts[4:].sum(axis=1) == pytest.approx(np.bincount(symbols), rel=1e-4)
    assert scores == sorted(scores)


def test_edge_case_base_scores_match_with_in_memory_or_joined_counts(spark):
    rows = [
        *edge_case_rows(),
        *rows_with_bad_ids(),
        *((seed, random_text(seed, seed, 20_000).title()) for seed in range(60)),
    ]
    docs = documents(spark, rows)
    train_df = docs.filter(~is_in_fold(0, 10))

    in_memory_result, joined_result = (
        to_tuples(score_texts(docs, train_language_model(train_df, 2, 1, max_frequent)))
        for max_frequent in (10**5, 3)
    )

    expected = [
        (doc_id, *unigram_stats) for doc_id, _, *unigram_stats in unigram_scores(rows)
    ]
    for result in (in_memory_result, joined_result):
        assert_same_rows([row[:-1] for row in result], expected)
        assert all(-math.inf < row[-1] < 0 for row in result)


def test_hmm_captures_word_order_unlike_unigram_baseline(spark):
    def generate_words(language, seed):
        return [f"{word}{language}" for word in random_text(seed, 100, 30).split()]

    train_df = documents(
        spark,
        [(seed, " ".join(generate_words("ab"[seed % 2], seed))) for seed in range(60)],
    )
    words = generate_words("a", 100) + generate_words("b", 101)
    test_df = documents(
        spark,
        [
            (0, " ".join(words)),
            (1, " ".join(random.Random(0).sample(words, len(words)))),
        ],
    )

    ordered, shuffled = (
        score_texts(test_df, train_language_model(train_df)).orderBy("doc_id").collect()
    )

    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score + 40 > shuffled.score + 40
