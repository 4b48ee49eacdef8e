import numpy as np
import pytest

from tamis.llm import quality_classifier
from tamis.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunk_texts,
    run_training_steps,
)
from tamis.llm.quality_classifier import train_quality_classifier, with_quality_score
from tests.llm.brute_force import sliding_windows
from tests.llm.corpora import documents, edge_case_rows, random_text, rows_with_bad_ids
from tests.support import to_tuples


def labels(spark, rows):
    return documents(spark, rows, "doc_id bigint, quality int")


@pytest.mark.parametrize("n_bytes", [0, 7, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_filter_window(n_bytes):
    text = np.random.default_rng(0).bytes(n_bytes)

    chunks, n_chunks = chunk_texts([b"first", text])

    covered_windows = {
        window
        for chunk in chunks[1:]
        for window in sliding_windows(chunk.tobytes(), FILTER_BYTES)
    }
    assert n_chunks.tolist() == [1, len(chunks) - 1]
    assert set(sliding_windows(text, FILTER_BYTES)) <= covered_windows


def test_probabilities_match_naive_forward_pass():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(0))
    )
    texts = [rng.bytes(size) for size in (0, 100, 256, 9000)]

    def encode_chunk(chunk):
        windows = [
            network.embedding[list(window)].ravel()
            for window in sliding_windows(chunk, FILTER_BYTES)
        ]
        return np.arcsinh(
            np.max(windows @ network.filters, axis=0) @ network.hidden
            + network.hidden_bias
        )

    def predict_probability(text):
        padded = text.ljust(CHUNK_BYTES, b"\xff")
        starts = [*range(0, len(padded) - CHUNK_BYTES, 240), len(padded) - CHUNK_BYTES]
        pooled = np.mean(
            [encode_chunk(padded[start : start + CHUNK_BYTES]) for start in starts],
            axis=0,
        )
        length_features = [
            np.tanh(2 * (np.log2(len(text) + 1) - power)) for power in range(5, 12)
        ]
        return 1 / (1 + np.exp(-np.dot([*pooled, *length_features, 1], network.output)))

    assert network.probabilities(texts) == pytest.approx(
        list(map(predict_probability, texts))
    )


def test_training_uses_every_chunk_of_every_text(monkeypatch):
    texts = [random_text(seed, 40 * seed).encode() for seed in range(50)]
    seen_chunks = set()
    original_gradient = ByteNetwork.gradient

    def gradient_spy(network, chunks, *args):
        seen_chunks.update(map(bytes, chunks))
        return original_gradient(network, chunks, *args)

    monkeypatch.setattr(ByteNetwork, "gradient", gradient_spy)

    run_training_steps(ByteNetwork.untrained(0), texts, np.ones(50), range(3), 3, 0)

    assert seen_chunks >= set(map(bytes, chunk_texts(texts)[0]))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(0))
    )
    texts = [rng.bytes(size) for size in (400, 256, 240 * 40 + 16)]
    targets = np.array([1.0, 0.0, 1.0])

    def log_loss(model):
        probabilities = model.probabilities(texts)
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    gradients = network.gradient(
        *chunk_texts(texts), np.array([len(text) for text in texts]), targets
    )

    for name, weights, gradient in zip(network._fields, network, gradients):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_delta = log_loss(network._replace(**{name: weights + step})) - log_loss(
            network._replace(**{name: weights - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_classifies_held_out_texts_despite_edge_case_rows(spark):
    def make_text(seed):
        # Low-quality texts are deliberately corrupted, but only after a clean prefix.
        return (
            random_text(seed, 40)
            + " "
            + random_text(seed + 999, 200).replace(" ", " " if seed % 3 else "$$ ")
        )

    edge_cases = [*edge_case_rows(), *rows_with_bad_ids()]
    docs = documents(
        spark, [*((seed, make_text(seed)) for seed in range(150)), *edge_cases]
    )
    label_rows = [
        *((seed, int(seed % 3 > 0)) for seed in range(100)),
        (1, 1),
        (101, None),
        (None, 0),
        (555, 0),
        (1001, 0),
    ]

    network = train_quality_classifier(
        docs, labels(spark, [*label_rows, (1005, 1), (1006, 1)]), n_steps=80
    )
    scored_rows = to_tuples(with_quality_score(docs, network).select("doc_id", "score"))

    scores = dict(scored_rows)
    assert len(scored_rows) == 150 + len(edge_cases) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [scores[seed] >= 0.7 for seed in range(100, 150)] == [
        seed % 3 > 0 for seed in range(100, 150)
    ]
    assert scores[1001] == pytest.approx(scores[1002])


def test_training_sample_limits_rows_without_truncating_texts(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "_training_round",
        lambda examples, *_: to_tuples(examples.select("text")),
    )
    rows = [(seed % 20, random_text(seed, 3000)) for seed in range(60)]
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(99)])

    sample = train_quality_classifier(
        documents(spark, rows), labels_df, max_examples=7, n_steps=1
    )

    assert len(sample) == 7 and set(sample) <= {(text,) for _, text in rows}


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text"), (2, None)])

    scored_df = with_quality_score(
        docs, train_quality_classifier(docs, labels(spark, []))
    )

    assert to_tuples(scored_df.select("score")) == [(0.5,), (0.5,)]
