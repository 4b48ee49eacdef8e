"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D convolution, global max
pooling and a hidden layer. A logistic output layer combines the hidden activations, averaged over all chunks, with
text length features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tamis.llm.arrays import sizes_to_offsets, ranges

CHUNK_BYTES = 256
FILTER_BYTES = 6
_STRIDE = CHUNK_BYTES - 16
_EMBEDDING_SIZE, _N_FILTERS, _N_HIDDEN = 4, 32, 16
# This byte never occurs in UTF-8.
_PADDING = b"\xff"
_CHUNKS_PER_BATCH = 32
# Text length is encoded for the output layer as soft thresholds at these powers of two.
_LENGTH_STEPS = np.arange(5, 12)

_MIN_TEXTS_PER_STEP = 8
_TEXTS_PER_EXCERPT = _CHUNKS_PER_EXCERPT = 4
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01
_MOMENTUM = 0.9
_VARIANCE_MEMORY = 0.99


def chunk_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as rows of bytes, and the chunk count per text. Each text's last chunk is end-aligned."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    last_starts = np.array([len(text) for text in padded]) - CHUNK_BYTES
    n_chunks = -(-last_starts // _STRIDE) + 1
    local_starts = np.minimum(
        _STRIDE * ranges(0, n_chunks), np.repeat(last_starts, n_chunks)
    )
    starts = (
        np.repeat(sizes_to_offsets(last_starts + CHUNK_BYTES)[:-1], n_chunks)
        + local_starts
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)[
            starts
        ],
        n_chunks,
    )


class ByteNetwork(NamedTuple):
    """Network weights. Also used for values of the same shape, such as gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> ByteNetwork:
        """Initialize a network with random weights and a zero output layer, so it predicts 0.5 for every text."""
        rng = np.random.default_rng(seed)

        def init_weights(n_rows: int, n_columns: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (n_rows, n_columns)).astype(np.float32)

        return cls(
            init_weights(256, _EMBEDDING_SIZE, 0.5),
            init_weights(FILTER_BYTES * _EMBEDDING_SIZE, _N_FILTERS, 0.2),
            init_weights(_N_FILTERS, _N_HIDDEN, 0.1),
            np.zeros(_N_HIDDEN, np.float32),
            np.zeros(_N_HIDDEN + len(_LENGTH_STEPS) + 1, np.float32),
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        chunks, n_chunks = chunk_texts(texts)
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(self._windows(batch)).max(axis=0) for batch in batches]
        )
        sums = np.add.reduceat(
            self._read(pooled), sizes_to_offsets(n_chunks)[:-1], dtype=np.float64
        )
        return _sigmoid(
            _build_pooled_features(
                sums / n_chunks[:, None], np.array([len(text) for text in texts])
            )
            @ self.output
        )

    def gradient(
        self,
        chunks: np.ndarray,
        n_chunks: np.ndarray,
        n_bytes: np.ndarray,
        labels: np.ndarray,
    ) -> ByteNetwork:
        """Compute the gradient of the mean log loss over texts chunked by ``chunk_texts``."""
        slices = [
            slice(start, start + _CHUNKS_PER_BATCH)
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        ]
        pooled, argmax_bytes = map(
            np.concatenate, zip(*(self._strongest(chunks[batch]) for batch in slices))
        )
        activations = self._read(pooled)
        features = _build_pooled_features(
            np.add.reduceat(activations, sizes_to_offsets(n_chunks)[:-1])
            / n_chunks[:, None],
            n_bytes,
        )

        d_logits = (_sigmoid(features @ self.output) - labels) / len(labels)
        d_preactivations = np.outer(
            np.repeat(d_logits / n_chunks, n_chunks), self.output[:_N_HIDDEN]
        ) / np.cosh(activations)
        d_pooled = (d_preactivations @ self.hidden.T).astype(self.filters.dtype)
        # With max pooling, only the bytes at a filter's argmax position contribute to its gradient.
        grad_by_byte = 0
        bin_offsets = 256 * np.arange(_N_FILTERS * FILTER_BYTES).reshape(
            _N_FILTERS, FILTER_BYTES
        )
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH**2):
            batch = slice(start, start + _CHUNKS_PER_BATCH**2)
            grad_by_byte += np.bincount(
                (bin_offsets + argmax_bytes[batch]).ravel(),
                d_pooled[batch].repeat(FILTER_BYTES),
                256 * bin_offsets.size,
            )
        grad_by_byte = grad_by_byte.reshape(bin_offsets.size, 256)
        d_embedding = grad_by_byte.T @ self.filters.T.reshape(
            bin_offsets.size, _EMBEDDING_SIZE
        )
        d_filters = (grad_by_byte @ self.embedding).reshape(_N_FILTERS, -1).T
        return ByteNetwork(
            d_embedding,
            d_filters,
            pooled.T @ d_preactivations,
            d_preactivations.sum(axis=0),
            d_logits @ features,
        )

    def _strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activations as ``[chunk, filter]``, and the input bytes at each argmax position."""
        activations = self.filters.T @ self._windows(chunks).transpose(1, 2, 0)
        chunk_indices = np.arange(len(chunks))[:, None]
        positions = activations.argmax(axis=2)
        argmax_bytes = chunks[
            chunk_indices[:, :, None], positions[:, :, None] + np.arange(FILTER_BYTES)
        ]
        return (
            activations[chunk_indices, np.arange(_N_FILTERS), positions],
            argmax_bytes,
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return filter-sized sliding windows over the byte embeddings, as ``[position, chunk, value]``."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(windows.transpose(1, 0, 2))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *windows.shape[:2], -1
        )

    def _read(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the hidden layer. Uses arcsinh, as large positive maxima would saturate tanh and stall training."""
        return np.arcsinh(pooled @ self.hidden + self.hidden_bias)


def run_training_steps(
    initial_network: ByteNetwork,
    texts: list[bytes],
    labels: np.ndarray,
    steps: range,
    n_steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a copy of the network with Adam for ``steps`` out of ``n_steps``, using every full text at least once."""
    network = ByteNetwork(*map(np.copy, initial_network))
    rng = np.random.default_rng([seed, steps.start])
    means, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batch_size = max(_MIN_TEXTS_PER_STEP, -(-len(texts) // len(steps)))
    for local_step, batch_indices in enumerate(
        np.resize(rng.permutation(len(texts)), (len(steps), batch_size)), 1
    ):
        gradient = network.gradient(
            *_augment_with_excerpts(
                [texts[index] for index in batch_indices], labels[batch_indices], rng
            )
        )
        step = steps.start + local_step
        learning_rate = _LEARNING_RATE * min(
            10 * step / n_steps, 1 - (step - 1) / n_steps
        )
        bias_correction = np.sqrt(1 - _VARIANCE_MEMORY**local_step) / (
            1 - _MOMENTUM**local_step
        )
        for weights, grad, mean, variance in zip(network, gradient, means, variances):
            mean += (1 - _MOMENTUM) * (grad - mean)
            variance += (1 - _VARIANCE_MEMORY) * (grad**2 - variance)
            weights -= learning_rate * (
                bias_correction * mean / (np.sqrt(variance) + 1e-8)
                + _WEIGHT_DECAY * weights
            )
    return network


def _augment_with_excerpts(
    texts: list[bytes], labels: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Build the ``gradient`` arguments for the full texts plus padded excerpts from a subset of them.

    Few labelled texts are short enough to need padding, so the network would otherwise rarely train on it.
    """
    (chunks, n_chunks), n_bytes = chunk_texts(texts), np.array(
        [len(text) for text in texts]
    )
    source_indices = np.arange(0, len(texts), _TEXTS_PER_EXCERPT)
    text_indices = np.repeat(source_indices, _CHUNKS_PER_EXCERPT)
    sampled_chunks = chunks[
        sizes_to_offsets(n_chunks)[text_indices] + rng.integers(n_chunks[text_indices])
    ]
    lengths = np.repeat(
        rng.integers(FILTER_BYTES, CHUNK_BYTES, len(source_indices)),
        _CHUNKS_PER_EXCERPT,
    )
    padded = np.where(
        np.arange(CHUNK_BYTES) < lengths[:, None], sampled_chunks, _PADDING[0]
    )
    excerpts = (
        padded,
        np.full(len(source_indices), _CHUNKS_PER_EXCERPT),
        n_bytes[source_indices],
        labels[source_indices],
    )
    return list(map(np.concatenate, zip((chunks, n_chunks, n_bytes, labels), excerpts)))


def _build_pooled_features(
    mean_activations: np.ndarray, n_bytes: np.ndarray
) -> np.ndarray:
    length_features = np.tanh(2 * (np.log2(n_bytes[:, None] + 1) - _LENGTH_STEPS))
    return np.column_stack([mean_activations, length_features, np.ones(len(n_bytes))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
