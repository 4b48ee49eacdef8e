"""Score texts with a hidden Markov language model trained on the corpus itself using Baum-Welch.

Hidden states emit symbols. Each common token has its own symbol. All other tokens are grouped into classes by their
last byte: the state emits the class, and the token is drawn from that class in proportion to its smoothed count. This
gives every corpus token its own probability while keeping the model's tables bounded in size.

In each training round, expected counts are summed per partition and then aggregated by Spark, so only the totals are
collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, posexplode

from tamis.llm.arrays import (
    Batches,
    batch_by_size,
    build_list_array,
    sizes_to_offsets,
    unpacked,
)
from tamis.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_keyed_texts,
    materialize,
)
from tamis.llm.hidden_markov import HiddenMarkovModel
from tamis.llm.vocabulary import (
    N_LAST_BYTE_VALUES,
    FrequentTokens,
    count_tokens,
    extract_tokens,
)
from tamis.llm.words import LOWERCASE_TABLE, TokenizedTexts, iter_word_blocks
from tamis.operators.joins import join_salted

SMOOTHING = 0.1
# Tokens below this count stay in their last-byte classes, so the states learn how often to expect unseen tokens.
_MIN_SYMBOL_COUNT = 20
_SCORING_BATCH_TOKENS = 1 << 22


@dataclass(frozen=True)
class Alphabet:
    """The emission symbols: the last-byte classes followed by the ``n_common`` most frequent tokens."""

    frequent: FrequentTokens
    n_common: int

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of occurrences of each symbol in the training texts."""
        last_bytes = self.frequent.endings[: self.n_common]
        counts = self.frequent.counts[: self.n_common]
        return np.append(
            self.frequent.total_by_ending
            - np.bincount(last_bytes, counts, N_LAST_BYTE_VALUES),
            counts,
        )

    @cached_property
    def log10_masses(self) -> np.ndarray:
        """The log10 of each symbol's total smoothed token count. Each class reserves mass for one unknown token."""
        n_common_by_class = np.bincount(
            self.frequent.endings[: self.n_common], minlength=N_LAST_BYTE_VALUES
        )
        n_members = np.append(
            self.frequent.distinct_by_ending - n_common_by_class + 1,
            np.ones(self.n_common),
        )
        return np.log10(self.counts + SMOOTHING * n_members)

    def symbols(self, ranks: np.ndarray, last_bytes: np.ndarray) -> np.ndarray:
        """Map each token to its symbol id."""
        return np.where(
            (ranks >= 0) & (ranks < self.n_common),
            N_LAST_BYTE_VALUES + ranks,
            last_bytes,
        ).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_tokens`` is a temporary table; use ``saved_models`` to persist it across applications."""

    alphabet: Alphabet
    chain: HiddenMarkovModel
    rare_tokens: DataFrame


def train_language_model(
    docs: DataFrame,
    n_states: int = 8,
    n_rounds: int = 5,
    max_frequent: int = 1 << 19,
    seed: int = 0,
    common_one_in: int = 60_000,
) -> LanguageModel:
    """Train a model on the full texts of ``docs`` with ``n_rounds`` Baum-Welch iterations.

    A common token must have a relative frequency of at least ``1 / common_one_in``, so there are at most
    ``common_one_in`` of them. ``max_frequent`` is the number of token counts held by each task and should be at least
    that large. A null text is treated as empty and contributes one end-of-text token. Duplicate rows are each counted,
    and empty input makes all symbols equally likely.
    """
    if N_LAST_BYTE_VALUES + common_one_in > 1 << 16:
        raise ValueError(
            "Symbols are stored in 16 bits, which leaves room for 65,280 common tokens."
        )
    texts = select_keyed_texts(docs).select("text")
    frequent_tokens, rare_tokens = count_tokens(texts, max_frequent)
    min_count = max(
        _MIN_SYMBOL_COUNT, frequent_tokens.total_by_ending.sum() / common_one_in
    )
    alphabet = Alphabet(
        frequent_tokens, int(np.count_nonzero(frequent_tokens.counts >= min_count))
    )
    sequences = materialize(
        texts.mapInArrow(partial(_encode_batches, alphabet=alphabet), "symbols binary")
    )
    chain = HiddenMarkovModel.first_guess(alphabet.counts, n_states, seed)
    for _ in range(n_rounds):
        chain = _run_baum_welch_round(sequences, chain)
    return LanguageModel(alphabet, chain, rare_tokens)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per row of ``docs``, with the log10 probability of its full text as ``score``.

    The other columns are ``doc_id``; ``n_tokens``, including the end-of-text token; ``n_known``, the number of those
    seen in training; ``train_tokens``; and ``base_score``, the log10 probability under a smoothed unigram baseline.

    A null text is treated as empty, so only its end-of-text token is scored. Texts of any length are scored exactly.
    Ids may be null or duplicated, identical texts get identical scores, and other columns are ignored. Empty input
    returns no rows.
    """
    partial_scores = materialize(
        select_keyed_texts(docs).mapInArrow(
            partial(_score_batches, alphabet=model.alphabet, chain=model.chain),
            f"{DOC_KEY_SCHEMA}, n_tokens bigint, log_counts double, log_masses double, rare array<bigint>, log_path double",
        )
    )
    smoothed_count = coalesce("n", lit(0)) + SMOOTHING
    n_copies = count_if(col("place") == 0)
    rare_occurrences = partial_scores.select(
        *DOC_KEY, posexplode("rare").alias("place", "token")
    )
    rare_token_stats = (
        join_salted(rare_occurrences, model.rare_tokens, ["token"], "left")
        .groupBy(*DOC_KEY)
        .agg(
            (F.sum(log10(smoothed_count)) / n_copies).alias("rare_log_counts"),
            (count_if(col("n").isNull()) / n_copies).cast("bigint").alias("n_unknown"),
        )
    )
    frequent_tokens = model.alphabet.frequent
    n_train = int(frequent_tokens.total_by_ending.sum())
    n_distinct = int(frequent_tokens.distinct_by_ending.sum())
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    return join_on_doc_key(partial_scores.drop("rare"), rare_token_stats).select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - coalesce("n_unknown", lit(0))).alias("n_known"),
        lit(n_train).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - col("n_tokens") * log10(lit(n_train + SMOOTHING * (n_distinct + 1)))
        ).alias("base_score"),
        (col("log_path") + log_counts - col("log_masses")).alias("score"),
    )


def _encode_batches(batches: Batches, alphabet: Alphabet) -> Batches:
    for _, words in iter_word_blocks(batches, LOWERCASE_TABLE):
        tokens, last_bytes = extract_tokens(words)
        symbols = alphabet.symbols(alphabet.frequent.ranks(tokens), last_bytes)
        sequences = np.split(symbols, sizes_to_offsets(words.counts + 1)[1:-1])
        yield pa.record_batch(
            {"symbols": [sequence.tobytes() for sequence in sequences]}
        )


def _run_baum_welch_round(
    sequences: DataFrame, chain: HiddenMarkovModel
) -> HiddenMarkovModel:
    state_cols = [f"state_{index}" for index in range(len(chain.initial))]

    def compute_partition_counts(batches: Batches) -> Batches:
        counts = chain.no_counts()
        for batch in batches:
            symbols = unpacked(batch["symbols"], np.uint16)
            counts += chain.expected_counts(
                symbols,
                pc.binary_length(batch["symbols"]).to_numpy() // symbols.itemsize,
            )
        event_ids = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([event_ids, *counts[event_ids].T], ["event", *state_cols])

    schema = ", ".join(["event bigint", *(f"{name} double" for name in state_cols)])
    event_ids, *state_sums = (
        sequences.mapInArrow(compute_partition_counts, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    total_counts = chain.no_counts()
    total_counts[event_ids.to_numpy()] = np.transpose(
        [column.to_numpy() for column in state_sums]
    )
    return HiddenMarkovModel.from_counts(total_counts)


def _score_batches(
    batches: Batches, alphabet: Alphabet, chain: HiddenMarkovModel
) -> Batches:
    """Compute every score term except the rare-token counts, and list the rare tokens for a later join."""
    log_counts = np.append(np.log10(alphabet.frequent.counts + SMOOTHING), 0.0)

    def compute_token_stats(
        rows: pa.RecordBatch, words: TokenizedTexts
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        tokens, last_bytes = extract_tokens(words)
        ranks = alphabet.frequent.ranks(tokens)
        starts = sizes_to_offsets(words.counts + 1)[:-1]
        symbols = alphabet.symbols(ranks, last_bytes)
        rare_idx = np.flatnonzero(ranks < 0)
        stats = {
            "n_tokens": words.counts + 1,
            "log_counts": np.add.reduceat(log_counts[ranks], starts),
            "log_masses": np.add.reduceat(alphabet.log10_masses.take(symbols), starts),
            "rare": build_list_array(
                np.diff(np.searchsorted(rare_idx, starts), append=len(rare_idx)),
                tokens[rare_idx],
            ),
        }
        return pa.record_batch({name: rows[name] for name in DOC_KEY} | stats), symbols

    blocks = (
        compute_token_stats(rows, words)
        for rows, words in iter_word_blocks(batches, LOWERCASE_TABLE)
    )
    for chunks in batch_by_size(
        blocks, lambda chunk: len(chunk[1]), _SCORING_BATCH_TOKENS
    ):
        rows, symbols = pa.concat_batches(
            [chunk[0] for chunk in chunks]
        ), np.concatenate([chunk[1] for chunk in chunks])
        yield rows.append_column(
            "log_path",
            pa.array(chain.log10_likelihoods(symbols, rows["n_tokens"].to_numpy())),
        )
