"""Compute exact token counts for a corpus whose vocabulary is too large for a single machine.

Tokens are the words of a text, with A-Z lowercased, plus one end-of-text marker. Each is identified by a 64-bit
fingerprint. A bounded number of the most frequent tokens are sent to every task. The rest stay in a DataFrame and are
looked up with a salted join, since a token that is rare in training may be a skewed key in the scored texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tamis.llm.arrays import Batches, batch_by_size, runs
from tamis.llm.corpus import materialize
from tamis.llm.words import LOWERCASE_TABLE, TokenizedTexts, iter_word_blocks

N_LAST_BYTE_VALUES = 256
_COUNTING_BATCH_TOKENS = 1 << 21


def extract_tokens(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and last byte of each token. The end-of-text marker uses a space, which no word ends in."""
    last_bytes = np.frombuffer(words.data, np.uint8)[words.ends - 1]
    return np.insert(words.fingerprints(), words.bounds[1:], 0), np.insert(
        last_bytes, words.bounds[1:], ord(" ")
    )


@dataclass(frozen=True)
class FrequentTokens:
    """The most frequent tokens in descending order of count, plus totals over all tokens grouped by last byte."""

    fingerprints: pd.Index
    counts: np.ndarray
    endings: np.ndarray
    total_by_ending: np.ndarray
    distinct_by_ending: np.ndarray

    def ranks(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the frequency rank of each token, or -1 if it is not a frequent token."""
        return self.fingerprints.get_indexer(fingerprints)


def count_tokens(
    texts: DataFrame, max_frequent: int
) -> tuple[FrequentTokens, DataFrame]:
    """Count the tokens in the ``text`` column.

    Returns up to ``max_frequent`` of the most frequent tokens in memory, and the rest as a DataFrame of ``token`` and ``n``.
    """
    partial_counts = texts.select("text").mapInArrow(
        _count_token_batches, "token bigint, ending smallint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(
            F.min("ending").alias("ending"), F.sum("n").alias("n")
        )
    )

    count_histogram = (
        counts.groupBy("n").count().orderBy(desc("n")).limit(max_frequent + 1).toArrow()
    )
    exceeds_limit = np.cumsum(count_histogram["count"].to_numpy()) > max_frequent
    is_frequent = col("n") > int(
        count_histogram["n"].to_numpy()[exceeds_limit].max(initial=0)
    )
    top_tokens = (
        counts.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )

    totals_by_last_byte = np.zeros((2, N_LAST_BYTE_VALUES), np.int64)
    for last_byte, *totals in (
        counts.groupBy("ending").agg(F.sum("n"), count("*")).collect()
    ):
        totals_by_last_byte[:, last_byte] = totals
    fingerprints, top_counts, last_bytes = (
        top_tokens[name].to_numpy() for name in ("token", "n", "ending")
    )
    frequent_tokens = FrequentTokens(
        pd.Index(fingerprints), top_counts, last_bytes, *totals_by_last_byte
    )
    return frequent_tokens, counts.where(~is_frequent).select("token", "n")


def _count_token_batches(batches: Batches) -> Batches:
    blocks = (
        extract_tokens(words) for _, words in iter_word_blocks(batches, LOWERCASE_TABLE)
    )
    for block_group in batch_by_size(
        blocks, lambda block: len(block[0]), _COUNTING_BATCH_TOKENS
    ):
        tokens, last_bytes = map(np.concatenate, zip(*block_group))
        order = np.argsort(tokens)
        run_starts, counts = runs(tokens[order])
        distinct_idx = order[run_starts]
        yield pa.record_batch(
            {
                "token": tokens[distinct_idx],
                "ending": last_bytes[distinct_idx].astype(np.int16),
                "n": counts,
            }
        )
