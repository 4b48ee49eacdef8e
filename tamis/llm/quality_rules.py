"""Rule-based quality filters that reject short or repetitive texts.

A word-level suffix array finds the maximal repeats in each text, regardless of their length or distance. Overlapping
spans are merged, and the fraction of the text covered and the longest repeat are checked against thresholds. Words are
matched exactly, and no shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tamis.llm.arrays import build_span_list_array, merge_overlapping_spans
from tamis.llm.corpus import WORD_SPANS_SCHEMA, limit_arrow_batch_size
from tamis.llm.suffix_array import find_maximal_repeats
from tamis.llm.words import TokenizedTexts, block_slices, to_utf8_bytes

SHORT_REPEAT_WORDS = 3
_SYMBOLS = b"#*$%&|<>"
# Removing whitespace and UTF-8 continuation bytes leaves one byte per code point of each word.
_UNCOUNTED_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_SIGNALS_SCHEMA = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_passage_words bigint, longest_repeat bigint, passages {WORD_SPANS_SCHEMA}
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. A passage is a repeat of at least ``passage_words`` words (longer than a sentence).

    The longest repeat fails a text only if it exceeds both the absolute and the percentage threshold. This avoids
    rejecting a short text with a refrain or a book with a quoted page.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    passage_words: int = 20
    max_passage_percent: int = 30
    max_longest_words: int = 100
    max_longest_percent: int = 15

    def __post_init__(self) -> None:
        if self.passage_words < SHORT_REPEAT_WORDS:
            raise ValueError(f"A passage has at least {SHORT_REPEAT_WORDS} words.")

    def fails_base(self, signals: Column) -> Column:
        """Return whether a text is too short or consists mostly of short repeats."""
        n_words = signals["n_words"]
        return (n_words < self.min_words) | (
            100 * signals["n_repeat_words"] > self.max_repeat_percent * n_words
        )

    def keeps(self, signals: Column) -> Column:
        """Return whether a text passes all quality checks."""
        n_words = signals["n_words"]
        longest = signals["longest_repeat"]
        exceeds_coverage = (
            100 * signals["n_passage_words"] > self.max_passage_percent * n_words
        )
        has_long_repeat = (longest > self.max_longest_words) & (
            100 * longest > self.max_longest_percent * n_words
        )
        return ~(self.fails_base(signals) | exceeds_coverage | has_long_repeat)


def quality_report(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``doc_id``, the quality signals, ``base_failed`` and ``kept`` for each row of ``docs``.

    The signals are:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in repeats of three or more words, including first occurrences.
    - ``n_passage_words``: number of words in passages, including first occurrences.
    - ``longest_repeat``: length of the longest repeat in words, or 0 if it is below three.
    - ``passages``: merged word spans of the passages.

    Rows are evaluated independently, so null ids and duplicate rows pass through. Null text is treated as empty: all
    its signals are zero and it is not kept. Texts are never truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    signals = col("signals")
    return docs.select(
        "doc_id", _build_signals_column(docs, limits).alias("signals")
    ).select(
        "doc_id",
        "signals.*",
        limits.fails_base(signals).alias("base_failed"),
        limits.keeps(signals).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Filter ``docs`` to the rows that ``quality_report`` marks as ``kept``, preserving all columns."""
    return docs.filter(limits.keeps(_build_signals_column(docs, limits)))


def _build_signals_column(docs: DataFrame, limits: QualityThresholds) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    passage_words = limits.passage_words

    @arrow_udf(_SIGNALS_SCHEMA)
    def text_signals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_signals(to_utf8_bytes(texts[block]), passage_words)
                for block in block_slices(texts)
            ]
        )

    return text_signals(col("text").cast("string"))


def _compute_signals(texts: list[bytes], passage_words: int) -> pa.StructArray:
    words = TokenizedTexts(texts)
    codes = words.codes()
    # Offset each text's codes into a disjoint range, so all texts share one suffix array with no cross-text repeats.
    symbols = np.repeat(np.arange(len(texts)) * len(codes), words.counts) + codes
    starts, ends = find_maximal_repeats(np.append(symbols, -1), SHORT_REPEAT_WORDS)
    is_passage = ends - starts >= passage_words
    passages = merge_overlapping_spans(starts[is_passage], ends[is_passage])
    text_idx = words.text_of(passages[0])

    def aggregate_span_lengths(
        agg_func: np.ufunc, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros(len(texts), np.int64)
        agg_func.at(lengths, words.text_of(span_starts), span_ends - span_starts)
        return lengths

    signals = {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": aggregate_span_lengths(
            np.add, *merge_overlapping_spans(starts, ends)
        ),
        "n_passage_words": aggregate_span_lengths(np.add, *passages),
        "longest_repeat": aggregate_span_lengths(np.maximum, starts, ends),
        "passages": build_span_list_array(
            np.bincount(text_idx, minlength=len(texts)),
            *(passages - words.bounds[text_idx]),
        ),
    }
    return pa.record_batch(signals).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
