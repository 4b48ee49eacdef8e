"""Detect and collapse periodic runs in text: words, lines or whole passages that repeat consecutively.

Such runs come from broken scrapers, padding and generated text, and teach a language model to loop. Each text is
searched independently (``run_search``) for periods of any length, so no shuffle is needed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, call_function, get

from tamis.functions.names import ColumnOrName, column
from tamis.llm.arrays import (
    Batches,
    build_list_array,
    sizes_to_offsets,
    ranges,
    merge_overlapping_spans,
)
from tamis.llm.corpus import select_keyed_texts, limit_arrow_batch_size
from tamis.llm.run_search import find_maximal_runs
from tamis.llm.words import (
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    to_utf8_bytes,
    iter_word_blocks,
)

_RUN_FIELDS = ["start", "length", "period"]
_OUTPUT_SCHEMA = (
    "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped bigint, text string"
)


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the collapsed ``text`` for each row of ``docs``.

    A run is a maximal periodic sequence of at least ``min_words`` words whose smallest ``period`` repeats at least
    twice. Runs may overlap or nest. They are sorted by ``start`` (a zero-based word index) and then by period. A word
    is dropped, along with its preceding whitespace, if it falls after the first period of any run. Words are compared
    exactly, including case.

    Null text is treated as empty and has no runs. Long texts are not truncated. Rows are processed independently, so
    ids may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words.")
    limit_arrow_batch_size(docs.sparkSession)
    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(partial(_collapse_runs, min_words=min_words), _OUTPUT_SCHEMA)
    )


def longest_run(runs: ColumnOrName) -> Column:
    """Return the longest of a document's ``runs``, or null if there are none. Ties go to the first run listed.

    The added ``exponent_milli`` field is the run's length divided by its period, in thousandths and rounded down.
    """
    runs = column(runs)
    longest = get(
        runs, array_position(runs["length"], array_max(runs["length"])).cast("int") - 1
    )
    return longest.withField(
        "exponent_milli",
        call_function("div", 1000 * longest["length"], longest["period"]),
    )


def _collapse_runs(batches: Batches, min_words: int) -> Batches:
    for rows, words in iter_word_blocks(batches, CASE_SENSITIVE_TABLE):
        starts, lengths, periods = find_maximal_runs(
            words.codes(), words.bounds, min_words
        )
        relative_starts = starts - words.bounds[words.text_of(starts)]
        runs = pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], _RUN_FIELDS
        )
        sort_order = np.argsort(starts + periods)
        span_starts, span_ends = merge_overlapping_spans(
            (starts + periods)[sort_order], (starts + lengths)[sort_order]
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "runs": build_list_array(
                    np.diff(np.searchsorted(starts, words.bounds)), runs
                ),
                "n_dropped": np.diff(
                    sizes_to_offsets(span_ends - span_starts)[
                        np.searchsorted(span_starts, words.bounds)
                    ]
                ),
                "text": _remove_word_spans(rows["text"], words, span_starts, span_ends),
            }
        )


def _remove_word_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> pa.StringArray:
    """Remove word spans from ``texts``. The spans must be sorted, and none may start at a text's first word."""
    data = np.frombuffer(b"".join(to_utf8_bytes(texts)), np.uint8)
    # Offsets in ``words`` include one extra byte before each text.
    offsets = words.text_starts - np.arange(1, len(texts) + 2)
    byte_starts = words.ends[span_starts - 1]
    byte_lengths = words.ends[span_ends - 1] - words.ends[span_starts - 1]
    remaining_bytes = np.delete(
        data, ranges(byte_starts - words.text_of(span_starts) - 1, byte_lengths)
    )
    offsets -= sizes_to_offsets(byte_lengths)[
        np.searchsorted(span_starts, words.bounds)
    ]
    return pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(remaining_bytes),
    )
