"""Benchmark decontamination using a set containment join with prefix filtering.

Each window of a benchmark item is a set of shingles at known offsets. Under any ordering of that set, a text that
meets the containment threshold must contain one of the first few shingles. Shingles are ordered by ascending corpus
frequency, and only that prefix is joined with the documents. Each match aligns the window with a position in the
document. It is verified by checking that the window fits within the document and comparing the words there.

The benchmark may be of any size. Tasks that scan the corpus receive a bounded-size bitmap filter, whose false
positives are eliminated by the join. Windows are broadcast only if their measured size is small. Otherwise, windows
that match many documents are salted to avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
)

from tamis.functions.names import columns
from tamis.llm.arrays import Batches, build_list_array, ranges
from tamis.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_keyed_texts,
    take_doc_keys,
    materialize,
    join_results_as_struct,
)
from tamis.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    hash_shingles,
    iter_word_blocks,
)
from tamis.operators.joins import join_lookup

SHINGLE_WORDS = 3
_FILTER_BITS_PER_TOKEN = 1024
_MAX_FILTER_BITS = 1 << 28
_ROWS_AT_ONCE = 20_000
_PROBE = "struct<token: bigint, position: bigint, n_before: bigint, context: string>"


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    containment_percent: int = 100,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the entire item if it is shorter. It matches wherever a document has at least
    ``containment_percent`` of its shingles at the same relative offsets; the default requires an exact match.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match),
    ``item_ids`` (sorted), ``spans`` (the word ranges of the matches) and ``contaminated``, which is true if there is a
    match and the matches cover at least ``min_hit_percent`` of the words.

    Null text is treated as empty, and texts are never truncated. Document ids may be null or duplicated. Benchmark
    rows with the same id count as one item. Items with a null id contribute to ``n_hit`` but not to ``item_ids``. An
    empty benchmark matches nothing. Other columns are ignored, and empty ``docs`` produces no rows.
    """
    return _compute_overlap(
        docs, benchmark, window_words, min_hit_percent, containment_percent
    ).drop("text_hash")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    containment_percent: int = 100,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    overlap = _compute_overlap(
        docs, benchmark, window_words, min_hit_percent, containment_percent
    )
    joined, contaminated_key = join_results_as_struct(
        docs, materialize(overlap.filter("contaminated").select(*DOC_KEY).distinct())
    )
    return joined.filter(contaminated_key.isNull()).select(*columns(docs.columns))


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_hit_percent: int,
    containment_percent: int,
) -> DataFrame:
    if window_words < 1 or not 0 < containment_percent <= 100:
        raise ValueError(
            "A window has at least one word, and containment lies above 0 and at most at 100."
        )
    texts = select_keyed_texts(docs)
    item_windows = materialize(
        benchmark.select("item_id", col("text").cast("string")).mapInArrow(
            partial(_extract_windows, window_words=window_words),
            f"item_id {dict(benchmark.dtypes)['item_id']}, window string, width bigint, tokens array<bigint>",
        )
    )
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    prefixes = materialize(
        _select_prefix_tokens(item_windows, texts, widths, containment_percent)
    )
    scanned = materialize(
        texts.mapInArrow(
            partial(
                _emit_probes,
                wanted=_build_token_filter(prefixes),
                widths=widths,
                window_words=window_words,
            ),
            f"{DOC_KEY_SCHEMA}, n_words bigint, probe {_PROBE}",
        )
    )
    probes = scanned.filter(col("probe").isNotNull()).select(
        *DOC_KEY, "n_words", "probe.*"
    )
    matches = materialize(_verify(join_lookup(probes, prefixes, ["token"])))
    spans = matches.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    window_to_item = item_windows.select("window", "item_id").distinct()
    matched_items = join_lookup(
        matches.select(*DOC_KEY, "window"), window_to_item, ["window"]
    )
    items_per_doc = matched_items.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    n_hit = col("n_hit")
    return (
        join_on_doc_key(
            join_on_doc_key(scanned.filter(col("probe").isNull()), spans), items_per_doc
        )
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .select(
            *DOC_KEY,
            "n_words",
            _covered(col("spans")).alias("n_hit"),
            "item_ids",
            "spans",
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
        )
    )


def _extract_windows(batches: Batches, window_words: int) -> Batches:
    for batch, words in iter_word_blocks(batches, ALPHANUMERIC_TABLE):
        fingerprints = words.fingerprints()
        window_lengths = np.minimum(words.counts, window_words)
        for width in range(1, SHINGLE_WORDS + 1):
            item_indices = np.flatnonzero(
                np.minimum(window_lengths, SHINGLE_WORDS) == width
            )
            tokens = hash_shingles(fingerprints, width)
            starts = ranges(
                words.bounds[item_indices],
                (words.counts - window_lengths + 1)[item_indices],
            )
            for offset in range(0, len(starts), _ROWS_AT_ONCE):
                batch_starts = starts[offset : offset + _ROWS_AT_ONCE]
                row_indices = words.text_of(batch_starts)
                n_tokens = window_lengths[row_indices] - width + 1
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(row_indices),
                        "window": words.phrases(
                            batch_starts, batch_starts + window_lengths[row_indices]
                        ),
                        "width": np.full(len(batch_starts), width),
                        "tokens": build_list_array(
                            n_tokens, tokens[ranges(batch_starts, n_tokens)]
                        ),
                    }
                )


def _select_prefix_tokens(
    item_windows: DataFrame,
    texts: DataFrame,
    widths: Sequence[int],
    containment_percent: int,
) -> DataFrame:
    """Select the rarest tokens of each distinct window: one more than a match is allowed to miss."""
    n_tokens = size("tokens")
    tokens = (
        item_windows.select("window", "width", "tokens")
        .distinct()
        .select(
            "window",
            "width",
            (n_tokens - ceil(n_tokens * containment_percent / 100)).alias("may_lack"),
            posexplode("tokens").alias("offset", "token"),
        )
    )
    counts = texts.select("text").mapInArrow(
        partial(_count_tokens, wanted=_build_token_filter(tokens), widths=widths),
        "token bigint, n bigint",
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "token", "offset"
    )
    return (
        tokens.join(
            counts.groupBy("token").agg(F.sum("n").alias("frequency")), "token", "left"
        )
        .withColumn("rank", row_number().over(rarest_first))
        .filter(col("rank") <= col("may_lack") + 1)
        .drop("rank", "frequency")
    )


def _build_token_filter(tokens: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by each ``token``'s low bits. Its size is a power of two, up to ``_MAX_FILTER_BITS``."""
    n_bits = min(
        1 << (_FILTER_BITS_PER_TOKEN * max(tokens.count(), 1) - 1).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_positions = tokens.select(col("token").bitwiseAND(n_bits - 1).alias("place"))
    bitmasks = (
        bit_positions.groupBy(shiftright("place", 6))
        .agg(bit_or(expr("shiftleft(1L, int(place % 64))")))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[bitmasks.column(0).to_numpy()] = bitmasks.column(1).to_numpy()
    return bitmap


def _filter_shingles(
    words: TokenizedTexts, wanted: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hashes of the shingles that pass the ``wanted`` bitmap, in bounded batches."""
    fingerprints = words.fingerprints()
    for width in widths:
        tokens = hash_shingles(fingerprints, width)
        starts = np.flatnonzero(
            (wanted[(tokens >> 6) & (len(wanted) - 1)] >> (tokens & 63)) & 1
        )
        starts = starts[starts + width <= words.bounds[words.text_of(starts) + 1]]
        for offset in range(0, len(starts), _ROWS_AT_ONCE):
            batch_starts = starts[offset : offset + _ROWS_AT_ONCE]
            yield batch_starts, tokens[batch_starts]


def _count_tokens(
    batches: Batches, wanted: np.ndarray, widths: Sequence[int]
) -> Batches:
    for _, words in iter_word_blocks(batches, ALPHANUMERIC_TABLE):
        for _, tokens in _filter_shingles(words, wanted, widths):
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "n"]
            )


def _emit_probes(
    batches: Batches, wanted: np.ndarray, widths: Sequence[int], window_words: int
) -> Batches:
    """Emit one row with a null ``probe`` per document, plus one probe row per shingle that passes the filter."""
    field_names = ["token", "position", "n_before", "context"]
    probe_type = pa.struct(
        zip(field_names, [pa.int64(), pa.int64(), pa.int64(), pa.string()])
    )
    for batch, words in iter_word_blocks(batches, ALPHANUMERIC_TABLE):
        keys = {name: batch[name] for name in DOC_KEY}
        yield pa.record_batch(
            {**keys, "n_words": words.counts, "probe": pa.nulls(len(batch), probe_type)}
        )
        for starts, tokens in _filter_shingles(words, wanted, widths):
            row_indices = words.text_of(starts)
            positions = starts - words.bounds[row_indices]
            n_before = np.minimum(positions, window_words - 1)
            context = words.phrases(
                starts - n_before,
                np.minimum(starts + window_words, words.bounds[row_indices + 1]),
            )
            probes = pa.StructArray.from_arrays(
                [tokens, positions, n_before, context], field_names
            )
            yield pa.record_batch(
                {
                    **take_doc_keys(batch, row_indices),
                    "n_words": words.counts[row_indices],
                    "probe": probes,
                }
            )


def _verify(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose aligned window fits within the document and meets the containment threshold."""
    expected = col("expected")
    actual = col("found")
    width = col("width").cast("int")
    start = col("position") - col("offset")
    end = start + size(expected)
    slice_start = greatest(col("n_before") - col("offset") + 1, lit(1)).cast("int")
    offsets = sequence(lit(1), size(expected) - width + 1)
    mismatches = F.filter(
        offsets,
        lambda offset: F.slice(expected, offset, width)
        != F.slice(actual, offset, width),
    )
    return (
        candidates.withColumn("expected", split("window", " "))
        .filter((start >= 0) & (end <= col("n_words")))
        .withColumn(
            "found", F.slice(split("context", " "), slice_start, size(expected))
        )
        .filter(
            (actual == expected)
            | ((col("may_lack") > 0) & (size(mismatches) <= col("may_lack")))
        )
        .select(*DOC_KEY, "window", start.alias("start"), end.alias("end"))
    )


def _covered(sorted_spans: Column) -> Column:
    """Count the positions covered by the union of the spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_added = max_end - greatest(acc["reach"], span["start"])
        return struct(max_end.alias("reach"), (acc["total"] + n_added).alias("total"))

    zero = lit(0).cast("bigint")
    return aggregate(
        sorted_spans, struct(zero.alias("reach"), zero.alias("total")), merge_span
    )["total"]
