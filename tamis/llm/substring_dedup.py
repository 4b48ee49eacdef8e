"""Substring deduplication with prefix-partitioned suffix trees, based on ERa (Mansour et al., 2011).

The full suffix tree of the corpus is never materialised. It is sparse (see ``suffix_tree``) and built top-down:

1. Read only the head (first few words) of each suffix. A suffix with a unique head is a leaf and yields no repeats.
2. Read the remaining suffixes to their full depth and partition them by variable-length prefix. Each prefix is extended
   until its suffixes fit in memory.
3. Build a subtree for each group and derive the repeats from its deep internal nodes.

Fingerprints only determine which suffixes are compared. The comparison uses the actual words, so the result is exact.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tamis.llm.arrays import (
    Batches,
    runs,
    build_span_list_array,
    merge_overlapping_spans,
)
from tamis.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    WORD_SPANS_SCHEMA,
    join_on_doc_key,
    select_keyed_texts,
    take_doc_keys,
    materialize,
)
from tamis.llm.suffix_tree import (
    get_head_length,
    compute_repeat_extents,
    sample_suffixes,
)
from tamis.llm.words import (
    CASE_SENSITIVE_TABLE,
    hash_shingles,
    to_utf8_bytes,
    iter_word_blocks,
)
from tamis.operators.joins import join_lookup

_SUFFIXES_PER_BATCH = 10_000
# Periodic text is run-length encoded: one row covers a run of equal suffixes, the last starting ``run_words`` words later.
_SUFFIX_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, position bigint, run_words bigint, before string, words string"
)


def remove_repeats(
    docs: DataFrame, min_words: int = 35, group_size: int = 20_000
) -> DataFrame:
    """Remove all occurrences of every passage of at least ``min_words`` words that appears more than once in ``docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` with the passages removed and otherwise unchanged,
    ``n_words`` before removal, ``n_removed``, and ``spans``, the removed word ranges. Words are split on ASCII
    whitespace and compared verbatim. Occurrences may overlap and may be in the same document.

    ``group_size`` caps the number of suffixes per prefix that a task holds in memory. It does not affect the result.

    Null text is treated as empty, and long texts are never truncated. IDs may be null or duplicated; duplicate rows
    count as repeats, so the words are removed from both. Other columns are ignored, and empty input returns no rows.
    """
    if min_words < 1 or group_size < 1:
        raise ValueError("min_words and group_size must be positive.")
    texts = select_keyed_texts(docs)
    repeats = _find_repeat_spans(
        materialize(_find_candidate_suffixes(texts, min_words)), min_words, group_size
    )
    spans = materialize(
        repeats.groupBy(*DOC_KEY).agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )
    )
    return join_on_doc_key(texts, spans).mapInArrow(
        _remove_spans,
        f"doc_id bigint, text string, n_words bigint, n_removed bigint, spans {WORD_SPANS_SCHEMA}",
    )


def _find_candidate_suffixes(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the sampled suffixes whose head is not unique, along with their words.

    Collects the unique heads rather than the shared ones, because an aggregation finds them regardless of key skew.
    """
    heads = texts.mapInArrow(
        partial(_extract_heads, min_words=min_words),
        f"{DOC_KEY_SCHEMA}, head bigint, ordinal int, n_sampled int",
    )
    passthrough_aggs = [
        first(name).alias(name) for name in (*DOC_KEY, "ordinal", "n_sampled")
    ]
    unique_heads = (
        heads.groupBy("head")
        .agg(count("*").alias("n"), *passthrough_aggs)
        .filter(col("n") == 1)
    )
    unique_by_doc = unique_heads.groupBy(*DOC_KEY).agg(
        when(count("*") < F.max("n_sampled"), collect_list("ordinal")).alias("lone"),
        (count("*") == F.max("n_sampled")).alias("all_lone"),
    )
    candidate_docs = join_on_doc_key(texts, materialize(unique_by_doc)).filter(
        ~col("all_lone").eqNullSafe(True)
    )
    return candidate_docs.mapInArrow(
        partial(_extract_suffixes, min_words=min_words), _SUFFIX_SCHEMA
    )


def _extract_heads(batches: Batches, min_words: int) -> Batches:
    for rows, words in iter_word_blocks(batches, CASE_SENSITIVE_TABLE):
        head_hashes = hash_shingles(words.fingerprints(), get_head_length(min_words))
        starts, _, _ = sample_suffixes(words, head_hashes, min_words)
        doc_idx = words.text_of(starts)
        doc_offsets = np.searchsorted(starts, words.bounds).astype(np.int32)
        ordinal = np.arange(len(starts), dtype=np.int32) - doc_offsets[doc_idx]
        yield pa.record_batch(
            {
                **take_doc_keys(rows, doc_idx),
                "head": head_hashes[starts],
                "ordinal": ordinal,
                "n_sampled": np.diff(doc_offsets)[doc_idx],
            }
        )


def _extract_suffixes(batches: Batches, min_words: int) -> Batches:
    for rows, words in iter_word_blocks(batches, CASE_SENSITIVE_TABLE):
        sampled = np.stack(
            sample_suffixes(
                words,
                hash_shingles(words.fingerprints(), get_head_length(min_words)),
                min_words,
            )
        )
        n_unique = pc.list_value_length(rows["lone"]).fill_null(0).to_numpy()
        unique_idx = (
            np.repeat(np.searchsorted(sampled[0], words.bounds[:-1]), n_unique)
            + rows["lone"].flatten().to_numpy()
        )
        shared_idx = np.delete(np.arange(sampled.shape[1]), unique_idx)
        for offset in range(0, len(shared_idx), _SUFFIXES_PER_BATCH):
            batch_idx = shared_idx[offset : offset + _SUFFIXES_PER_BATCH]
            starts, context_starts, ends = sampled[:, batch_idx]
            doc_idx, left_context, suffix = (
                words.text_of(starts),
                words.phrases(context_starts, starts),
                words.phrases(starts, ends),
            )
            n_skipped = batch_idx - np.arange(len(batch_idx))
            phrase_codes = [
                phrases.dictionary_encode().indices.to_numpy()
                for phrases in (left_context, suffix)
            ]
            run_starts, run_lengths = runs(doc_idx, n_skipped, *phrase_codes)
            yield pa.record_batch(
                {
                    **take_doc_keys(rows, doc_idx[run_starts]),
                    "position": starts[run_starts] - words.bounds[doc_idx[run_starts]],
                    "run_words": starts[run_starts + run_lengths - 1]
                    - starts[run_starts],
                    "before": left_context.take(run_starts),
                    "words": suffix.take(run_starts),
                }
            )


def _find_repeat_spans(
    suffixes: DataFrame, min_words: int, group_size: int
) -> DataFrame:
    """Return the spans of all repeats as the ``DOC_KEY`` columns, ``start`` and ``end``. Spans may overlap."""
    groups, oversized = partition_by_prefix(
        suffixes, get_head_length(min_words), group_size
    )
    span_dfs = [_find_subtree_repeats(groups, min_words)]
    if oversized is not None:
        # Sampled suffixes can diverge right after their head and still belong to the same repeat, so they must not be
        # partitioned by a longer prefix. For skewed heads, switch to a dense tree, which can be split at any depth.
        groups, oversized = partition_by_prefix(
            materialize(_expand_sampled_suffixes(oversized, min_words)),
            min_words,
            group_size,
        )
        span_dfs.append(_find_subtree_repeats(groups, min_words))
    if oversized is not None:
        # A prefix whose group is still oversized at full depth is itself a repeat, so its suffixes need no comparison.
        end = col("position") + col("run_words") + min_words
        span_dfs.append(
            oversized.select(*DOC_KEY, col("position").alias("start"), end.alias("end"))
        )
    return reduce(DataFrame.unionByName, span_dfs)


def _expand_sampled_suffixes(sampled: DataFrame, min_words: int) -> DataFrame:
    """Expand each sampled suffix into one suffix per window that selected it."""
    left_context = array_remove(split("before", " "), "")
    with_context = sampled.withColumns(
        {
            "n_before": size(left_context),
            "stretch": concat(left_context, split("words", " ")),
        }
    )
    return with_context.withColumn(
        "shift", explode(sequence(lit(0), size("stretch") - min_words))
    ).select(
        *DOC_KEY,
        (col("position") - col("n_before") + col("shift")).alias("position"),
        "run_words",
        lit("").alias("before"),
        array_join(F.slice("stretch", col("shift") + 1, min_words), " ").alias("words"),
    )


def partition_by_prefix(
    suffixes: DataFrame, max_depth: int, group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each row the shortest ``prefix`` of its ``words`` that is shared by at most ``group_size`` rows.

    The prefix length doubles from one word up to ``max_depth``. Rows whose group is still oversized at that depth are
    returned as a second DataFrame, or ``None`` if there are none.
    """
    groups, oversized, depth = [], suffixes, 0
    while oversized is not None and depth < max_depth:
        depth = min(max(1, 2 * depth), max_depth)
        prefixed_df = oversized.withColumn(
            "prefix", substring_index("words", " ", depth)
        )
        skewed_prefixes = materialize(
            prefixed_df.groupBy("prefix").count().filter(col("count") > group_size)
        )
        if skewed_prefixes.isEmpty():
            oversized = None
        else:
            joined_df = join_lookup(prefixed_df, skewed_prefixes, ["prefix"], "left")
            oversized = materialize(
                joined_df.filter(col("count").isNotNull()).drop("prefix", "count")
            )
            prefixed_df = joined_df.filter(col("count").isNull()).drop("count")
        groups.append(prefixed_df)
    return reduce(DataFrame.unionByName, groups), oversized


def _find_subtree_repeats(groups: DataFrame, min_words: int) -> DataFrame:
    partitioned_df = (
        groups.withColumn("prefix", xxhash64("prefix"))
        .repartition("prefix")
        .sortWithinPartitions("prefix")
    )
    return partitioned_df.mapInArrow(
        partial(_walk_subtrees, min_words=min_words),
        f"{DOC_KEY_SCHEMA}, start bigint, end bigint",
    )


def _walk_subtrees(batches: Batches, min_words: int) -> Batches:
    for leaves in _rebatch_by_prefix(batches):
        # Insert run-length encoded rows twice, since a run is a repeat of itself.
        is_run = leaves["run_words"].to_numpy() > 0
        expanded = leaves.take(
            np.append(np.arange(len(leaves)), np.flatnonzero(is_run))
        )
        left, right = compute_repeat_extents(
            to_utf8_bytes(expanded["words"]),
            to_utf8_bytes(expanded["before"]),
            min_words,
        )
        repeat_idx = np.flatnonzero(right[: len(leaves)])
        position, run_words = (
            leaves[name].to_numpy()[repeat_idx] for name in ("position", "run_words")
        )
        yield pa.record_batch(
            {
                **take_doc_keys(leaves, repeat_idx),
                "start": position - left[repeat_idx],
                "end": position + run_words + right[repeat_idx],
            }
        )


def _rebatch_by_prefix(batches: Batches) -> Batches:
    """Regroup batches sorted by ``prefix`` so that no prefix is split across batches."""
    buffered = []
    for batch in batches:
        prefixes = batch["prefix"].to_numpy()
        last_group_start = int(np.searchsorted(prefixes, prefixes[-1]))
        if last_group_start or (
            buffered and buffered[-1]["prefix"][-1].as_py() != prefixes[-1]
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _remove_spans(batches: Batches) -> Batches:
    for rows, words in iter_word_blocks(batches, CASE_SENSITIVE_TABLE):
        spans = rows["spans"].flatten()
        word_offsets = np.repeat(
            words.bounds[:-1],
            pc.list_value_length(rows["spans"]).fill_null(0).to_numpy(),
        )
        starts, ends = merge_overlapping_spans(
            *(spans.field(name).to_numpy() + word_offsets for name in ("start", "end"))
        )
        doc_idx = words.text_of(starts)
        byte_ranges = (
            np.stack([words.starts[starts], words.ends[ends - 1]], axis=1)
            - words.text_starts[doc_idx, None]
        )
        texts = to_utf8_bytes(rows["text"])
        for first_span, n_spans in zip(*runs(doc_idx)):
            text, boundaries = texts[doc_idx[first_span]], [
                0,
                *byte_ranges[first_span : first_span + n_spans].ravel(),
                None,
            ]
            texts[doc_idx[first_span]] = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.bincount(doc_idx, ends - starts, len(rows)).astype(
                    np.int64
                ),
                "spans": build_span_list_array(
                    np.bincount(doc_idx, minlength=len(rows)),
                    *([starts, ends] - words.bounds[doc_idx]),
                ),
            }
        )
