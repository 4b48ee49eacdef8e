"""Build the document-by-shingle incidence matrix, compacted for multiplication with its own transpose.

The matrix is partitioned into column blocks. Columns that occur in only one document cannot contribute to an overlap
and are dropped. Columns with identical document sets are merged into one weighted column, so a duplicated text or
passage costs one entry per document regardless of its length. Shingles and document sets are identified by 64-bit
fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size

from tamis.llm.arrays import (
    Batches,
    batch_by_size,
    is_duplicate_key,
    build_list_array,
    is_run_start,
    ranges,
    release_memory,
    runs,
    mix64,
    unpacked,
)
from tamis.llm.corpus import DOC_KEY_SCHEMA, materialize
from tamis.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    hash_shingles,
    iter_word_blocks,
)
from tamis.runtime import target_task_count

_ENTRIES_PER_BATCH = 1 << 19
_PACKED_ENTRIES_SCHEMA = "block bigint, columns binary, docs binary"
_SAMPLES_PER_BLOCK = 512
# A column that would fill 1/16 of its block is a hot key and is spread across all blocks to avoid skew.
_HOT_SAMPLES = _SAMPLES_PER_BLOCK // 16
_HOT_SHARE = 2**-22
HOT_FREQUENCY = np.iinfo(np.int32).max


def build_incidence_matrix(
    texts: DataFrame, width: int, block_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle set size of each text and the matrix entries of the shared columns.

    The first DataFrame has the key columns and ``size``. The second has ``doc_id``, ``column``, ``weight``, and the
    column's document ``frequency`` and ``leader`` (its smallest document id). A hot column has the frequency
    ``HOT_FREQUENCY`` and uses its own id as ``leader``. The entries are partitioned by document.
    """
    doc_stats = materialize(
        texts.mapInArrow(
            partial(
                _count_and_sample_shingles,
                width=width,
                sample_every=math.ceil(block_entries / _SAMPLES_PER_BLOCK),
            ),
            f"{DOC_KEY_SCHEMA}, size bigint, sample array<bigint>",
        )
    )
    n_entries, n_samples = doc_stats.agg(F.sum("size"), F.sum(size("sample"))).first()
    n_blocks = max(
        target_task_count(texts.sparkSession),
        math.ceil((n_entries or 0) / block_entries),
    )
    # Sampling only affects partitioning; every column is still counted. At most 1 / _HOT_SHARE columns can be hot.
    sample_counts = (
        doc_stats.select(explode("sample").alias("column")).groupBy("column").count()
    )
    hot_columns = sample_counts.filter(
        col("count") >= max(_HOT_SAMPLES, (n_samples or 0) * _HOT_SHARE)
    )
    hot = np.sort(hot_columns.select("column").toArrow()["column"].to_numpy())

    def compact_block(block: pa.Table) -> pa.Table:
        compacted = _compact_shared_columns(
            unpacked(block["columns"], np.int64), unpacked(block["docs"], np.int64), hot
        )
        release_memory()
        return compacted

    entries = (
        texts.filter(col("doc_id").isNotNull())
        .select("doc_id", "text")
        .mapInArrow(
            partial(_partition_entries, width=width, n_blocks=n_blocks, hot=hot),
            _PACKED_ENTRIES_SCHEMA,
        )
        .groupBy("block")
        .applyInArrow(
            compact_block,
            "doc_id bigint, column bigint, frequency int, leader bigint, weight int",
        )
        .repartition("doc_id")
        .groupBy("doc_id", "column", "frequency", "leader")
        .agg(F.sum("weight").alias("weight"))
    )
    return doc_stats.drop("sample"), entries


def _get_distinct_shingles(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and fingerprint of each text's distinct shingles.

    A non-empty text with fewer than ``width`` words yields a single shingle.
    """
    word_hashes = words.fingerprints()
    shingle_hashes = hash_shingles(word_hashes, width)
    shingles_by_text = [
        (
            np.sort(shingle_hashes[start : start + n - width + 1])
            if n >= width
            else hash_shingles(word_hashes[start : start + n], n or 1)
        )
        for start, n in zip(words.bounds.tolist(), words.counts.tolist())
    ]
    text_idx = np.repeat(
        np.arange(len(shingles_by_text)),
        [len(shingles) for shingles in shingles_by_text],
    )
    columns = np.concatenate(shingles_by_text)
    is_distinct = is_run_start(text_idx, columns)
    return text_idx[is_distinct], columns[is_distinct]


def _count_and_sample_shingles(
    batches: Batches, width: int, sample_every: int
) -> Batches:
    for rows, words in iter_word_blocks(batches, LOWERCASE_TABLE):
        text_idx, columns = _get_distinct_shingles(words, width)
        salt = mix64(rows["doc_id"].fill_null(0).to_numpy())
        sample_idx = np.flatnonzero(
            (columns + salt[text_idx]).view(np.uint64)
            <= np.iinfo(np.uint64).max // sample_every
        )
        sizes, n_sampled = (
            np.bincount(indices, minlength=len(rows))
            for indices in (text_idx, text_idx[sample_idx])
        )
        yield rows.drop_columns("text").append_column(
            "size", pa.array(sizes)
        ).append_column("sample", build_list_array(n_sampled, columns[sample_idx]))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _partition_entries(
    batches: Batches, width: int, n_blocks: int, hot: np.ndarray
) -> Batches:
    """Hash-partition the entries into blocks, packing many entries into each output row."""

    def iter_entries() -> Iterator[np.ndarray]:
        for rows, words in iter_word_blocks(batches, LOWERCASE_TABLE):
            text_idx, columns = _get_distinct_shingles(words, width)
            yield np.stack([columns, rows["doc_id"].to_numpy()[text_idx]])

    for chunks in batch_by_size(
        iter_entries(), lambda chunk: chunk.shape[1], _ENTRIES_PER_BATCH
    ):
        columns, doc_ids = np.concatenate(chunks, axis=1)
        block_ids = (
            np.where(_isin_sorted(columns, hot), mix64(doc_ids), columns) % n_blocks
        )
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(n_blocks)), kind="stable"
        )
        starts, _ = runs(block_ids[order])
        packed_arrays = {
            name: pa.array(
                [
                    block_values.tobytes()
                    for block_values in np.split(values[order], starts)[1:]
                ],
                pa.binary(),
            )
            for name, values in (("columns", columns), ("docs", doc_ids))
        }
        yield pa.record_batch({"block": block_ids[order[starts]], **packed_arrays})


def _compact_shared_columns(
    columns: np.ndarray, doc_ids: np.ndarray, hot: np.ndarray
) -> pa.Table:
    """Drop a block's single-document columns and merge its identical columns.

    Hot columns are left unchanged because each block holds only some of their entries.
    """
    order = np.argsort(columns)
    sorted_columns = columns[order]
    order = order[is_duplicate_key(sorted_columns) | _isin_sorted(sorted_columns, hot)]
    order = order[np.lexsort((doc_ids[order], columns[order]))]
    order = order[is_run_start(columns[order], doc_ids[order])]
    columns, doc_ids = columns[order], doc_ids[order]

    starts, n_docs = runs(columns)
    is_hot = _isin_sorted(columns[starts], hot)
    column_ids = np.where(
        is_hot, columns[starts], np.add.reduceat(mix64(doc_ids), starts) + n_docs
    )
    _, unique_idx, weights = np.unique(
        column_ids, return_index=True, return_counts=True
    )
    per_column = {
        "column": column_ids[unique_idx],
        "frequency": np.where(is_hot, HOT_FREQUENCY, n_docs)[unique_idx].astype(
            np.int32
        ),
        "leader": np.where(is_hot, column_ids, doc_ids[starts])[unique_idx],
        "weight": weights.astype(np.int32),
    }
    per_entry = {
        name: np.repeat(values, n_docs[unique_idx])
        for name, values in per_column.items()
    }
    return pa.table(
        {"doc_id": doc_ids[ranges(starts[unique_idx], n_docs[unique_idx])], **per_entry}
    )
