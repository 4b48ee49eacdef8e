"""Compute exact counts of a corpus's frequent phrases using one FM-index per shard.

Each task splits its input texts into fixed-size shards and indexes them with shard-local word ids. This avoids
shuffling text or sharing a vocabulary, and a dominant language or phrase causes no skew. Each shard emits a phrase
once with its partial count, and Spark sums the counts across shards.

Most phrases are rare, but a single shard cannot tell which. Two cheaper passes therefore count fingerprints, first of
unigrams and bigrams and then of trigrams, and build size-bounded Bloom filters that let the shards prune phrases not
worth extending. The false positive rate rises once the corpus outgrows a filter, but there are no false negatives. The
final counts are aggregated by phrase text rather than by fingerprint.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit

from tamis.llm.arrays import Batches, build_list_array, release_memory, mix64, unpacked
from tamis.llm.bucket_sums import find_frequent_keys
from tamis.llm.corpus import LARGE_ROW_WRITE_OPTIONS, materialize
from tamis.llm.fm_index import (
    SEPARATOR_ID,
    FmIndex,
    PhraseBatch,
    compute_bidirectional_bwt,
)
from tamis.llm.words import LOWERCASE_TABLE, TokenizedTexts, block_slices, to_utf8_bytes

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 4 << 20
MAX_FILTER_SLOTS = 1 << 22

# Clause delimiters. Phrases never cross them.
_CLAUSE_ENDS = b".,;:!?\n\x0b\x0c\r"
_IS_CLAUSE_END = bytes(byte in _CLAUSE_ENDS for byte in range(256))
_SPELLING = LOWERCASE_TABLE.translate(
    bytes.maketrans(_CLAUSE_ENDS, b" " * len(_CLAUSE_ENDS))
)

_SHARD = (
    "n_words bigint, lang array<string>, word array<string>, left binary, right binary"
)
# Maximum phrase length for each fingerprint-counting pass.
_FILTERING_PASSES = (2, 3)
_FINGERPRINTS_PER_SLOT = 4


def build_phrase_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build and materialize an index with one row per shard of ``docs``.

    Each row holds the shard's two Burrows-Wheeler transforms and the language and word for each word id.

    Words are split on spaces and tabs, and A-Z is lowercased. Punctuation and line breaks end a clause. A null or
    missing ``lang`` defaults to ``UNKNOWN_LANGUAGE``, null text is treated as empty, and a text larger than
    ``shard_bytes`` gets its own shard. Every row is counted, regardless of its id.
    """
    lang = col("lang") if "lang" in docs.columns else lit(None)
    texts = docs.select(
        coalesce(lang.cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        col("text").cast("string"),
    )
    return materialize(
        texts.mapInArrow(partial(_index_shards, shard_bytes=shard_bytes), _SHARD),
        LARGE_ROW_WRITE_OPTIONS,
    )


def find_frequent_phrases(
    index: DataFrame, min_count: int, max_words: int
) -> DataFrame:
    """Return all phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    The output columns are ``lang``, ``phrase``, ``n_words`` and ``count``. Overlapping occurrences are counted. The
    row for the empty phrase holds the total word count of its language.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase has at least one word and occurs at least once.")
    n_words = index.agg(F.sum("n_words")).first()[0] or 0
    filters = ()
    for max_length in (length for length in _FILTERING_PASSES if length <= max_words):
        emit_counts = partial(
            _emit_fingerprint_counts, filters=filters, max_words=max_length
        )
        n_lengths = max_length - len(filters)
        frequent_df = find_frequent_keys(
            index, emit_counts, "fingerprint int", n_lengths * n_words, min_count
        )
        filters += (_build_bloom_filter(frequent_df),) * n_lengths
    emit_counts = partial(_emit_phrase_counts, filters=filters, max_words=max_words)
    return find_frequent_keys(
        index,
        emit_counts,
        "lang string, phrase string, n_words int",
        max_words * n_words,
        min_count,
    )


def _build_bloom_filter(frequent_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter over ``fingerprint``. Slots are aggregated in Spark, so only the filter is collected."""
    n_slots = min(
        1 << (frequent_df.count() // _FINGERPRINTS_PER_SLOT).bit_length(),
        MAX_FILTER_SLOTS,
    )

    def emit_slot_bits(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                [*_compute_bloom_bits(batch["fingerprint"].to_numpy(), n_slots)],
                ["slot", "bits"],
            )

    slot_bits_df = frequent_df.mapInArrow(emit_slot_bits, "slot bigint, bits bigint")
    slots, bits = slot_bits_df.groupBy("slot").agg(bit_or("bits")).toArrow().columns
    bloom = np.zeros(n_slots, np.int64)
    bloom[slots.to_numpy()] = bits.to_numpy()
    return bloom


def _compute_bloom_bits(
    fingerprints: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the low 32 bits of each fingerprint to a 64-bit filter slot and a mask of three bits within that slot."""
    hashes = mix64(fingerprints.astype(np.int32).astype(np.int64))
    return hashes % n_slots, 1 << (hashes >> 46 & 63) | 1 << (
        hashes >> 52 & 63
    ) | 1 << (hashes >> 58 & 63)


def _index_shards(batches: Batches, shard_bytes: int) -> Batches:
    for batch in batches:
        # Spark's batches slightly exceed the size limit. Splitting exactly at the limit would leave a tiny second shard.
        is_single_shard = batch["text"].nbytes < 1.5 * shard_bytes
        for row_slice in (
            [slice(None)]
            if is_single_shard
            else block_slices(batch["text"], shard_bytes)
        ):
            sequence, vocabulary = _encode_word_ids(
                batch["lang"][row_slice], to_utf8_bytes(batch["text"][row_slice])
            )
            left, right = (
                [_encode_byte_planes(bwt)]
                for bwt in compute_bidirectional_bwt(sequence)
            )
            yield pa.record_batch(
                {
                    "n_words": [np.count_nonzero(sequence)],
                    **vocabulary,
                    "left": left,
                    "right": right,
                }
            )
    release_memory()


def _encode_word_ids(langs: pa.Array, texts: list[bytes]) -> tuple[np.ndarray, dict]:
    """Return the texts as one-based word ids with ``SEPARATOR_ID`` around each clause, along with the vocabulary.

    Each id identifies a (word, language) pair.
    """
    words = TokenizedTexts(texts, _SPELLING)
    encoded_langs = langs.dictionary_encode()
    encoded_words = words.dictionary_encoded()
    n_languages = len(encoded_langs.dictionary)
    pair_keys = encoded_words.indices.to_numpy() * np.int64(n_languages) + np.repeat(
        encoded_langs.indices.to_numpy(), words.counts
    )
    ids = pa.array(pair_keys).dictionary_encode()
    # Assign small ids to frequent words for better compression.
    frequency_order = np.argsort(-np.bincount(ids.indices.to_numpy()), kind="stable")
    word_indices, lang_indices = np.divmod(
        ids.dictionary.to_numpy()[frequency_order], n_languages
    )
    vocabulary = {
        "lang": build_list_array(
            [len(lang_indices)], encoded_langs.dictionary.take(lang_indices)
        ),
        "word": build_list_array(
            [len(word_indices)],
            encoded_words.dictionary.take(word_indices)
            .cast(pa.binary())
            .view(pa.string()),
        ),
    }

    is_clause_start = np.zeros(len(ids) + 1, bool)
    clause_ends = np.flatnonzero(
        np.frombuffer(b".".join([b"", *texts, b""]).translate(_IS_CLAUSE_END), bool)
    )
    is_clause_start[np.searchsorted(words.starts, clause_ends)] = True
    sequence = (np.argsort(frequency_order).astype(np.int32) + 1)[
        ids.indices.to_numpy()
    ]
    return (
        np.insert(sequence, np.flatnonzero(is_clause_start), SEPARATOR_ID),
        vocabulary,
    )


def _encode_byte_planes(ids: np.ndarray) -> bytes:
    """Serialize ids one byte plane at a time, lowest first, so that the mostly zero high bytes are contiguous."""
    return ids.view(np.uint8).reshape(-1, ids.itemsize).T.tobytes()


def _decode_bwt(shard: pa.RecordBatch, side: str) -> np.ndarray:
    return (
        np.column_stack(np.split(unpacked(shard[side], np.uint8), 4))
        .view(np.int32)
        .ravel()
    )


def _hash_languages(names: pa.Array) -> np.ndarray:
    return mix64(
        np.array([zlib.crc32(name) for name in to_utf8_bytes(names)], np.int64)
    )


def _iter_shards(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _compute_word_fingerprints(shard: pa.RecordBatch) -> np.ndarray:
    """Hash the language and word of each id, starting at id 1. The hashes are consistent across shards."""
    encoded_langs = shard["lang"].flatten().dictionary_encode()
    words = TokenizedTexts(to_utf8_bytes(pc.binary_join(shard["word"], " ")))
    return mix64(
        words.fingerprints()
        + _hash_languages(encoded_langs.dictionary)[encoded_langs.indices.to_numpy()]
    )


def _iter_candidate_phrases(
    shard: pa.RecordBatch, filters: Sequence[np.ndarray], max_words: int
) -> Iterator[tuple[PhraseBatch, np.ndarray]]:
    """Yield possibly frequent phrases and their fingerprints by length. ``filters`` prunes the first few lengths."""
    word_fingerprints = _compute_word_fingerprints(shard)

    def hash_phrases(word_ids: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, x: mix64(3 * acc + x), word_fingerprints[word_ids - 1]
        )

    def may_be_frequent(word_ids: np.ndarray) -> np.ndarray:
        if len(word_ids) > len(filters):
            return np.ones(word_ids.shape[1], bool)
        bloom = filters[len(word_ids) - 1]
        slots, bits = _compute_bloom_bits(hash_phrases(word_ids), len(bloom))
        return bloom[slots] & bits == bits

    index = FmIndex([_decode_bwt(shard, side) for side in ("left", "right")])
    return (
        (phrases, hash_phrases(phrases.words))
        for phrases in index.phrases(max_words, may_be_frequent)
    )


def _emit_fingerprint_counts(
    batches: Batches, filters: Sequence[np.ndarray], max_words: int
) -> Batches:
    """Yield per-shard fingerprint counts for the phrase lengths that have no filter yet."""
    for shard in _iter_shards(batches):
        for phrases, fingerprints in islice(
            _iter_candidate_phrases(shard, filters, max_words), len(filters), None
        ):
            high_bits = (fingerprints >> 32).astype(np.int32)
            low_bits = fingerprints.astype(np.int32)
            yield pa.record_batch(
                {"hash": high_bits, "fingerprint": low_bits, "count": phrases.counts}
            )


def _emit_phrase_counts(
    batches: Batches, filters: Sequence[np.ndarray], max_words: int
) -> Batches:
    def build_batch(
        hashes: np.ndarray,
        langs: pa.Array,
        phrases: pa.Array,
        n_words: int,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        lengths = np.full(len(counts), n_words, np.int32)
        return pa.record_batch(
            {
                "hash": hashes,
                "lang": langs,
                "phrase": phrases,
                "n_words": lengths,
                "count": counts,
            }
        )

    for shard in _iter_shards(batches):
        langs, words = shard["lang"].flatten(), shard["word"].flatten()
        encoded_langs = langs.dictionary_encode()
        ids = _decode_bwt(shard, "left")
        lang_names = encoded_langs.dictionary
        lang_totals = np.bincount(
            encoded_langs.indices.to_numpy()[ids[ids != SEPARATOR_ID] - 1]
        )
        yield build_batch(
            _hash_languages(lang_names),
            lang_names,
            pa.repeat("", len(lang_totals)),
            0,
            lang_totals,
        )
        for (word_ids, _, counts), fingerprints in _iter_candidate_phrases(
            shard, filters, max_words
        ):
            phrases = pc.binary_join_element_wise(
                *(words.take(position_ids - 1) for position_ids in word_ids), " "
            )
            yield build_batch(
                fingerprints,
                langs.take(word_ids[0] - 1),
                phrases,
                len(word_ids),
                counts,
            )
