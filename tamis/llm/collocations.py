"""Per-language collocation mining: find word sequences that occur far more often than their parts would predict.

Collocations reveal boilerplate, templates and names in a corpus, and are candidates for multi-word tokens. All counts
are exact and come from ``phrase_index``; this module only processes the table of frequent phrases.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_union,
    call_function,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    flatten,
    greatest,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tamis.llm.phrase_index import build_phrase_index, find_frequent_phrases
from tamis.operators.joins import join_salted
from tamis.runtime import target_task_count

_PHRASE_KEY = ["lang", "phrase"]
_N_TOP_K_SLICES = 256
# The product of two counts can overflow 64 bits.
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    per_language: int = 2000,
) -> DataFrame:
    """Return the top ``per_language`` phrases from ``score_phrases`` for each ``lang``, with a 1-based ``rank``.

    Phrases are ranked by descending score, then by descending count, then by phrase in byte order.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated. Duplicate rows are each
    counted, and ids and other columns are ignored. Empty input, or a language without candidates, produces no rows.
    """
    counts = find_frequent_phrases(build_phrase_index(docs), min_count, max_words)
    scored = score_phrases(counts, absorbed_percent)
    # Take the top k per hash bucket first, so no task ranks more than the top rows of a limited number of buckets.
    n_levels = math.ceil(
        math.log(target_task_count(docs.sparkSession), _N_TOP_K_SLICES)
    )
    for level in range(n_levels, -1, -1):
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), _N_TOP_K_SLICES**level)
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("count"), "phrase")
        )
        scored = scored.withColumn("rank", rank).filter(col("rank") <= per_language)
    return scored.select(
        "lang", col("rank").cast("bigint"), *scored.drop("lang", "rank").columns
    )


def score_phrases(counts: DataFrame, absorbed_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from ``find_frequent_phrases`` by its lowest-scoring split.

    Splitting a phrase gives a ``first_count`` and a ``rest_count``. The ``score`` is ``count * language_words`` divided
    by their product, scaled by 1000 and rounded down: 1000 means the parts co-occur at chance level. Ties go to the
    earliest split; ``cut`` is the number of words before it.

    A phrase is dropped if a longer frequent phrase contains it and has at least ``absorbed_percent`` of its count.
    Checking one-word extensions is sufficient. ``left_extension`` and ``right_extension`` hold the ``word`` and
    ``count`` of the most frequent extension on each side, or null if none is frequent. Ties go to the last word in
    byte order.
    """
    count, words = col("count"), col("words")
    candidates = counts.filter(col("n_words") >= 2).withColumn(
        "words", split("phrase", " ")
    )
    max_extension_count = greatest("left_extension.count", "right_extension.count")
    unabsorbed = candidates.join(
        _get_phrase_extensions(candidates), _PHRASE_KEY, "left"
    ).filter(
        max_extension_count.isNull()
        | (100 * max_extension_count < absorbed_percent * count)
    )

    def score_split(position: Column) -> Column:
        first_count = col("parts")[_join_words(words, 0, position)]
        rest_count = col("parts")[_join_words(words, position, size(words))]
        observed = count.cast(_EXACT_DECIMAL_TYPE) * col("language_words") * 1000
        expected = first_count.cast(_EXACT_DECIMAL_TYPE) * rest_count
        score = call_function("div", observed, expected)
        return struct(
            score.alias("score"),
            position.alias("cut"),
            first_count.alias("first_count"),
            rest_count.alias("rest_count"),
        )

    return (
        unabsorbed.join(_lookup_subphrase_counts(candidates, counts), _PHRASE_KEY)
        .withColumn("language_words", col("parts")[""])
        .withColumn("weakest", array_min(transform(_split_positions(), score_split)))
        .select(
            *_PHRASE_KEY,
            "count",
            "language_words",
            "weakest.*",
            "left_extension",
            "right_extension",
        )
    )


def _split_positions() -> Column:
    return sequence(lit(1), col("n_words") - 1)


def _join_words(words: Column, start: Column | int, stop: Column) -> Column:
    return array_join(F.slice(words, lit(start) + 1, stop - start), " ")


def _get_phrase_extensions(candidates: DataFrame) -> DataFrame:
    """Return the most frequent one-word left and right extension of each phrase.

    Every phrase is a left extension of its suffix and a right extension of its prefix.
    """
    words, n_words = col("words"), col("n_words")
    sides = [
        struct(_join_words(words, 1, n_words).alias("phrase"), words[0].alias("word")),
        struct(
            _join_words(words, 0, n_words - 1).alias("phrase"),
            element_at(words, -1).alias("word"),
        ),
    ]
    extensions = candidates.filter(n_words > 2).select(
        "lang", "count", posexplode(array(*sides)).alias("side", "of")
    )
    most_frequent = (
        F.max(when(col("side") == side, struct("count", "of.word"))).alias(name)
        for side, name in enumerate(["left_extension", "right_extension"])
    )
    return extensions.groupBy("lang", "of.phrase").agg(*most_frequent)


def _lookup_subphrase_counts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Build a ``parts`` map per candidate with the counts of the empty phrase and of both sides of every split.

    The join is salted to handle skew: every candidate looks up the empty phrase, and many look up common words.
    """
    words = col("words")
    splits = transform(
        _split_positions(),
        lambda position: array(
            _join_words(words, 0, position), _join_words(words, position, size(words))
        ),
    )
    subphrases = candidates.select(
        *_PHRASE_KEY, explode(array_union(flatten(splits), lit([""]))).alias("part")
    )
    subphrase_counts = join_salted(
        subphrases,
        counts.select("lang", col("phrase").alias("part"), "count"),
        ["lang", "part"],
    )
    return subphrase_counts.groupBy(*_PHRASE_KEY).agg(
        map_from_entries(collect_list(struct("part", "count"))).alias("parts")
    )
