"""Build and query an inverted index from trigrams to documents, using only Spark SQL functions.

Each posting is a 64-bit mask over a block of 64 consecutive IDs. Intersections and unions of posting lists become
bitwise operations within a block, and even a trigram that occurs in every document causes no partition skew.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
)

from tamis.llm.trigram_query import TrigramQuery


def index_slot() -> Column:
    """Return a document's index slot: its ID, or 0 if null. Rows that share a slot become candidates together."""
    return coalesce(col("doc_id").cast("bigint"), lit(0))


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build the postings for ``docs``, with the columns ``trigram``, ``block`` and ``mask``.

    By default, every ASCII trigram is indexed in lowercase, so the index can be written once and reused for any rule.
    For a one-off scan, it is much cheaper to index only the ``trigrams`` that the rules require.
    """
    pattern = (
        r"\p{ASCII}{3}" if trigrams is None else _build_trie_pattern(sorted(trigrams))
    )
    doc_trigrams = array_distinct(
        regexp_extract_all(col("text").cast("string"), lit(f"(?i)(?=({pattern}))"), 1)
    )
    return (
        docs.select(index_slot().alias("slot"), explode(doc_trigrams).alias("trigram"))
        .groupBy(
            lower("trigram").alias("trigram"), shiftright("slot", 6).alias("block")
        )
        .agg(bit_or(expr("shiftleft(1L, int(slot & 63))")).alias("mask"))
    )


def find_candidate_docs(
    index: DataFrame, queries: Mapping[int, TrigramQuery]
) -> DataFrame:
    """Return the ``slot`` of each document that matches any query, with the keys of the matching queries as ``rules``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    blocks = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "mask"))).alias("postings")
        )
    )

    def get_posting_mask(trigram: str) -> Column:
        return coalesce(col("postings")[trigram], lit(0))

    rule_masks = [
        struct(
            lit(rule).alias("rule"),
            query.evaluate(get_posting_mask, Column.bitwiseAND, Column.bitwiseOR).alias(
                "mask"
            ),
        )
        for rule, query in queries.items()
    ]
    matched_rules = F.filter(
        "answers", lambda rule_mask: getbit(rule_mask["mask"], col("bit")) == 1
    )["rule"]
    return (
        blocks.select("block", array(*rule_masks).alias("answers"))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .select(
            (shiftleft("block", 6) + col("bit")).alias("slot"),
            matched_rules.alias("rules"),
        )
        .filter(size("rules") > 0)
    )


def _build_trie_pattern(sorted_strings: list[str]) -> str:
    """Build a regex for equal-length strings, factoring out common prefixes so that each is tested only once."""
    if len(sorted_strings) < 2:
        return re.escape(sorted_strings[0]) if sorted_strings else "(?!)"
    groups = groupby(sorted_strings, key=lambda text: text[0])
    return (
        "(?:"
        + "|".join(
            re.escape(char) + _build_trie_pattern([text[1:] for text in group])
            for char, group in groups
        )
        + ")"
    )
