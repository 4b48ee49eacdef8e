"""Detect credentials in a corpus with a trigram index, using only built-in Spark SQL functions.

Each rule's regex is compiled to a Boolean trigram query. The index returns candidate documents for that query, and the
regex runs only on those candidates. Rules with no required trigrams run on every document. The index can return false
positives but no false negatives, so the result is identical to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, length, lit, regexp_extract

from tamis.llm.corpus import DOC_KEY, select_keyed_texts
from tamis.llm.spans import (
    select_by_rule,
    find_matches,
    redact,
    collect_spans_by_document,
)
from tamis.llm.trigram_index import build_index, find_candidate_docs, index_slot
from tamis.llm.trigram_query import MATCH_ALL, build_trigram_query
from tamis.operators.joins import join_lookup


@dataclass(frozen=True)
class SecretRule:
    """Secret detection rule. A match is accepted if its group ``value_group`` has ``min_length`` or more characters."""

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0

    def accepts(self, match: Column) -> Column:
        """Return whether the matched value meets the minimum length."""
        value = (
            regexp_extract(match, self.pattern, self.value_group)
            if self.value_group
            else match
        )
        return length(value) >= self.min_length


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials identifiable by a publicly documented format.
FORMAT_RULES = (
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: {0,4}(?:bearer|basic) [\w.~+/=-]{12,}"),
    SecretRule("url", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``, with spans sorted by ``start``, then ``rule`` index.

    Each span also has ``kind`` and ``end`` fields. Each rule yields its leftmost non-overlapping matches, excluding
    those that are too short; spans from different rules may overlap. ``index`` is a precomputed ``build_index`` result
    for the same documents. If omitted, an index is built for the given rules.

    Null or empty text has no spans, and texts are never truncated. Null and duplicate ids are allowed: each row gets
    the spans of its own text. Other columns are ignored, and empty input returns no rows.
    """
    return collect_spans_by_document(
        docs, secret_spans(docs, rules, index), ["start", "rule"]
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace every span found by ``scan_secrets`` with a placeholder, preserving all rows and columns of ``docs``."""
    return redact(docs, secret_spans(docs, rules, index))


def secret_spans(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``scan_secrets`` span, in the format expected by ``spans.redact``."""
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    texts = select_keyed_texts(docs)
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }

    if indexed_queries:
        if index is None:
            index = build_index(
                texts,
                set().union(*(query.trigrams() for query in indexed_queries.values())),
            )
        texts = join_lookup(
            texts.withColumn("slot", index_slot()),
            find_candidate_docs(index, indexed_queries),
            ["slot"],
            "left",
        )

    is_candidate = [
        array_contains("rules", rule_id) if rule_id in indexed_queries else lit(True)
        for rule_id in queries
    ]
    matches = find_matches(texts, [rule.pattern for rule in rules], is_candidate)
    return matches.filter(
        select_by_rule([rule.accepts(col("match")) for rule in rules])
    ).select(
        *DOC_KEY,
        "rule",
        select_by_rule([rule.kind for rule in rules]).alias("kind"),
        "start",
        "end",
    )
