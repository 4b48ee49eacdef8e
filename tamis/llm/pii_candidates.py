"""Generate candidate PII spans and the features used to classify them.

The rules favour recall: they overlap, and they also match dates, amounts, versions and order numbers. Their
quantifiers are possessive or bounded to prevent catastrophic backtracking and stack overflows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    forall,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from tamis.llm.boosting import N_BINS
from tamis.llm.corpus import DOC_KEY
from tamis.llm.spans import select_by_rule, find_matches

PII_KINDS = ("email", "ip", "card", "phone")

# Keywords that typically precede each PII kind, or a non-PII number, in English, French, German and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "server", "client", "login", "serveur", "servidor"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "carte",
        "kreditkarte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "serial",
        "isbn",
        "version",
        "tracking",
        "ref",
        "total",
        "price",
        "date",
    ),
    *("commande", "facture", "rechnung", "bestellung", "pedido", "factura"),
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "uk", "fr", "de", "es")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def luhn_remainder(number: Column) -> Column:
    """Return the Luhn sum of the digits in ``number`` modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(number)), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _is_email(match: Column) -> Column:
    return match.isNotNull()


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    return length(_extract_digits(match)).between(13, 19) & (luhn_remainder(match) == 0)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


@dataclass(frozen=True)
class CandidateRule:
    """A regex for one PII kind, applied only to texts that pass the prefilter named by ``clue``.

    A match that passes the ``proof`` validator is accepted regardless of its model score.
    """

    kind: str
    clue: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


_OBFUSCATED_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT_WORD_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot )"
_OBFUSCATED_DOT_PATTERN = rf"(?:{_DOT_WORD_PATTERN}|\.)"
_OBFUSCATED_LOCAL_PART_PATTERN = (
    rf"(?<![\w.%+-])[\w.%+-]++(?:{_DOT_WORD_PATTERN}[\w%+-]++){{0,8}}"
)
CANDIDATE_RULES = (
    CandidateRule(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _is_email,
    ),
    CandidateRule(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    CandidateRule("card", "digit", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card),
    CandidateRule("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateRule(
        "email",
        "spelt_at",
        rf"(?i){_OBFUSCATED_LOCAL_PART_PATTERN}{_OBFUSCATED_AT_PATTERN}[\w-]++(?:{_OBFUSCATED_DOT_PATTERN}[\w-]++)++",
    ),
    CandidateRule(
        "ip", "digit", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
    ),
    CandidateRule(
        "card",
        "digit",
        r"(?<![0-9-])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    CandidateRule(
        "phone",
        "digit",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateRule("phone", "digit", r"\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+"),
)


def find_candidates(texts: DataFrame) -> DataFrame:
    """Find candidate PII spans in ``texts``, the output of ``select_keyed_texts``.

    Returns the document key, ``kind``, ``start``, ``end``, ``is_proven`` and ``features``, an array of small integers.
    """
    text, match = col("text"), col("match")
    prefilters = {
        "at_sign": text.contains("@"),
        "digit": text.rlike("[0-9]"),
        "spelt_at": text.rlike(
            rf"(?i)[ \[(](?:at|@)[ \])] ?[\w-]++{_OBFUSCATED_DOT_PATTERN}[\w-]"
        ),
    }
    patterns, conditions = zip(
        *((rule.pattern, col(rule.clue)) for rule in CANDIDATE_RULES)
    )
    raw_features = _format_features() + _grouping_features() + _context_features()
    features = [least(feature.cast("int"), lit(N_BINS - 1)) for feature in raw_features]
    matches = find_matches(texts.withColumns(prefilters), patterns, conditions)
    return matches.withColumn(
        "groups", regexp_extract_all(match, lit("[0-9]+"), 0)
    ).select(
        *DOC_KEY,
        select_by_rule([rule.kind for rule in CANDIDATE_RULES]).alias("kind"),
        "start",
        "end",
        select_by_rule(
            [rule.proof(match) if rule.proof else False for rule in CANDIDATE_RULES]
        ).alias("is_proven"),
        array(*features).alias("features"),
    )


def _format_features() -> list[Column]:
    match = col("match")
    format_patterns = (
        r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b",
        r"^[1-9]\d{0,2}(?:[ .]\d{3})++$",
        r"(?i)\bdot\b",
        rf"(?i)\W(?:{'|'.join(TOP_LEVEL_DOMAINS)})$",
        "::",
        r"^\(?0[1-9]",
    )
    return [
        col("rule"),
        length(match),
        length(_extract_digits(match)),
        coalesce(left(_extract_digits(match), lit(1)).try_cast("int"), lit(10)),
        _is_card(match),
        _is_ip(match),
        *(
            length(match) - length(translate(match, chars, ""))
            for chars in (*" .-:/+@", "([")
        ),
        *(match.rlike(pattern) for pattern in format_patterns),
    ]


def _grouping_features() -> list[Column]:
    """Return features of the digit ``groups``. Values increase in a list or range but are random in an identifier."""
    groups = col("groups")
    lengths = transform(groups, length)
    numbers = transform(groups, lambda group: group.try_cast("double"))
    deltas = array_compact(
        zip_with(
            numbers,
            F.slice(numbers, 2, size(groups)),
            lambda current, next_: next_ - current,
        )
    )
    return [
        size(groups),
        *(try_element_at(lengths, lit(index)) for index in (1, -1)),
        array_min(lengths),
        array_max(lengths),
        size(F.filter(deltas, lambda delta: delta <= 0)),
        (size(groups) > 2) & (size(array_distinct(deltas)) == 1),
    ]


def _context_features() -> list[Column]:
    before, after = col("before"), col("after")

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b")

    return [
        select_by_rule(
            [is_preceded_by(CONTEXT_KEYWORDS[rule.kind]) for rule in CANDIDATE_RULES]
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"[\w./+-]\z"),
        before.rlike(r"[#$€£] ?\z"),
        after.rlike(r"^(?:\w|[.,:/-]\d)"),
        after.rlike(r"(?i)^ ?(?:[%€]|(?:eur|usd|km|kg)\b)"),
    ]
