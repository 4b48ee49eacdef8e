"""Derive the trigrams that a text must contain for a regular expression to match it (Cox, 2012).

Trigrams are lowercase ASCII, so one index supports both case-sensitive and case-insensitive patterns. Unsupported
constructs are treated as arbitrary text, which makes the query less selective but never causes false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser
from typing import TypeVar

# Beyond this many alternatives, a set of strings costs more to look up than it saves.
_MAX_STRINGS = 8

T = TypeVar("T")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def evaluate(
        self,
        lookup: Callable[[str], T],
        and_op: Callable[[T, T], T],
        or_op: Callable[[T, T], T],
    ) -> T:
        """Apply ``lookup`` to each trigram and combine the results. ``MATCH_ALL`` is empty and cannot be evaluated."""
        values = [
            (
                lookup(part)
                if isinstance(part, str)
                else part.evaluate(lookup, and_op, or_op)
            )
            for part in self.parts
        ]
        return reduce(and_op if self.needs_all else or_op, values)

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return (
            self.evaluate(lambda trigram: {trigram}, set.union, set.union)
            if self.parts
            else set()
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a regex in the syntax common to Java and Python, or ``MATCH_ALL`` if no trigram is required."""
    parsed = _parser.parse(pattern, re.ASCII)
    if parsed.getwidth()[0] == 0:
        raise ValueError(f"The pattern {pattern!r} can match empty text.")
    return _analyze_sequence(parsed).query


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.parts if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with OR, dropping as redundant any alternative whose terms are a strict superset of another's."""
    alternatives = {_all_of([query]) for query in queries}
    minimal = frozenset(
        alt
        for alt in alternatives
        if not any(other.parts < alt.parts for other in alternatives)
    )
    return next(iter(minimal)) if len(minimal) == 1 else TrigramQuery(False, minimal)


def _contains_any_query(strings: Iterable[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in strings
    )


@dataclass(frozen=True)
class _MatchInfo:
    """A summary of the strings a subpattern matches: the exact set if known, prefixes, suffixes and required trigrams."""

    exact: frozenset[str] | None = None
    starts: frozenset[str] = frozenset({""})
    ends: frozenset[str] = frozenset({""})
    query: TrigramQuery = MATCH_ALL


def _limit_strings(strings: Iterable[str]) -> frozenset[str]:
    strings = frozenset(strings)
    return strings if len(strings) <= _MAX_STRINGS else frozenset({""})


def _analyze_literals(strings: set[str]) -> _MatchInfo:
    prefixes = _limit_strings(text[:2] for text in strings)
    suffixes = _limit_strings(text[-2:] for text in strings)
    exact = frozenset(strings) if len(strings) <= _MAX_STRINGS else None
    return _MatchInfo(exact, prefixes, suffixes, _contains_any_query(strings))


def _analyze_concat(left: _MatchInfo, right: _MatchInfo) -> _MatchInfo:
    if (
        left.exact
        and right.exact
        and len(left.exact) * len(right.exact) <= _MAX_STRINGS
    ):
        return _analyze_literals(
            {first + second for first in left.exact for second in right.exact}
        )
    prefixes = (
        _limit_strings(
            (text + prefix)[:2] for text in left.exact for prefix in right.starts
        )
        if left.exact
        else left.starts
    )
    suffixes = (
        _limit_strings(
            (suffix + text)[-2:] for suffix in left.ends for text in right.exact
        )
        if right.exact
        else right.ends
    )
    boundary_query = _contains_any_query(
        _limit_strings(
            suffix + prefix for suffix in left.ends for prefix in right.starts
        )
    )
    return _MatchInfo(
        None, prefixes, suffixes, _all_of([left.query, boundary_query, right.query])
    )


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(branch.exact for branch in branches):
        return _analyze_literals({text for branch in branches for text in branch.exact})
    prefixes = _limit_strings(prefix for branch in branches for prefix in branch.starts)
    suffixes = _limit_strings(suffix for branch in branches for suffix in branch.ends)
    return _MatchInfo(
        None, prefixes, suffixes, _any_of(branch.query for branch in branches)
    )


def _analyze_repeat(body: _MatchInfo, min_count: int, max_count: int) -> _MatchInfo:
    if min_count == 0:
        return (
            _analyze_alternation([body, _analyze_literals({""})])
            if max_count == 1
            else _MatchInfo()
        )
    # Unrolling three repetitions is enough, since further repetitions add no required trigrams.
    unrolled = reduce(_analyze_concat, [body] * min(min_count, 3))
    return (
        unrolled
        if min_count == max_count <= 3
        else _MatchInfo(None, unrolled.starts, unrolled.ends, unrolled.query)
    )


def _analyze_char_class(members: list[tuple]) -> _MatchInfo:
    code_points = []
    for opcode, value in members:
        if opcode not in (_parser.LITERAL, _parser.RANGE):
            return _MatchInfo()
        code_points += (
            [value] if opcode is _parser.LITERAL else range(value[0], value[1] + 1)
        )
    return (
        _analyze_literals({chr(code).lower() for code in code_points})
        if max(code_points) < 128
        else _MatchInfo()
    )


def _analyze_element(opcode: object, value: object) -> _MatchInfo:
    match opcode:
        case _parser.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case _parser.IN:
            return _analyze_char_class(value)
        case _parser.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case _parser.ATOMIC_GROUP:
            return _analyze_sequence(value)
        case _parser.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[-1]]
            )
        case _parser.MAX_REPEAT | _parser.MIN_REPEAT | _parser.POSSESSIVE_REPEAT:
            return _analyze_repeat(_analyze_sequence(value[2]), value[0], value[1])
        case _parser.AT | _parser.ASSERT | _parser.ASSERT_NOT:
            return _analyze_literals({""})
    return _MatchInfo()


def _analyze_sequence(elements: Iterable[tuple]) -> _MatchInfo:
    return reduce(
        _analyze_concat,
        (_analyze_element(*element) for element in elements),
        _analyze_literals({""}),
    )
