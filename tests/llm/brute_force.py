"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

from __future__ import annotations

import hashlib
import math
import operator
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def covered_positions(words, width, predicate):
    starts = [
        start
        for start, window in enumerate(sliding_windows(words, width))
        if predicate(window)
    ]
    return {position for start in starts for position in range(start, start + width)}


def remove_repeated_windows(docs, width):
    """Yield (doc_id, all words, words outside repeated windows) for each document."""
    counts = Counter(
        window for _, text in docs for window in sliding_windows(words_of(text), width)
    )
    for doc_id, text in docs:
        words = words_of(text)
        removed = covered_positions(words, width, lambda window: counts[window] > 1)
        yield doc_id, words, [
            word for position, word in enumerate(words) if position not in removed
        ]


def count_repeated_words(words, width):
    counts = Counter(sliding_windows(words, width))
    return len(covered_positions(words, width, lambda window: counts[window] > 1))


def base_signals(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols, n_repeated = len(
        re.findall(r"[#*$%&|<>]", text or "")
    ), count_repeated_words(words, 3)
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def smallest_reachable(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if roots[left] != roots[right]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def jaccard_pairs(docs, width, percent):
    """Return each document's shingle set and the document pairs that meet the Jaccard similarity threshold."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in docs:
        words = words_of(ascii_lower(text))
        shingles[doc_id] = (
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return shingles, [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]


def jaccard_clusters(docs, width=5, percent=75):
    shingles, edges = jaccard_pairs(docs, width, percent)
    roots = smallest_reachable(shingles, edges)
    return [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id, _ in docs]


def benchmark_hits(docs, items, width=13):
    """Yield (doc_id, n_words, n_hit, item ids, contaminated) for each document."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_window = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for window in sliding_windows(words, min(width, len(words))):
                items_by_window[window].add(item_id)
    lengths = set(map(len, items_by_window))
    for doc_id, text in docs:
        words, hits, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            hits |= covered_positions(words, length, items_by_window.__contains__)
            matched_ids.update(
                *(
                    items_by_window.get(window, ())
                    for window in sliding_windows(words, length)
                )
            )
        yield doc_id, len(words), len(hits), sorted(matched_ids - {None}), bool(
            hits
        ) and 20 * len(hits) >= len(words)


def unigram_scores(docs):
    """Yield (doc_id, held_out, n_tokens, n_known, train_tokens, base_score) for each document."""

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    tokenized = [
        (doc_id, [*words_of(ascii_lower(text)), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            counts[token] > 0 for token in tokens
        ), total, score


def _find_spans(text, rules):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]


def base_secrets(text):
    """Return the (kind, start, end) spans of secrets, ordered by start and then kind."""
    assignment = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment, lambda match: len(match[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
    }
    return sorted(_find_spans(text, rules), key=lambda span: span[1])


def base_personal_data(text):
    """Return the (kind, start, end) spans of PII, ordered by kind and then start."""

    def digits(match):
        return [int(character) for character in match[0] if character.isdigit()]

    def passes_luhn(values):
        return (
            sum(
                sum(divmod(value * (1 + index % 2), 10))
                for index, value in enumerate(values[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(digits(match)) <= 15,
        ),
    }
    # These two patterns take quadratic time on a long word, so skip them when the text cannot match.
    required_chars = {"email": "@", "ip": "."}
    return _find_spans(
        text,
        {
            kind: rule
            for kind, rule in rules.items()
            if required_chars.get(kind, "") in (text or "")
        },
    )


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def periodic_runs(words, min_words=12):
    """Return (start, length, period) for every periodic run, ordered by start and then period."""
    smallest_period = {}
    for period in range(1, len(words) // 2 + 1):
        matches = bytes(map(operator.eq, words, words[period:]))
        for run_match in re.finditer(
            b"\x01{%d,}" % max(min_words - period, period), matches
        ):
            smallest_period.setdefault(
                (run_match.start(), len(run_match[0]) + period), period
            )
    return sorted(
        ((*span, period) for span, period in smallest_period.items()),
        key=operator.itemgetter(0, 2),
    )


def collapse_periodic_runs(words, runs):
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [word for position, word in enumerate(words) if position not in dropped]


def phrase_counts(texts, max_words):
    """Count n-grams by (language, words) in (language, text) pairs. The empty n-gram holds the total word count."""
    counts = Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text))):
            counts.update(
                (lang, window)
                for width in range(1, max_words + 1)
                for window in sliding_windows(words, width)
            )
            counts[lang, ()] += len(words)
    return counts


def collocations(texts, min_count, max_words, subsumed_percent, top_k):
    """Return each language's top phrases as (lang, rank, phrase, count, total words, score, split, prefix count, suffix count)."""
    counts = phrase_counts(texts, max_words)
    rows_by_lang = defaultdict(list)
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for width in range(2, len(words))
        for subphrase in sliding_windows(words, width)
        if 100 * count >= subsumed_percent * counts[lang, subphrase]
    }
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        splits = [
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        min_split = min(
            (1000 * count * total // (n_prefix * n_suffix), split, n_prefix, n_suffix)
            for split, n_prefix, n_suffix in splits
        )
        rows_by_lang[lang].append((" ".join(words), count, total, *min_split))
    return [
        (lang, rank, *row)
        for lang, rows in rows_by_lang.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[3], -row[1], row[0].encode()))[:top_k], 1
        )
    ]
