"""Reference implementations of the exact corpus queries in plain DuckDB SQL, without indexes, pruning or fingerprints."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NO_WHITE_SPACE = r"'[^\x20\x09-\x0D]+'"
_NO_PUNCTUATION = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

WARC_ROUND_TRIP = f"""
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['{ascii_uppercase}234567'[('0b' || bits[i : i + 4])::INT + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM records
"""

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_NO_WHITE_SPACE}) AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeated AS (SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM tokens ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed, sha256({_TEXT}) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

JACCARD_JOIN = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_NO_WHITE_SPACE}) AS words FROM documents),
tokens AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n_words, 5)
),
members AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
),
sizes AS (SELECT DISTINCT doc_id, n_shingles FROM members)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

DECONTAMINATION = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_NO_PUNCTUATION}) AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERED}, {_NO_PUNCTUATION}) AS words FROM benchmark),
item_windows AS (
    SELECT item_id, unnest([words[i : i + 12] FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS wanted
    FROM items
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (
    SELECT *, string_agg(word || ' ', '') OVER ahead AS phrase
    FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(wanted))) AS place
    FROM phrases JOIN item_windows ON word = wanted[1] AND starts_with(phrase, array_to_string(wanted, ' ') || ' ')
),
sizes AS (SELECT doc_id, len(words) AS n_words FROM texts)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

COLLOCATIONS = rf"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM clauses GROUP BY lang),
occurrences AS (
    SELECT lang, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
    FROM clauses, range(1, 6) AS widths(width)
),
counts AS (SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= 100),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
absorbed AS (
    SELECT lang, a, words[i : j] AS words
    FROM counts, range(1, 6) AS firsts(i), range(1, 6) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
),
weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, head.a AS l, rest.a AS r, n,
        (1000::HUGEINT * c.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM (FROM cuts ANTI JOIN absorbed USING (lang, words, a)) c
    JOIN totals ON totals.lang = c.lang
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[: k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest
QUALIFY rank <= 2000
"""
