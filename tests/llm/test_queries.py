"""Check the queries against brute-force and SQL references on the sample tables, and on empty input."""

import hashlib
import zlib
from base64 import b32encode
from concurrent.futures import ThreadPoolExecutor

import pytest

from tamis.llm import expected_sql, queries
from tests.llm import brute_force
from tests.llm.brute_force import listed, sha256
from tests.support import assert_same_rows, run_sql, read_table_rows, to_tuples

COLUMNS = {
    "personal_data": "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    "jaccard_join": "doc_id n_shingles component_id",
    "quality_classifier": "doc_id held_out:bool score:double predicted:int32",
    "warc_round_trip": "page_id payload_bytes payload_digest:string record_type:string refers_to",
    "substring_dedup": "doc_id n_words n_removed kept_sha256:string",
    "secret_scan": "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    "language_model_scores": "doc_id held_out:bool n_tokens n_known train_tokens base_score:double score:double",
    "quality_rules": """
        doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed:bool kept:bool
        n_passage_words longest_repeat
    """,
    "decontamination": "doc_id n_words n_hit n_items items_sha256:string contaminated:bool",
    "temperature_mix": "doc_id source:string epoch:int32 block n_tokens weight:double exponent:double position:double",
    "sentence_piece_round_trip": "doc_id n_tokens ids_sha256:string decoded_sha256:string",
    "collocations": "lang:string rank phrase:string a l r n score",
}


@pytest.fixture(scope="module")
def results(spark, sample_tables, empty_corpus):
    """Run every query concurrently on the sample and empty datasets and return a result lookup function."""

    def run_query(name, data_dir):
        return getattr(queries, name)(spark, data_dir).toArrow()

    data_dirs = {"sample": sample_tables, "empty": empty_corpus}
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, dataset): pool.submit(run_query, name, data_dirs[dataset])
            for name in COLUMNS
            for dataset in data_dirs
        }
    return lambda name, dataset="sample": futures[name, dataset].result()


@pytest.fixture(scope="module")
def docs(sample_tables):
    return [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_tables, "documents")
    ]


@pytest.mark.parametrize("name", COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(results, name):
    for dataset in ("sample", "empty"):
        fields = [
            f"{field.name}:{field.type}".removesuffix(":int64")
            for field in results(name, dataset).schema
        ]
        assert fields == COLUMNS[name].split()
    assert results(name, "empty").num_rows == 0


@pytest.mark.parametrize(
    "name", [name for name in COLUMNS if hasattr(expected_sql, name.upper())]
)
def test_exact_queries_match_reference_sql(results, sample_tables, name):
    expected = run_sql(sample_tables, getattr(expected_sql, name.upper()))

    assert results(name).column_names == expected.column_names
    assert_same_rows(results(name), expected)


def test_warc_round_trip(results, sample_tables):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_table_rows(sample_tables, "pages")
    }
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}

    def build_expected_row(page_id, payload):
        type_and_ref = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        return (
            page_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    assert_same_rows(
        results("warc_round_trip"),
        [build_expected_row(*page) for page in payloads.items()],
    )


def test_substring_dedup(results, docs):
    expected = [
        (doc_id, len(words), len(words) - len(kept_words), sha256(" ".join(kept_words)))
        for doc_id, words, kept_words in brute_force.remove_repeated_windows(docs, 35)
    ]

    assert_same_rows(results("substring_dedup"), expected)


@pytest.mark.parametrize(
    ("name", "find", "kinds"),
    [
        ("secret_scan", brute_force.base_secrets, ["assign", "access", "hex"]),
        (
            "personal_data",
            brute_force.base_personal_data,
            ["email", "ip", "card", "phone"],
        ),
    ],
)
def test_span_reports(results, docs, name, find, kinds):
    rows = to_tuples(results(name))
    base_spans = {doc_id: find(text) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in kinds),
            sha256(listed(spans)),
        )
        for doc_id, spans in base_spans.items()
    ]

    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(
        listed([span]) in row[-1].split(",")
        for row in rows
        for span in base_spans[row[0]]
    )


def test_language_model_scores(results, docs):
    rows = to_tuples(results("language_model_scores"))

    assert_same_rows([row[:-1] for row in rows], list(brute_force.unigram_scores(docs)))
    assert sum(row[-1] - row[-2] for row in rows if row[1]) > 0.2 * sum(
        row[2] for row in rows if row[1]
    )


def test_quality_rules(results, docs):
    rows = to_tuples(results("quality_rules"))

    assert_same_rows(
        [row[:7] for row in rows],
        [(doc_id, *brute_force.base_signals(text)) for doc_id, text in docs],
    )
    assert not any(row[6] and row[7] for row in rows)


def test_jaccard_join(results, docs):
    assert_same_rows(results("jaccard_join"), brute_force.jaccard_clusters(docs))


def test_decontamination(results, docs, sample_tables):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_tables, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force.benchmark_hits(
            docs, items
        )
    ]

    assert_same_rows(results("decontamination"), expected)


def test_quality_classifier(results, docs, sample_tables):
    rows = to_tuples(results("quality_classifier"))
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_tables, "labels")
    }

    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id, _ in docs],
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in rows
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions)


def test_temperature_mix(results, docs):
    n_words = sum(len(brute_force.words_of(text)) for _, text in docs)

    assert sum(results("temperature_mix")["n_tokens"].to_pylist()) == pytest.approx(
        0.8 * n_words, rel=0.02
    )
    assert 0 < results("temperature_mix")["exponent"][0].as_py() < 0.9


def test_sentence_piece_round_trip(results, docs, sentence_piece):
    encoded = [(doc_id, sentence_piece.encode(text or "")) for doc_id, text in docs]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(sentence_piece.decode(ids)),
        )
        for doc_id, ids in encoded
    ]

    assert_same_rows(results("sentence_piece_round_trip"), expected)


def test_collocations(results, sample_tables):
    texts = [
        (row["lang"], row["text"])
        for row in read_table_rows(sample_tables, "documents")
    ]
    expected = [
        (*leading_fields, left_count, right_count, total, score)
        for *leading_fields, total, score, _, left_count, right_count in brute_force.collocations(
            texts, 100, 5, 100, 2000
        )
    ]

    assert expected
    assert_same_rows(results("collocations"), expected)
