from tamis.llm import decontamination
from tamis.llm.decontamination import benchmark_overlap, drop_contaminated
from tamis.operators import joins
from tests.llm.brute_force import benchmark_hits
from tests.llm.corpora import documents, edge_case_rows, random_text, rows_with_bad_ids
from tests.support import assert_same_rows, get_max_partition_fraction, to_tuples

BENCHMARK_WORDS = random_text("item", 20, 10**9).split()


def benchmark(spark, items):
    return documents(spark, items, "item_id bigint, text string")


def test_edge_case_documents_and_items_match_brute_force(spark):
    items = [
        *[(1, " ".join(BENCHMARK_WORDS))] * 2,
        (2, " ".join(BENCHMARK_WORDS[3:17])),
        (2, "Short, item!"),
        (3, "vital"),
        (4, None),
        (5, "?!"),
        (None, "one without an id"),
        (6, random_text("long", 100_000)[-300:]),
        (7, random_text("twice", 13)),
    ]
    texts = [
        " ".join(BENCHMARK_WORDS[:12]),
        " ".join(BENCHMARK_WORDS[12:]),
        "...".join(BENCHMARK_WORDS[:13]).replace("t", "T"),
        f"{' '.join(BENCHMARK_WORDS)} and {' '.join(BENCHMARK_WORDS[5:])}",
        "a SHORT_item is vital vital",
        "short",
        "item, one without an id",
    ]
    rows = [*edge_case_rows(), *rows_with_bad_ids(), *enumerate(texts), (None, "vital")]

    result = benchmark_overlap(documents(spark, rows), benchmark(spark, items))

    assert_same_rows(result.drop("spans"), list(benchmark_hits(rows, items)))


def test_saturated_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    rows = [(seed, random_text(seed, 3 * seed, 4)) for seed in range(40)]
    items = [(seed, random_text(f"item {seed}", seed, 4)) for seed in range(3, 12)]

    result = benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), window_words=5
    )

    assert_same_rows(result.drop("spans"), list(benchmark_hits(rows, items, 5)))


def test_lower_containment_threshold_matches_any_single_word_substitution(spark):
    def replace_words(*positions):
        return " ".join(
            "other" if position in positions else word
            for position, word in enumerate(BENCHMARK_WORDS[:13])
        )

    docs = documents(
        spark,
        [
            *((position, replace_words(position)) for position in range(13)),
            (99, replace_words(3, 9)),
        ],
    )

    result = benchmark_overlap(
        docs, benchmark(spark, [(1, replace_words())]), containment_percent=70
    )

    assert_same_rows(
        result.select("doc_id", "n_hit"),
        [*((position, 13) for position in range(13)), (99, 0)],
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    excerpt = " ".join(BENCHMARK_WORDS[:13])
    rows = [
        (1, f"{excerpt} {random_text(1, 247)}"),
        (2, f"{excerpt} {random_text(1, 248)}"),
        (None, excerpt),
        (None, "clean"),
    ]
    docs = documents(spark, [*rows, *rows, (3, None)])

    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    )

    assert_same_rows(
        clean_df, [row for row in to_tuples(docs) if row[:2] not in (rows[0], rows[2])]
    )


def test_hot_passage_does_not_skew_verification_partitions(spark, monkeypatch, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 8)
    original_verify = decontamination._verify
    partition_fractions = []

    def verify_spy(candidates):
        partition_fractions.append(get_max_partition_fraction(candidates))
        return original_verify(candidates)

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    rows = [
        (seed, f"{random_text(seed, 5)} {' '.join(BENCHMARK_WORDS[:13])}")
        for seed in range(300)
    ] + [(300, "a rare item")]
    items = [
        (1, " ".join(BENCHMARK_WORDS[:13])),
        (2, " ".join(BENCHMARK_WORDS)),
        (3, "rare item"),
    ]

    result = benchmark_overlap(documents(spark, rows), benchmark(spark, items))

    assert_same_rows(result.drop("spans"), list(benchmark_hits(rows, items)))
    assert max(partition_fractions) < 0.5


def test_empty_benchmark_produces_no_hits(spark):
    result = benchmark_overlap(
        documents(spark, [(1, "some words")]), benchmark(spark, [])
    )

    assert to_tuples(result) == [(1, 2, 0, [], [], False)]
