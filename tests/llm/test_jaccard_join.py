import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tamis.llm import jaccard_join
from tamis.llm.components import connected_components
from tamis.llm.jaccard_join import (
    BlockingConfig,
    drop_near_duplicates,
    jaccard_components,
    link_counts,
)
from tests.llm.brute_force import jaccard_clusters, jaccard_pairs, smallest_reachable
from tests.llm.corpora import (
    documents,
    edited,
    edge_case_rows,
    random_text,
    rows_with_bad_ids,
)
from tests.support import assert_same_rows, create_df, to_tuples


def test_handles_edge_cases_short_texts_and_exact_threshold(spark):
    words = random_text("threshold", 44, 10**9).split()
    rows = [
        *edge_case_rows(),
        (1, " ".join(words)),
        (2, " ".join(words[:34])),
        (3, " ".join(words[11:])),
        *enumerate(
            [
                "Two Words",
                "two\nwords",
                "two words more",
                "É",
                "é",
                "a a a a a",
                "a " * 7,
                "a a a a",
            ],
            10,
        ),
        (20, edited(random_text("long", 120_000), 0, 900)),
    ]
    expected_singletons = [
        (None, 51, None),
        (None, 0, None),
        (1008, 48, 1008),
        (1008, 60, 1008),
        (30, 48, 30),
    ]

    result = to_tuples(
        jaccard_components(
            documents(
                spark, [*rows, *rows_with_bad_ids(), (30, random_text("one", 52))]
            )
        )
    )

    assert_same_rows(result, jaccard_clusters(rows) + expected_singletons)
    assert {(2, 30, 1), (3, 29, 3), (11, 1, 10)} <= set(result)


def near_duplicate_rows():
    """Return near-duplicates above and below the threshold, a chain of overlapping excerpts, and short texts."""
    source_words = random_text("story", 400, 10**9).split()
    rng = random.Random(0)
    texts = [
        *(edited(random_text("base", 70), seed, 1 + seed % 4) for seed in range(70)),
        *(
            " ".join(source_words[start : start + 60])
            for start in rng.sample(range(340), 50)
        ),
        *(random_text(seed, 9, 25) for seed in range(120)),
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "blocking"),
    [(1, 60, BlockingConfig()), (5, 75, BlockingConfig(512, 8))],
)
def test_components_match_brute_force_across_groups_and_blocks(
    spark, width, percent, blocking
):
    result = jaccard_components(
        documents(spark, near_duplicate_rows()), width, percent, blocking
    )

    assert_same_rows(result, jaccard_clusters(near_duplicate_rows(), width, percent))


def test_link_counts_match_node_degrees(spark):
    rows = [
        *near_duplicate_rows(),
        *((doc_id, random_text("base", 70)) for doc_id in range(-9, 0)),
        (1001, None),
    ]
    degrees = Counter(
        doc_id for edge in jaccard_pairs(rows, 5, 75)[1] for doc_id in edge
    )

    result = link_counts(documents(spark, rows), blocking=BlockingConfig(512, 8))

    assert_same_rows(result, [(doc_id, degrees[doc_id]) for doc_id, _ in rows])


@pytest.fixture
def n_tiles(monkeypatch):
    original_multiply = jaccard_join._multiply
    tile_counts = []

    def multiply_spy(blocks, tiles, percent):
        tile_counts.append(tiles.count())
        return original_multiply(blocks, tiles, percent)

    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    return tile_counts


@pytest.mark.parametrize("own_words", [8, 4])
def test_duplicate_pairs_sharing_hot_template_scale_linearly(
    spark, monkeypatch, n_tiles, own_words
):
    template = random_text("template", 36, 10**9)
    original_join = jaccard_join.join_on_key
    pair_counts = []
    rows = [
        (-1, template),
        *(
            (seed, f"{template} {random_text(seed // 2, own_words, 10**9)}")
            for seed in range(600)
        ),
    ]

    def join_spy(*args):
        pair_counts.append((pairs := original_join(*args)).count())
        return pairs

    monkeypatch.setattr(jaccard_join, "join_on_key", join_spy)

    # With blocks this small, a column counts as hot once it appears in 32 documents.
    result = jaccard_components(
        documents(spark, rows), blocking=BlockingConfig(512, 16)
    )

    assert_same_rows(result, jaccard_clusters(rows))
    assert sum(pair_counts) <= 10 * len(rows) and sum(n_tiles) <= 2 * len(rows)


def test_tile_count_scales_linearly_for_large_near_duplicate_cluster(spark, n_tiles):
    rows = [
        (seed, edited(random_text("base", 200), seed, seed % 3)) for seed in range(640)
    ]

    result = jaccard_components(
        documents(spark, rows), blocking=BlockingConfig(rows_per_block=16)
    )

    assert to_tuples(result.groupBy("component_id").count()) == [(0, 640)]
    assert sum(n_tiles) <= 3 * 640 / 16


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = random_text(1, 200)
    docs = documents(
        spark,
        [
            (5, text),
            (3, edited(text, 0, 1)),
            (9, text),
            *[(7, "y")] * 2,
            (None, "x"),
            (8, None),
        ],
    )
    tied_df = docs.filter("doc_id IN (3, 7)").withColumn("kind", lit("later in order"))

    assert_same_rows(
        drop_near_duplicates(tied_df.union(docs)),
        {row for row in to_tuples(docs) if row[0] not in (5, 9)},
    )


def test_connected_components_handles_paths_stars_and_loops(spark):
    path = random.Random(1).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 230)),
        (7000, 7000),
        (500, 501),
        (501, 500),
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)

    result = connected_components(create_df(spark, "a bigint, b bigint", edges))

    assert_same_rows(
        result, [(node, root) for node, root in roots.items() if node != root]
    )
