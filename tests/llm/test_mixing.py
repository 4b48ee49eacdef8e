import math
import re
from collections import Counter
from itertools import product

import pytest

from tamis.llm.mixing import (
    MixtureConfig,
    mix_documents,
    build_mix_schedule,
    compute_source_weights,
)
from tamis.operators import windows
from tests.llm.corpora import documents, edge_case_rows, random_text, rows_with_bad_ids
from tests.support import assert_same_rows, create_df, plan_of, to_tuples

SCHEMA = "doc_id bigint, text string, source string"
SOURCE_SIZES = {"web": 90_000, "books": 9_000, None: 1_000}


def compute_mixture_stats(spark, config):
    rows = compute_source_weights(
        create_df(spark, "source string, source_tokens bigint", SOURCE_SIZES.items()),
        config,
    ).collect()
    entropy = -sum(row.weight * math.log(row.weight, len(rows)) for row in rows)
    total = sum(size ** rows[0].exponent for size in SOURCE_SIZES.values())
    assert [row.weight for row in rows] == pytest.approx(
        [row.source_tokens**row.exponent / total for row in rows]
    )
    return (
        rows[0].exponent,
        entropy,
        max(row.budget / row.source_tokens for row in rows),
    )


def test_exponent_is_bounded_by_entropy_target_and_max_epochs(spark):
    _, entropy, epochs = compute_mixture_stats(
        spark, MixtureConfig(1.0, entropy=0.8, max_epochs=100)
    )
    assert entropy == pytest.approx(0.8, abs=1e-5) and epochs < 100

    _, entropy, epochs = compute_mixture_stats(
        spark, MixtureConfig(1.0, entropy=0.8, max_epochs=3)
    )
    assert entropy < 0.8 and 2.9999 < epochs <= 3

    assert compute_mixture_stats(spark, MixtureConfig(entropy=0.1))[0] == 1
    assert compute_mixture_stats(spark, MixtureConfig(entropy=1, max_epochs=100))[
        0
    ] == pytest.approx(0, abs=1e-5)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget_share=3, max_epochs=2)


def test_sources_meet_budgets_evenly_regardless_of_partitioning(spark, monkeypatch):
    sources = ["web"] * 16 + ["books"] * 3 + [None]
    rows = [
        (seed, random_text(seed, 5 + seed % 11), sources[seed % 20])
        for seed in range(2000)
    ]
    config = MixtureConfig(1.0, 0.9, 4, block_tokens=100)
    total_tokens = sum(5 + seed % 11 for seed in range(2000))

    schedule = build_mix_schedule(documents(spark, rows, SCHEMA), config)

    sampled_rows = schedule.collect()
    for source in set(sources):
        source_rows = [row for row in sampled_rows if row.source == source]
        counts_by_doc = Counter(row.doc_id for row in source_rows)
        counts = [
            counts_by_doc[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) == 1
        for fraction in (0.3, 1):
            sampled_tokens = sum(
                row.n_tokens for row in source_rows if row.position <= fraction
            )
            assert sampled_tokens == pytest.approx(
                fraction * source_rows[0].weight * total_tokens, abs=7.5
            )
    epoch_orders = [
        [
            row.doc_id
            for row in sorted(sampled_rows, key=lambda row: row.position)
            if (row.source, row.epoch) == (None, epoch)
        ]
        for epoch in (0, 1)
    ]
    assert epoch_orders[0] != epoch_orders[1] and sorted(epoch_orders[0]) == sorted(
        epoch_orders[1]
    )
    assert not re.search("Python|Pandas|Arrow", plan_of(schedule))

    monkeypatch.setattr(windows, "MIN_ROWS_PER_SLICE", 20)
    assert_same_rows(
        build_mix_schedule(documents(spark, rows[::-1], SCHEMA).repartition(5), config),
        sampled_rows,
    )


def test_preserves_edge_case_rows_and_excludes_blank_texts(spark):
    rows = [
        (*row, [None, "a"][len(row[1] or "") % 2])
        for row in (*edge_case_rows(), *rows_with_bad_ids())
    ]
    docs = documents(
        spark, [*rows, (1, "in two sources", "a"), (1, "in two sources", None)], SCHEMA
    )

    mixed_df = mix_documents(docs, MixtureConfig(budget_share=2, max_epochs=2))

    non_blank_rows = [
        row for row in to_tuples(docs.drop("epoch")) if (row[1] or "").strip()
    ]
    assert_same_rows(
        mixed_df.drop("position"),
        [(*row, epoch) for row in non_blank_rows for epoch in (0, 1)],
    )


def test_schedule_matches_python_reference_implementation(spark):
    rows = [
        (seed, random_text(seed, 3 + seed % 7), "rare" if seed % 9 == 0 else "web")
        for seed in range(300)
    ]
    docs = documents(spark, rows, SCHEMA)
    n_words = {doc_id: len(text.split()) for doc_id, text, _ in rows}
    # Spark is used only to compute the hashes that randomize the order.
    epochs_df = docs.selectExpr(
        "doc_id",
        "source",
        "hash(text) AS text_hash",
        "explode(sequence(0, 2)) AS epoch",
    )
    hash_exprs = (
        "xxhash64(0, doc_id, text_hash)",
        "xxhash64(0, epoch, doc_id, text_hash)",
    )
    hashes_df = epochs_df.selectExpr("doc_id", "epoch", *hash_exprs)
    doc_hashes = {
        (doc_id, epoch): hashes for doc_id, epoch, *hashes in to_tuples(hashes_df)
    }
    blocks_df = epochs_df.selectExpr(
        "source", "epoch", "explode(sequence(0L, 40L)) AS block"
    ).distinct()
    block_hashes = {
        row[:3]: row[3]
        for row in to_tuples(
            blocks_df.selectExpr("*", "xxhash64(0, source, epoch, block)")
        )
    }

    ids_by_source = {
        source: [doc_id for doc_id, _, doc_source in rows if doc_source == source]
        for source in ("rare", "web")
    }
    sizes = {
        source: sum(map(n_words.get, ids)) for source, ids in ids_by_source.items()
    }
    budgets = {
        "rare": 2.5 * sizes["rare"] - 1e-3,
        "web": sum(sizes.values()) - 2.5 * sizes["rare"] + 1e-3,
    }
    expected = []
    for source, ids in ids_by_source.items():
        candidates, cumulative_tokens = [], 0
        for doc_id, epoch in product(ids, range(3)):
            block = doc_hashes[doc_id, epoch][0] % math.ceil(sizes[source] / 50)
            candidates.append(
                (
                    epoch,
                    block_hashes[source, epoch, block],
                    doc_hashes[doc_id, epoch][1],
                    block,
                    doc_id,
                )
            )
        for epoch, _, _, block, doc_id in sorted(candidates):
            if cumulative_tokens + n_words[doc_id] / 2 <= budgets[source]:
                expected.append((doc_id, source, epoch, block, n_words[doc_id]))
            cumulative_tokens += n_words[doc_id]

    schedule = build_mix_schedule(
        docs, MixtureConfig(1.0, entropy=1, max_epochs=2.5, block_tokens=50)
    )

    assert [
        row[:5] for row in to_tuples(schedule.orderBy("source", "position"))
    ] == expected
