"""Tests for exact quantiles computed by narrowing the candidate value ranges."""

import numpy as np

from tamis.operators import selection
from tamis.operators.selection import describe_continuous
from tests.support import assert_same_rows, create_df

QUANTILES = {
    "q3": 0.75,
    "least": 0.0,
    "q1": 0.25,
    "near": 0.251,
    "q2": 0.5,
    "greatest": 1.0,
}


def compute_expected_summary(values, quantiles):
    stddev = np.std(values, ddof=1) if len(values) > 1 else None
    return (
        len(values),
        np.mean(values),
        stddev,
        min(values),
        *np.quantile(values, list(quantiles.values())),
        max(values),
    )


def test_quantiles_are_exact_for_any_group_size_with_ties_and_null_keys(spark):
    rng = np.random.default_rng(0)
    groups = {
        **{
            f"normal {size}": rng.normal(size=size)
            for size in (1, 2, 999, 1000, 1001, 60_000)
        },
        "mostly zero": np.maximum(rng.normal(size=20_000), 0),
        "two humps": np.repeat([-1e9, 1e9], 2000) + rng.random(4000) * 1e6,
        None: np.full(3000, 0.5),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]

    summary_df = describe_continuous(
        create_df(spark, "name string, x double", rows).repartition(11),
        ["name"],
        "x",
        QUANTILES,
    )

    assert_same_rows(
        summary_df,
        [
            (name, *compute_expected_summary(values, QUANTILES))
            for name, values in groups.items()
        ],
    )


def test_only_values_near_quantiles_are_shuffled(spark, monkeypatch):
    values = np.sin(np.arange(200_000)) + 2
    original_narrowed_counts = selection.narrowed_counts
    shuffled_row_counts = []

    def spy_narrowed_counts(*args):
        shuffled_row_counts.append(
            (counts_df := original_narrowed_counts(*args)).count()
        )
        return counts_df

    monkeypatch.setattr(selection, "narrowed_counts", spy_narrowed_counts)

    summary_df = describe_continuous(
        spark.range(len(values)).selectExpr("sin(id) + 2 AS x"),
        [],
        "x",
        {"median": 0.5},
    )

    assert_same_rows(summary_df, [compute_expected_summary(values, {"median": 0.5})])
    assert shuffled_row_counts[0] < len(values) / 100
