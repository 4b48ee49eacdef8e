"""Tests for statistics computed from frequency tables, compared with NumPy on the raw values."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.operators import bootstrap, clustering, distributions, two_groups, windows
from tamis.operators.clustering import k_means
from tamis.operators.distributions import build_frequency_table
from tests.plans.test_estimates_and_models import run_two_means
from tests.support import assert_same_rows, create_df, to_tuples


def create_grouped_df(spark, groups, dtype="double"):
    return create_df(
        spark,
        f"g int, x {dtype}",
        [(group, x) for group, values in enumerate(groups) for x in values],
    )


@pytest.mark.parametrize("bounded", [True, False])
def test_describe_matches_numpy_with_and_without_slicing(spark, monkeypatch, bounded):
    monkeypatch.setattr(windows, "MIN_ROWS_PER_SLICE", 50)
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(1e6, 1, 2000),
        rng.integers(0, 5, 300) / 10,
        np.array([1.0, 2, 4, 10]),
        np.full(7, 0.1),
    ]
    df = create_grouped_df(spark, [*groups, [3.0, None], [None]])

    summary_df = distributions.describe(build_frequency_table(df, ["g"], "x", bounded))

    quantiles = [0, 0.25, 0.5, 0.75, 1]
    expected = [
        (g, len(x), x.mean(), x.std(ddof=1), *np.quantile(x, quantiles))
        for g, x in enumerate(groups)
    ]
    assert_same_rows(
        summary_df, [*expected, (4, 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)]
    )


@pytest.mark.parametrize("bounded", [True, False])
def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive(spark, bounded):
    freq_df = build_frequency_table(
        create_grouped_df(spark, [[37, 40, 41, 53], [9, 9]], "int"), ["g"], "x", bounded
    )

    histogram_df = distributions.histogram(freq_df, 4)

    first_group_bins = [
        (0, 0, 37, 41, 2),
        (0, 1, 41, 45, 1),
        (0, 2, 45, 49, 0),
        (0, 3, 49, 53, 1),
    ]
    assert_same_rows(histogram_df, [*first_group_bins, (1, 0, 9, 13, 2)])


def test_automatic_bins_match_numpy_on_pooled_groups(spark):
    rng = np.random.default_rng(1)
    groups = [rng.normal(47, 4, 400), rng.normal(69, 6, 200)]
    edges = np.histogram_bin_edges(np.concatenate(groups), "auto")

    histogram_df = distributions.compute_group_histogram(
        build_frequency_table(create_grouped_df(spark, groups), ["g"], "x"),
        shared_by=[],
    )

    counts = [np.histogram(x, edges)[0].tolist() for x in groups]
    assert_same_rows(
        histogram_df,
        [
            (g, i, edges[i], edges[i + 1], n)
            for g in (0, 1)
            for i, n in enumerate(counts[g])
        ],
    )


def test_ungrouped_kernel_density_matches_gaussian_kde_formula(spark):
    x = np.random.default_rng(2).gamma(2, 3, 150)
    grid = np.linspace(x.min(), x.max(), 20)
    bandwidth = x.std(ddof=1) * 150**-0.2
    density = np.exp(-0.5 * ((grid[:, None] - x) / bandwidth) ** 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )

    kde_df = distributions.estimate_kernel_density(
        build_frequency_table(create_grouped_df(spark, [x]), [], "x"), points=20
    )

    assert_same_rows(kde_df, zip(range(20), grid, [bandwidth] * 20, density))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(50, 70) | st.integers(0, 400), min_size=2, max_size=25),
        min_size=40,
        max_size=60,
    )
)
def test_two_means_split_matches_iterative_reference(spark, groups):
    splits_df = two_groups.find_two_means_split(
        build_frequency_table(
            create_grouped_df(spark, groups, "bigint"), ["g"], "x", bounded=True
        ),
        60,
    )

    assert_same_rows(
        splits_df,
        [(g, *run_two_means(x)) for g, x in enumerate(groups) if len(set(x)) > 1],
    )


def test_gaussian_mixture_recovers_true_parameters(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(45, 4, 3000), rng.normal(62, 7, 2000)]).round()

    (fit,) = two_groups.fit_gaussian_mixture(
        build_frequency_table(create_grouped_df(spark, [x]), ["g"], "x", bounded=True),
        60,
    ).collect()

    assert fit[2:7] == pytest.approx((0.6, 45, 4, 62, 7), rel=0.06)


def test_sharded_bootstrap_matches_normal_approximation_regardless_of_partitioning(
    spark,
):
    x = np.random.default_rng(4).normal(10, 2, 5 * bootstrap.VALUES_PER_SHARD)
    df = create_grouped_df(spark, [x, [0.1] * 3])
    std_error = x.std() / len(x) ** 0.5

    large_row, constant_row = sorted(
        to_tuples(bootstrap.bootstrap_group_mean_ci(df, ["g"], "x"))
    )

    assert large_row[3:] == pytest.approx(
        (x.mean() - 1.96 * std_error, x.mean() + 1.96 * std_error), abs=0.3 * std_error
    )
    assert constant_row[3:] == (0.1, 0.1)
    assert_same_rows(
        bootstrap.bootstrap_group_mean_ci(df.repartition(7), ["g"], "x"),
        [large_row, constant_row],
    )


def test_k_means_finds_clusters_not_separated_by_first_feature(spark):
    points = [(0.0, 0.0)] * 70 + [(0.0, 50.0), (1.0, 100.0), (2.0, 0.0)] * 10
    points_df = create_df(spark, "x double, y double", points)

    clusters_df = points_df.withColumn(
        "cluster", k_means(points_df, ["x", "y"], 4)
    ).distinct()

    assert_same_rows(
        clusters_df, [(0.0, 0.0, 1), (0.0, 50.0, 2), (1.0, 100.0, 3), (2.0, 0.0, 4)]
    )


def test_k_means_terminates_with_fewer_distinct_points_than_clusters(spark):
    points_df = create_df(spark, "x double, y double", [(0.1, 7.0), (0.3, 7.0)] * 3)

    clusters_df = points_df.select("x", k_means(points_df, ["x", "y"], 4)).distinct()

    assert_same_rows(clusters_df, [(0.1, 1), (0.3, 2)])


def test_k_means_initialization_includes_outliers(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_GRID_CELLS", 16)
    points_df = create_df(
        spark,
        "x double, _weight bigint",
        [*((x / 10, 100) for x in range(-50, 51)), (1e6, 1)],
    )

    assert clustering._fit_grid_centroids(
        points_df, [col("x")], (col("x") > 99).cast("int")
    )[-1] == (1e6,)


def test_bootstrap_shard_draw_counts_are_multinomial_and_sum_to_sample_size():
    boundaries = [0, 1, 300, 301, 777, 1000]
    n_rows = 1000

    draw_counts = np.diff(
        [
            bootstrap._count_draws_below(boundary, n_rows, 5, 4000)
            for boundary in boundaries
        ],
        axis=0,
    )

    fractions = np.diff(boundaries) / n_rows
    assert set(draw_counts.sum(axis=0)) == {n_rows} and draw_counts.min() >= 0
    assert draw_counts.mean(axis=1) == pytest.approx(n_rows * fractions, rel=0.05)
    assert draw_counts.var(axis=1) == pytest.approx(
        n_rows * fractions * (1 - fractions), rel=0.1
    )
