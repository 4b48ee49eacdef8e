"""Test iterative, approximate and ML queries against reference implementations or accuracy bounds."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tamis.plans.exports import queries as exports
from tamis.plans.exports.series import forecast_amounts
from tamis.plans.products import queries as products
from tamis.plans.races import queries as races
from tamis.plans.sql_fragments import MINUTES_SQL
from tamis.plans.vehicles import models
from tamis.plans.vehicles import queries as vehicles
from tamis.plans.vehicles.cleaning import STUDY_COLUMNS
from tamis.plans.vehicles.expected_sql import VEHICLE_CLEAN_SCORED
from tamis.plans.vehicles.reports import SEGMENTS
from tamis.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, to_tuples


def get_minutes_by_race(tables):
    results_sql = (
        f"SELECT DISTINCT *, {MINUTES_SQL} AS x FROM finishers WHERE x IS NOT NULL"
    )
    return dict(
        to_tuples(
            run_sql(tables, f"SELECT race_id, list(x) FROM ({results_sql}) GROUP BY 1")
        )
    )


def run_two_means(times, initial_threshold=60):
    threshold = (
        initial_threshold
        if min(times) < initial_threshold <= max(times)
        else Fraction(sum(times), len(times))
    )
    while True:
        clusters = [x for x in times if x < threshold], [
            x for x in times if x >= threshold
        ]
        means = [Fraction(sum(cluster), len(cluster)) for cluster in clusters]
        if threshold == sum(means) / 2:
            return float(threshold), *map(len, clusters), *map(float, means)
        threshold = sum(means) / 2


def test_two_group_split_matches_reference_two_means(spark, tables):
    expected = [
        (race, *run_two_means(x))
        for race, x in get_minutes_by_race(tables).items()
        if len(set(x)) > 1
    ]

    assert_same_rows(races.race_two_group_split(spark, tables), expected)


def compute_joint_densities(x, weights, means, std_devs):
    weights, means, std_devs = (
        np.array(param)[:, None] for param in (weights, means, std_devs)
    )
    return (
        weights
        * np.exp(-0.5 * ((x - means) / std_devs) ** 2)
        / (std_devs * math.sqrt(2 * math.pi))
    )


def compute_log_likelihood_after_m_step(x, responsibilities):
    means = [np.average(x, weights=resp) for resp in responsibilities]
    std_devs = [
        max(1, np.average((x - mean) ** 2, weights=resp) ** 0.5)
        for mean, resp in zip(means, responsibilities)
    ]
    return np.log(
        compute_joint_densities(x, responsibilities.mean(axis=1), means, std_devs).sum(
            axis=0
        )
    ).mean()


def test_mixture_converges_and_fits_at_least_as_well_as_threshold_split(spark, tables):
    times = {race: np.array(x) for race, x in get_minutes_by_race(tables).items()}
    fits = races.race_time_mixture(spark, tables).collect()

    assert {fit.race_id for fit in fits} == {
        race for race, x in times.items() if min(sum(x < 60), sum(x >= 60)) >= 5
    }
    for (
        race,
        size,
        weight,
        fast_mean,
        fast_sd,
        slow_mean,
        slow_sd,
        log_likelihood,
    ) in fits:
        x = times[race]
        joint = compute_joint_densities(
            x, [weight, 1 - weight], [fast_mean, slow_mean], [fast_sd, slow_sd]
        )
        assert (
            size == len(x)
            and 0 < weight < 1
            and fast_mean <= slow_mean
            and min(fast_sd, slow_sd) >= 1
        )
        assert log_likelihood == pytest.approx(
            np.log(joint.sum(axis=0)).mean(), abs=1e-9
        )
        assert (
            log_likelihood
            >= compute_log_likelihood_after_m_step(x, np.array([x < 60, x >= 60]))
            - 1e-12
        )
        assert (
            compute_log_likelihood_after_m_step(x, joint / joint.sum(axis=0))
            - log_likelihood
            < 1e-3
        )


def test_null_rule_fixpoint_matches_pandas_reference(spark, tables):
    pdf = pd.read_parquet(f"{tables}/vehicles.parquet").set_index("vehicle_id")[
        STUDY_COLUMNS
    ]
    pdf = pdf[(pdf.energie != "ELECTRIC") & pdf.conso_vitesse_mixte_min.notna()]
    pdf = pdf.fillna(
        {
            "essai_hc": pdf.essai_hcnox - pdf.essai_nox,
            "essai_nox": pdf.essai_hcnox - pdf.essai_hc,
        }
    )
    drop_iteration_by_id = dict.fromkeys(pdf.index)
    for iteration in range(1, len(STUDY_COLUMNS) + 1):
        drop_mask = pdf.loc[:, 20 * pdf.isna().sum() <= len(pdf)].isna().any(axis=1)
        drop_iteration_by_id.update(dict.fromkeys(pdf.index[drop_mask], iteration))
        pdf = pdf[~drop_mask]

    assert_same_rows(
        vehicles.vehicle_null_rule_fixpoint(spark, tables), drop_iteration_by_id.items()
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, tables):
    amounts_sql = """
        SELECT edition, atc_level, year(month_start), list(montant ORDER BY montant)
        FROM export_lines WHERE montant IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL
    """
    groups = {row[:3]: row[3] for row in to_tuples(run_sql(tables, amounts_sql))}
    rows = to_tuples(exports.approx_amount_quartiles(spark, tables))

    assert sorted(row[:3] for row in rows) == sorted(groups)
    for *key, n, min_amount, q1, q2, q3, max_amount in rows:
        values = groups[tuple(key)]
        assert (n, min_amount, max_amount) == (len(values), values[0], values[-1])
        for prob, quartile in ((0.25, q1), (0.5, q2), (0.75, q3)):
            assert quartile in [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - prob * n) <= n / 1000 + 1
            ]


def test_distinct_product_estimates_are_within_five_percent(spark, tables):
    counts_sql = r"""
        SELECT report_year, code_atc2, count(*), count(DISTINCT cip13) FROM product_rows
        WHERE regexp_full_match(cip13, '\d{13}') AND code_atc2 IS NOT NULL GROUP BY CUBE (report_year, code_atc2)
    """
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(tables, counts_sql))}

    estimates = {
        row[:3]: row[3]
        for row in to_tuples(products.approx_distinct_products(spark, tables))
    }

    assert estimates == pytest.approx(exact, rel=0.05)


def test_bootstrap_intervals_match_numpy_reference_and_are_deterministic(spark, tables):
    scores_sql = f"""
        SELECT energie, marque, list(pgr_cumul ORDER BY pgr_cumul) FROM ({VEHICLE_CLEAN_SCORED})
        WHERE energie IN {SEGMENTS} AND marque IS NOT NULL AND pgr_cumul IS NOT NULL GROUP BY ALL
    """
    groups = {
        row[:2]: np.array(row[2]) for row in to_tuples(run_sql(tables, scores_sql))
    }
    rows = to_tuples(vehicles.brand_score_intervals(spark, tables))

    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(x), x.mean()) for key, x in groups.items()],
    )
    for energie, marque, n, _, low, high in rows:
        x = groups[energie, marque]
        assert x.min() <= low <= high <= x.max()
        if n >= 30:
            expected_ci = np.quantile(
                np.random.default_rng(0).choice(x, (20_000, n)).mean(axis=1),
                [0.025, 0.975],
            )
            assert [low, high] == pytest.approx(
                expected_ci, abs=0.5 * x.std(ddof=1) / n**0.5
            )
    assert_same_rows(vehicles.brand_score_intervals(spark, tables), rows)


def test_clusters_converge_are_ordered_and_fit_at_least_as_well_as_quartile_groups(
    spark, tables
):
    pdf = vehicles.vehicle_emission_clusters(spark, tables).toPandas()
    points = pdf[["score", "essai_nox"]] / pdf[["score", "essai_nox"]].std()

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    clean_sql = f"SELECT vehicle_id, energie, pgr_cumul, essai_nox FROM ({VEHICLE_CLEAN_SCORED})"
    assert_same_rows(
        pdf.iloc[:, :4].to_numpy(),
        run_sql(tables, f"{clean_sql} WHERE pgr_cumul + essai_nox IS NOT NULL"),
    )
    centroids = points.groupby(pdf.cluster_no).mean()
    nearest_cluster = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.score.is_monotonic_increasing
    )
    assert (nearest_cluster == pdf.cluster_no).mean() >= 0.98
    quartile_groups = np.searchsorted(pdf.score.quantile([0.25, 0.5, 0.75]), pdf.score)
    assert compute_inertia(pdf.cluster_no) <= compute_inertia(quartile_groups)


def test_co2_model_is_as_accurate_as_linear_baseline_on_test_set(spark, sample_tables):
    pdf = vehicles.vehicle_co2_regression(spark, sample_tables).toPandas()
    pdf = pdf.merge(
        pd.read_parquet(f"{sample_tables}/vehicles.parquet"), on="vehicle_id"
    )
    train = pdf[pdf.split_name == "train"]
    test = pdf[pdf.split_name == "test"]
    baseline = np.polyval(
        np.polyfit(train.conso_vitesse_mixte_min, train.actual, 1),
        test.conso_vitesse_mixte_min,
    )

    assert (
        np.isfinite(pdf.predicted).all()
        and (test.vehicle_id % 5 == 0).all()
        and len(test) >= 100
    )
    assert ((pdf.split_name == "unlabelled") == pdf.actual.isna()).all()
    assert np.linalg.norm(test.predicted - test.actual) <= 1.05 * np.linalg.norm(
        baseline - test.actual
    )


def test_co2_model_does_not_leak_test_labels(spark, tables):
    vehicles_df = read_table(spark, tables, "vehicles")
    altered_df = vehicles_df.withColumn(
        "essai_co2_type_1", expr("essai_co2_type_1 * if(vehicle_id % 5 = 0, 99, 1)")
    )

    before_df, after_df = (
        models.predict_co2(df).select("vehicle_id", "predicted")
        for df in (vehicles_df, altered_df)
    )

    assert_same_rows(after_df, before_df)


def test_energy_model_is_as_accurate_as_null_pattern_baseline_on_test_set(
    spark, sample_tables
):
    pdf = (
        vehicles.vehicle_energy_classifier(spark, sample_tables)
        .drop("energie")
        .toPandas()
    )
    pdf = pdf.merge(
        pd.read_parquet(f"{sample_tables}/vehicles.parquet"),
        on="vehicle_id",
        how="outer",
    )
    null_pattern_cols = [
        "cylindree",
        "puissance_nominale_electrique",
        "conso_elec_min",
        "essai_hcnox",
    ]
    pdf["pattern"] = pdf[null_pattern_cols].isna() @ [1, 2, 4, 8]
    train = pdf[pdf.split_name == "train"]
    test = pdf[pdf.split_name == "test"]
    baseline = test.pattern.map(
        train.groupby("pattern").energie.agg(lambda energies: energies.mode()[0])
    )
    frequent_labels = (
        pdf.energie.value_counts().loc[lambda counts: 100 * counts >= len(pdf)].index
    )

    assert pdf.predicted_energie.isin(frequent_labels).all()
    assert (
        (pdf.split_name == "unlabelled") == ~pdf.energie.isin(frequent_labels)
    ).all()
    assert (test.predicted_energie == test.energie).mean() >= (
        baseline == test.energie
    ).mean() - 0.02


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(models.predict_co2, "predicted"), (models.predict_energy, "predicted_energie")],
)
def test_models_predict_null_only_when_training_set_is_empty(
    spark, sample_tables, model, prediction
):
    labelled_df = read_table(spark, sample_tables, "vehicles").dropna(
        subset=["essai_co2_type_1", "conso_vitesse_mixte_min"]
    )
    test_df = labelled_df.where("energie = 'ESSENCE' AND vehicle_id % 5 = 0")
    train_df = (
        labelled_df.where("energie = 'ESSENCE' AND vehicle_id % 5 = 1")
        .orderBy("vehicle_id")
        .limit(1)
    )

    assert to_tuples(model(test_df).select(prediction).distinct()) == [(None,)]
    assert model(test_df.union(train_df)).where(col(prediction).isNull()).isEmpty()


def test_forecast_is_as_accurate_as_seasonal_naive_baseline(spark, sample_tables):
    monthly_sql = """
        SELECT office_id, code_atc, month_start, sum(montant) FROM export_lines
        WHERE edition = 'bis' AND atc_level = 'atc2' AND code_atc NOTNULL AND month_start NOTNULL AND montant NOTNULL
        GROUP BY 1, 2, 3
        QUALIFY count(*) FILTER (year(month_start) BETWEEN 2021 AND 2023) OVER (PARTITION BY office_id, code_atc) = 36
    """
    amounts = {
        row[:3]: row[3] for row in to_tuples(run_sql(sample_tables, monthly_sql))
    }
    rows = to_tuples(exports.class_amount_forecast(spark, sample_tables))

    assert len(rows) == 12 * len({key[:2] for key in amounts}) >= 240
    assert all(row[2].year == 2024 and row[3] == amounts.get(row[:3]) for row in rows)
    errors = [
        (
            abs(forecast - float(actual)),
            float(abs(amounts[office, code, month.replace(year=2023)] - actual)),
        )
        for office, code, month, actual, forecast in rows
        if actual is not None
    ]
    model_error, naive_error = np.sum(errors, axis=0)
    assert model_error <= 1.05 * naive_error


def test_forecast_does_not_leak_future_data_and_is_finite_for_non_positive_amounts(
    spark, sample_tables
):
    lines_df = read_table(spark, sample_tables, "export_lines")

    def forecast_scaled_amounts(factor):
        return forecast_amounts(
            lines_df.withColumn("montant", expr(f"montant * {factor}")), 2024
        ).drop("actual")

    assert_same_rows(
        forecast_scaled_amounts("if(year(month_start) = 2024, 7, 1)"),
        forecast_scaled_amounts("1"),
    )
    for factor in ("0", "-1", "(line_id % 3 - 1)"):
        assert all(
            math.isfinite(row[-1]) for row in to_tuples(forecast_scaled_amounts(factor))
        )
