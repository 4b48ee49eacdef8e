"""Finishing time distributions per race. Public functions take a DataFrame with ``race_id`` and ``temps_min``.

Times are whole minutes, and the ``H:M:S`` format allows fewer than 61,000 distinct values. A race of any size is
therefore pre-aggregated into a small frequency table before any race-level computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from tamis.operators import distributions, two_groups
from tamis.operators.distributions import FrequencyTable
from tamis.plans.races.finishers import SPEED_THRESHOLD_MINUTES, EVERYONE, speed_group

BIN_MINUTES = 4
_GROUP_KEY = ["race_id", "groupe"]
_COLUMN_RENAMES = {
    "count": "n_finishers",
    "n": "n_finishers",
    "mean": "mean_minutes",
    "sd": "sd_minutes",
    "min": "min_minutes",
    "max": "max_minutes",
    "at": "at_minutes",
    "cut": "cut_minutes",
}


def _rename_to_race_columns(table: DataFrame) -> DataFrame:
    names = [_COLUMN_RENAMES.get(name, name) for name in table.columns]
    return table.toDF(
        *(name.replace("low", "fast").replace("high", "slow") for name in names)
    )


def _count_times_by_race(results: DataFrame) -> FrequencyTable:
    return distributions.build_frequency_table(
        results, ["race_id"], "temps_min", bounded=True
    )


def _count_times_by_group(
    results: DataFrame, threshold: float, with_everyone: bool
) -> FrequencyTable:
    """Count times per race and speed group.

    The group depends only on the time, so labels are applied and exploded on the counts rather than the raw results.
    """
    group = speed_group("value", threshold)
    groups = explode(array(group, lit(EVERYONE))) if with_everyone else group
    return FrequencyTable(
        _count_times_by_race(results).table.withColumn("groupe", groups),
        _GROUP_KEY,
        bounded=True,
    )


def summarize_times(results: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max, exact quartiles and interquartile range per race."""
    return _rename_to_race_columns(
        distributions.describe(_count_times_by_race(results))
    ).withColumn("iqr", col("q3") - col("q1"))


def summarize_groups(
    results: DataFrame,
    threshold: float = SPEED_THRESHOLD_MINUTES,
    with_everyone: bool = True,
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles per race, overall and by speed group."""
    return _rename_to_race_columns(
        distributions.describe(_count_times_by_group(results, threshold, with_everyone))
    )


def build_group_report(
    results: DataFrame, threshold: float = SPEED_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute the mean and quartiles of each race's fast and slow groups."""
    return summarize_groups(results, threshold, with_everyone=False).drop(
        "sd_minutes", "min_minutes", "max_minutes"
    )


def histogram(results: DataFrame, width: int = BIN_MINUTES) -> DataFrame:
    """Count each race's finishers in bins of ``width`` minutes, starting at the winning time."""
    return _rename_to_race_columns(
        distributions.histogram(_count_times_by_race(results), width)
    )


def group_histogram(
    results: DataFrame, threshold: float = SPEED_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute histograms of each race's fast and slow groups using shared bins derived from the race's times."""
    return _rename_to_race_columns(
        distributions.compute_group_histogram(
            _count_times_by_group(results, threshold, with_everyone=False), ["race_id"]
        )
    )


def density(
    results: DataFrame, threshold: float = SPEED_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute kernel density estimates of each race's times, overall and by speed group."""
    return _rename_to_race_columns(
        distributions.estimate_kernel_density(
            _count_times_by_group(results, threshold, with_everyone=True)
        )
    )


def shape_statistics(
    results: DataFrame, threshold: float = SPEED_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute the skewness, kurtosis and bimodality coefficient of each race's times, overall and by speed group."""
    return _rename_to_race_columns(
        distributions.compute_shape_statistics(
            _count_times_by_group(results, threshold, with_everyone=True)
        )
    )


def find_two_group_split(
    results: DataFrame, initial_threshold: int = SPEED_THRESHOLD_MINUTES
) -> DataFrame:
    """Find each race's fast/slow threshold using k-means with k=2, starting from ``initial_threshold``."""
    return _rename_to_race_columns(
        two_groups.find_two_means_split(
            _count_times_by_race(results), initial_threshold
        )
    )


def fit_time_mixture(
    results: DataFrame, initial_threshold: float = SPEED_THRESHOLD_MINUTES
) -> DataFrame:
    """Fit a two-component Gaussian mixture to each race that has times on both sides of ``initial_threshold``."""
    return _rename_to_race_columns(
        two_groups.fit_gaussian_mixture(
            _count_times_by_race(results), initial_threshold
        )
    )
