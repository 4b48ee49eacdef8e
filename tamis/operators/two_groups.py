"""Split each group's distribution into a low and a high cluster, using 2-means or a Gaussian mixture.

Both methods operate on bounded frequency tables, so the cost per group depends on the size of the value domain
rather than the row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lead,
    min_by,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from tamis.functions.names import columns
from tamis.functions.numbers import safe_divide
from tamis.operators.distributions import FrequencyTable
from tamis.operators.windows import group_sum, running_sum
from tamis.runtime import register_pickle_by_value, target_task_count

register_pickle_by_value(__name__)

_MIXTURE_FIELDS = [
    "low_weight",
    "low_mean",
    "low_sd",
    "high_mean",
    "high_sd",
    "mean_log_likelihood",
]
_CONVERGENCE_TOLERANCE = 1e-7


def _require_bounded(freq_table: FrequencyTable) -> None:
    if not freq_table.bounded:
        raise ValueError(
            "Round the values to a small domain and count them with bounded=True."
        )


def find_two_means_split(
    freq_table: FrequencyTable, initial_threshold: int
) -> DataFrame:
    """Find the threshold that one-dimensional 2-means clustering converges to on integer values.

    Each step moves the threshold to the midpoint of the two cluster means. It starts at ``initial_threshold``, or at
    the mean if that would leave a cluster empty; values below it form the low cluster. Returns
    ``cut, n_low, n_high, mean_low, mean_high`` for each non-constant group.

    No iteration is needed. The midpoint is non-decreasing in the threshold, so the threshold moves in one direction
    and stops at the nearest fixed point: a split that contains its own midpoint. Running sums give the midpoints of
    all splits in one pass.
    """
    _require_bounded(freq_table)
    value = col("value")
    next_value = col("following")
    # Use decimals and represent the midpoint as numerator / denominator to keep the comparisons exact.
    n = col("n").cast("decimal(18,0)")
    n_low = col("n_low")
    n_high = col("n_all") - col("n_low")
    sum_low = col("sum_low")
    sum_high = col("sum_all") - col("sum_low")
    numerator = sum_low * n_high + sum_high * n_low
    denominator = 2 * n_low * n_high
    direction = (
        when(numerator > next_value * denominator, 1)
        .when(numerator <= value * denominator, -1)
        .otherwise(0)
    )

    window = Window.partitionBy(*columns(freq_table.by))
    running_sums = {"n_low": running_sum(n), "sum_low": running_sum(n * value)}
    group_totals = {"n_all": group_sum(n), "sum_all": group_sum(n * value)}
    splits_df = (
        freq_table.with_tallies(running_sums | group_totals)
        .withColumn("following", lead(value).over(window.orderBy(value)))
        .where(next_value.isNotNull())
        .withColumn("direction", direction)
    )
    contains_threshold = (value < initial_threshold) & (next_value >= initial_threshold)
    contains_mean = (value * col("n_all") < col("sum_all")) & (
        next_value * col("n_all") >= col("sum_all")
    )
    initial_splits = [
        F.max(when(condition, struct("value", "direction"))).over(window)
        for condition in (contains_threshold, contains_mean)
    ]
    offset = value - col("origin.value")
    mean_low = safe_divide(sum_low, n_low)
    mean_high = safe_divide(sum_high, n_high)
    split_stats = struct(
        ((mean_low + mean_high) / 2).alias("cut"),
        n_low.cast("bigint").alias("n_low"),
        n_high.cast("bigint").alias("n_high"),
        mean_low.alias("mean_low"),
        mean_high.alias("mean_high"),
    )
    return (
        splits_df.withColumn("origin", coalesce(*initial_splits))
        .where((col("direction") == 0) & (offset * col("origin.direction") >= 0))
        .groupBy(*columns(freq_table.by))
        .agg(min_by(split_stats, F.abs(offset)).alias("outcome"))
        .select(*columns(freq_table.by), "outcome.*")
    )


def _fit_mixture_em(
    values: np.ndarray, counts: np.ndarray, initial_threshold: float, min_sd: float
) -> list[float]:
    """Run expectation-maximization on one frequency table, starting from a hard split at ``initial_threshold``."""
    proportions = counts / counts.sum()
    responsibilities = np.array(
        [values < initial_threshold, values >= initial_threshold], dtype=float
    )
    log_likelihood, improvement = -np.inf, np.inf
    while improvement > _CONVERGENCE_TOLERANCE:
        mass = responsibilities * proportions
        weights = mass.sum(axis=1)
        means = mass @ values / weights
        squared_deviations = (values - means[:, None]) ** 2
        variances = np.maximum(
            (mass * squared_deviations).sum(axis=1) / weights, min_sd**2
        )
        log_joint = np.log(weights / np.sqrt(2 * np.pi * variances))[
            :, None
        ] - squared_deviations / (2 * variances[:, None])
        log_density = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_density)
        log_likelihood, improvement = (
            proportions @ log_density,
            proportions @ log_density - log_likelihood,
        )
    low, high = np.argsort(means)
    return [
        weights[low],
        means[low],
        variances[low] ** 0.5,
        means[high],
        variances[high] ** 0.5,
        log_likelihood,
    ]


def fit_gaussian_mixture(
    freq_table: FrequencyTable,
    initial_threshold: float,
    min_per_side: int = 5,
    min_sd: float = 1.0,
) -> DataFrame:
    """Fit a two-component Gaussian mixture to each group.

    Groups with fewer than ``min_per_side`` values on either side of ``initial_threshold`` are skipped. Returns
    ``count, low_weight, low_mean, low_sd, high_mean, high_sd, mean_log_likelihood``. ``min_sd`` prevents a
    component from collapsing onto a single repeated value.
    """
    _require_bounded(freq_table)

    @pandas_udf(", ".join(f"{name} double" for name in _MIXTURE_FIELDS))
    def fit(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        fitted_params = [
            _fit_mixture_em(
                group_values.astype(float), group_counts, initial_threshold, min_sd
            )
            for group_values, group_counts in zip(values, counts)
        ]
        return pd.DataFrame(fitted_params, columns=_MIXTURE_FIELDS)

    group_keys = columns(freq_table.by)
    is_low = col("value") < initial_threshold
    grouped_df = (
        freq_table.table.repartition(
            target_task_count(freq_table.table.sparkSession), *group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(when(is_low, col("n"))).alias("n_low"),
            F.sum(when(~is_low, col("n"))).alias("n_high"),
            sort_array(collect_list(struct("value", "n"))).alias("counts"),
        )
    )
    fitted_df = grouped_df.where(
        (col("n_low") >= min_per_side) & (col("n_high") >= min_per_side)
    ).select(
        *group_keys,
        (col("n_low") + col("n_high")).alias("count"),
        fit("counts.value", "counts.n").alias("fit"),
    )
    return fitted_df.select(*group_keys, "count", "fit.*")
