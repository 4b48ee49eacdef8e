"""Bootstrap confidence intervals for group means, without replicating rows for each resample.

A resample only determines how often each distinct value is drawn, so it is a single multinomial draw over the
frequency table. The table is split into shards that are resampled in separate tasks. The number of draws per shard is
itself a multinomial draw, which every shard derives identically from the group's seed, so tasks need no coordination.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tamis.functions.names import columns
from tamis.operators.distributions import build_frequency_table
from tamis.operators.joins import join_lookup
from tamis.operators.windows import row_number, running_sum
from tamis.runtime import register_pickle_by_value, target_task_count

register_pickle_by_value(__name__)

VALUES_PER_SHARD = 1024


def _count_draws_below(
    position: int, n_rows: int, seed: int, n_resamples: int
) -> np.ndarray:
    """Count how many of each resample's ``n_rows`` draws fall in the first ``position`` rows.

    Bisects the row range towards ``position``, splitting the draws binomially between the two halves at each step.
    Each split is seeded by its range, so the results for all positions are consistent with one multinomial draw.
    """
    low = 0
    high = n_rows
    draws_below = np.zeros(n_resamples, np.int64)
    draws_in_range = np.full(n_resamples, n_rows)
    while low < position < high:
        mid = (low + high) // 2
        left_draws = np.random.default_rng([seed, 0, low, high]).binomial(
            draws_in_range, (mid - low) / (high - low)
        )
        if position < mid:
            high, draws_in_range = mid, left_draws
        else:
            low = mid
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below if position == low else draws_below + draws_in_range


def _compute_resample_sums(
    values: np.ndarray,
    counts: np.ndarray,
    end: int,
    n_rows: int,
    seed: int,
    n_resamples: int,
) -> np.ndarray:
    """Return, for each resample, the sum of the values drawn from the shard that ends at row position ``end``."""
    seed %= 2**64
    draws_to_start, draws_to_end = (
        _count_draws_below(int(position), n_rows, seed, n_resamples)
        for position in (end - counts.sum(), end)
    )
    draw_counts = np.random.default_rng([seed, 1, end]).multinomial(
        draws_to_end - draws_to_start, counts / counts.sum()
    )
    return (draw_counts * values).sum(axis=1)


def bootstrap_group_mean_ci(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    level: float = 0.95,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``count``, ``mean`` and the percentile interval (``ci_low``, ``ci_high``) for each group that has values.

    Sampling depends only on ``seed`` and the group's values, so it is deterministic across reruns and task retries.
    """

    @pandas_udf("array<double>")
    def resample_shards(*shard_cols: pd.Series) -> pd.Series:
        return pd.Series(
            [_compute_resample_sums(*shard, n_resamples) for shard in zip(*shard_cols)]
        )

    frequencies = build_frequency_table(df, by, value_col)
    keys = columns(by)
    numeric_value = col("value").cast("double")
    group_stats_df = frequencies.table.groupBy(*keys).agg(
        F.sum("n").alias("count"),
        (F.sum(numeric_value * col("n")) / F.sum("n")).alias("mean"),
        F.min(numeric_value).alias("min"),
        F.max(numeric_value).alias("max"),
    )
    group_cols = columns(group_stats_df.columns)
    sorted_counts = sort_array(collect_list(struct(numeric_value.alias("value"), "n")))
    shards_df = (
        join_lookup(
            frequencies.with_tallies({"place": row_number(), "end": running_sum("n")}),
            group_stats_df,
            by,
        )
        .withColumn("shard", ceil(col("place") / VALUES_PER_SHARD))
        .repartition(target_task_count(df.sparkSession), *keys, "shard")
        .groupBy(*group_cols, "shard")
        .agg(sorted_counts.alias("counts"), F.max("end").alias("end"))
    )
    resample_sums = resample_shards(
        "counts.value", "counts.n", "end", "count", xxhash64(lit(seed), *keys)
    )
    resample_means_df = (
        shards_df.select(
            *group_cols, posexplode(resample_sums).alias("resample", "sum")
        )
        .groupBy(*group_cols, "resample")
        .agg((F.sum("sum") / col("count")).alias("resampled"))
    )
    # Each group now has one row per resample. Clamping only corrects floating-point error in constant-valued groups.
    ci_low, ci_high = (
        greatest("min", least("max", percentile("resampled", (1 + sign * level) / 2)))
        for sign in (-1, 1)
    )
    return (
        resample_means_df.groupBy(*group_cols)
        .agg(ci_low.alias("ci_low"), ci_high.alias("ci_high"))
        .drop("min", "max")
    )
