"""Exact quantiles, moments, histograms and densities.

All statistics are computed from a frequency table, so rows are aggregated map-side and only distinct values are
shuffled. Spark's built-in ``percentile`` is avoided because it buffers all of a group's values in one task's memory.
For high-cardinality values, use ``selection`` instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    length,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from tamis.functions.names import column, columns
from tamis.operators.columns import get_column_names_by_type
from tamis.operators.joins import join_lookup, join_null_safe
from tamis.operators.reshape import listed, melt
from tamis.operators.selection import describe_continuous
from tamis.operators.windows import (
    WindowAggregation,
    MergeableAggregate,
    accumulate,
    accumulate_bounded,
    group_max,
    group_sum,
    running_min,
    running_sum,
)
from tamis.runtime import materialize, target_task_count

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
_SKEWNESS_EPSILON = 1e-7
_DENSITY_EPSILON = 1e-12


@dataclass(frozen=True)
class FrequencyTable:
    """A ``table`` with the frequency ``n`` of each ``value``, grouped by the ``by`` columns.

    Set ``bounded`` only if the values come from a small fixed domain, such as whole minutes. Each group then fits
    in one task regardless of its source row count, so the passes that split large groups are skipped.
    """

    table: DataFrame
    by: Sequence[str]
    bounded: bool = False

    def with_tallies(self, aggregates: Mapping[str, MergeableAggregate]) -> DataFrame:
        """Add window aggregates to the table, partitioned by group and ordered by value."""
        return (accumulate_bounded if self.bounded else accumulate)(
            self.table, WindowAggregation(self.by, ["value"], aggregates)
        )

    def joined_to(self, lookup_df: DataFrame) -> DataFrame:
        """Join the table to a lookup with one row per group."""
        return (join_null_safe if self.bounded else join_lookup)(
            self.table, lookup_df, self.by
        )


def build_frequency_table(
    df: DataFrame, by: Sequence[str], value_col: str, bounded: bool = False
) -> FrequencyTable:
    """Count the occurrences of each non-null value per group."""
    non_null_df = df.filter(column(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*columns(by), column(value_col).alias("value")).agg(
        F.count("*").alias("n")
    )
    return FrequencyTable(counts_df if bounded else materialize(counts_df), by, bounded)


def _with_group_mean(freq_table: FrequencyTable) -> DataFrame:
    weighted_value = col("value").cast("double") * col("n")
    totals_df = freq_table.with_tallies(
        {
            "_up_to": running_sum("n"),
            "_total": group_sum("n"),
            "_sum": group_sum(weighted_value),
        }
    )
    return totals_df.withColumn("_mean", col("_sum") / col("_total"))


def _sum_deviation_powers(power: int) -> Column:
    return F.sum(col("n") * F.pow(col("value") - col("_mean"), power))


def _quantile(probability: float) -> Column:
    position = probability * (col("_total") - 1)
    lower, upper = (
        F.min(when(col("_up_to") > index, col("value").cast("double")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def describe(
    freq_table: FrequencyTable, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``sd``, ``min``, the named ``quantiles`` and ``max`` per group.

    Quantile p is linearly interpolated at position p * (count - 1) of the sorted values.
    """
    count = F.sum("n")
    min_value = F.min("value")
    max_value = F.max("value")
    sd = when(
        min_value < max_value, sqrt(try_divide(_sum_deviation_powers(2), count - 1))
    ).when(count > 1, 0.0)
    return (
        _with_group_mean(freq_table)
        .groupBy(*columns(freq_table.by))
        .agg(
            count.alias("count"),
            F.max("_mean").alias("mean"),
            sd.alias("sd"),
            min_value.alias("min"),
            *(
                _quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            max_value.alias("max"),
        )
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute ``describe`` statistics for all numeric columns, by ``column_name``. Empty columns have a count of 0."""
    numeric_cols = get_column_names_by_type(df, NumericType)
    long_df = melt(df.select(*columns(numeric_cols)), [], "column_name", "value")
    stats_df = describe_continuous(long_df, ["column_name"], "value", QUARTILES)
    return (
        listed(df.sparkSession, column_name=numeric_cols)
        .join(stats_df, "column_name", "left")
        .fillna(0, "count")
    )


def compute_shape_statistics(freq_table: FrequencyTable) -> DataFrame:
    """Compute ``count``, skewness, kurtosis and the bimodality coefficient for each non-constant group.

    Kurtosis follows Pearson's definition, so it is 3 for a normal distribution.
    """
    moments_df = (
        _with_group_mean(freq_table)
        .groupBy(*columns(freq_table.by))
        .agg(
            F.sum("n").alias("count"),
            (F.min("value") < F.max("value")).alias("varies"),
            *(
                (_sum_deviation_powers(power) / F.sum("n")).alias(f"m{power}")
                for power in (2, 3, 4)
            ),
        )
    )
    raw_skew = col("m3") / F.pow("m2", 1.5)
    skew = when(F.abs(raw_skew) < _SKEWNESS_EPSILON, 0.0).otherwise(raw_skew)
    kurtosis = col("m4") / F.pow("m2", 2)
    return moments_df.filter("varies").select(
        *columns(freq_table.by),
        "count",
        skew.alias("skew_coefficient"),
        kurtosis.alias("kurtosis_coefficient"),
        least((skew * skew + 1) / kurtosis, lit(1.0)).alias("bimodality"),
    )


def histogram(freq_table: FrequencyTable, width: float) -> DataFrame:
    """Compute a histogram per group, with bins of ``width`` starting at the group's minimum.

    Returns ``bin_no, bin_from, bin_to, n``, including empty bins. Bins are left-closed and right-open, except for
    the last, which is closed on both sides.
    """
    values_df = freq_table.with_tallies(
        {"min": running_min("value"), "max": group_max("value")}
    )
    n_bins = greatest(ceil((col("max") - col("min")) / width), lit(1))
    bins_df = _count_bins(
        values_df.withColumn("n_bins", n_bins),
        freq_table.by,
        ["min"],
        (col("value") - col("min")) / width,
    )
    start = col("min") + width * col("bin_no")
    return bins_df.select(
        *columns(freq_table.by),
        "bin_no",
        start.alias("bin_from"),
        (start + width).alias("bin_to"),
        "n",
    )


def compute_group_histogram(
    freq_table: FrequencyTable, shared_by: Sequence[str]
) -> DataFrame:
    """Compute a ``histogram`` with automatic bin edges, shared by groups with the same ``shared_by`` values.

    The bin count is the larger of the Sturges and Freedman-Diaconis estimates, the latter capped at 2 * sqrt(count).
    """
    count = col("count")
    span = col("max") - col("min")
    # The bit length of count - 1 equals ceil(log2(count)) and avoids rounding errors at powers of two.
    sturges = length(F.bin(count - 1)) + 1
    freedman_diaconis = try_divide(span * cbrt(count), 2 * (col("q3") - col("q1")))
    n_bins = when(
        span > 0, greatest(sturges, ceil(least(2 * sqrt(count), freedman_diaconis)))
    ).otherwise(1)
    pooled_table = replace(freq_table, by=shared_by)
    bin_specs_df = describe(pooled_table).select(
        *columns(shared_by), "min", span.alias("span"), n_bins.alias("n_bins")
    )
    bin_position = coalesce(
        try_divide((col("value") - col("min")) * col("n_bins"), "span"), lit(0)
    )
    bins_df = _count_bins(
        pooled_table.joined_to(bin_specs_df),
        freq_table.by,
        ["min", "span"],
        bin_position,
    )
    start, end = (
        col("min") + (col("bin_no") + offset) * col("span") / col("n_bins")
        for offset in (0, 1)
    )
    return bins_df.select(
        *columns(freq_table.by),
        "bin_no",
        start.alias("bin_from"),
        end.alias("bin_to"),
        "n",
    )


def _count_bins(
    df: DataFrame, by: Sequence[str], bin_spec_cols: Sequence[str], bin_position: Column
) -> DataFrame:
    """Sum ``n`` per bin, then fill in the missing bins with a count of 0."""
    bin_index = (
        least(floor(bin_position), col("n_bins") - 1).cast("int").alias("_filled")
    )
    bins_df = df.groupBy(*columns(by), *bin_spec_cols, "n_bins", bin_index).agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy(*columns(by)).orderBy("_filled")
    start_bin = when(lag("_filled").over(window).isNull(), 0).otherwise(col("_filled"))
    next_bin = coalesce(lead("_filled").over(window), col("n_bins").cast("int"))
    return (
        bins_df.withColumn("_covered", sequence(start_bin, next_bin - 1))
        .withColumn("bin_no", explode("_covered"))
        .withColumn("n", when(col("bin_no") == col("_filled"), col("n")).otherwise(0))
    )


def estimate_kernel_density(freq_table: FrequencyTable, points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each non-constant group, using Scott's rule for the bandwidth.

    Returns ``point_no, at, bandwidth, density`` at ``points`` evenly spaced values from the group's min to its max.
    """
    bandwidth = col("sd") * F.pow("count", -0.2)
    stats_df = describe(freq_table, {}).filter(col("min") < col("max"))
    values_df = freq_table.joined_to(
        stats_df.select(
            *columns(freq_table.by), "count", "min", "max", bandwidth.alias("bandwidth")
        )
    )
    if freq_table.bounded:
        # The explode below multiplies the rows by `points`, so the shuffle size understates the parallelism needed.
        values_df = values_df.repartition(
            target_task_count(values_df.sparkSession), *columns(freq_table.by)
        )
    grid_point = col("min") + (col("max") - col("min")) * col("point_no") / (points - 1)
    distance = (grid_point - col("value")) / col("bandwidth")
    kernel_sums_df = (
        values_df.withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .groupBy(
            *columns(freq_table.by), "count", "min", "max", "bandwidth", "point_no"
        )
        .agg(F.sum(col("n") * exp(-0.5 * distance * distance)).alias("_kernels"))
    )
    density = col("_kernels") / (
        col("count") * col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return kernel_sums_df.select(
        *columns(freq_table.by),
        "point_no",
        grid_point.alias("at"),
        "bandwidth",
        when(density < _DENSITY_EPSILON, 0.0).otherwise(density).alias("density"),
    )
