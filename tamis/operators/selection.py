"""Exact quantiles of continuous values, using selection instead of a full sort.

The first pass uses a quantile sketch of each group to find a bracket (lower and upper bound) guaranteed to contain each
quantile. In the second pass, values outside the brackets are only counted, map-side. Only values inside the brackets,
under 1% of the rows per quantile, are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    floor,
    least,
    lit,
    percentile_approx,
    raise_error,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from tamis.functions.names import column, columns
from tamis.operators.joins import join_lookup, join_null_safe
from tamis.operators.windows import (
    WindowAggregation,
    accumulate,
    group_sum,
    running_sum,
)
from tamis.runtime import materialize

# The sketch's relative rank error is at most 1 / _ACCURACY. Brackets extend four times that on each side.
_ACCURACY = 1000
_REACH = 4 / _ACCURACY


def describe_continuous(
    df: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``sd``, ``min``, the named ``quantiles`` and ``max`` per group.

    Nulls are ignored. The result matches ``distributions.describe``, which is better suited to low-cardinality
    values. ``df`` is scanned twice.
    """
    values = df.select(
        *columns(by), column(value).cast("double").alias("value")
    ).dropna(subset="value")
    stats_df = materialize(
        _aggregate_with_quantile_bounds(values, by, list(quantiles.values()))
    )
    counts_df = materialize(
        narrowed_counts(values, stats_df.select(*columns(by), "min", "brackets"), by)
    )
    cumulative_df = accumulate(
        counts_df,
        WindowAggregation(
            by,
            ["value", "is_gap"],
            {"up_to": running_sum("n"), "total": group_sum("n")},
        ),
    )
    quantiles_df = cumulative_df.groupBy(*columns(by)).agg(
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )
    return join_null_safe(stats_df, quantiles_df, by).select(
        *columns(by), "count", "mean", "sd", "min", *quantiles, "max"
    )


def narrowed_counts(
    values: DataFrame, brackets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the frequency ``n`` of each ``value`` inside a group's brackets, plus one count per gap between them.

    Gap rows are flagged with ``is_gap``, and their ``value`` is the gap's lower bound.
    """
    value = col("value")
    bracket = try_element_at(F.filter("brackets", lambda x: x["low"] <= value), lit(-1))
    clamped_value = when(bracket.isNull(), col("min")).otherwise(
        least(value, bracket["high"])
    )
    clamped_df = join_lookup(values, brackets, by).withColumn("nearest", clamped_value)
    group_keys = [
        *columns(by),
        col("nearest").alias("value"),
        (col("nearest") != value).alias("is_gap"),
    ]
    return clamped_df.groupBy(*group_keys).agg(F.count("*").alias("n"))


def _aggregate_with_quantile_bounds(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    count = F.count("*")
    min_value = F.min("value")
    max_value = F.max("value")
    bound_probabilities = [
        min(max(probability + sign * _REACH, 0.0), 1.0)
        for probability in sorted(probabilities)
        for sign in (-1, 1)
    ]
    approx_bounds = percentile_approx("value", bound_probabilities, _ACCURACY)
    # Small groups use their full range: one row exceeds the sketch's rank error, so a bracket could miss the next row.
    is_small_group = count < _ACCURACY
    brackets = (
        struct(
            when(is_small_group, min_value)
            .otherwise(approx_bounds[index])
            .alias("low"),
            when(is_small_group, max_value)
            .otherwise(approx_bounds[index + 1])
            .alias("high"),
        )
        for index in range(0, len(bound_probabilities), 2)
    )
    return values.groupBy(*columns(by)).agg(
        count.alias("count"),
        avg("value").alias("mean"),
        when(min_value < max_value, stddev_samp("value"))
        .when(count > 1, 0.0)
        .alias("sd"),
        min_value.alias("min"),
        max_value.alias("max"),
        array(*brackets).alias("brackets"),
    )


def _interpolate_quantile(probability: float) -> Column:
    """Return an aggregate expression that linearly interpolates the value at position ``probability * (count - 1)``."""

    def get_value_at(index: Column) -> Column:
        entry = F.min(when(col("up_to") > index, struct("value", "is_gap")))
        error = raise_error(
            "A quantile lies outside its bracket; the values may have changed between the passes."
        )
        return when(entry["is_gap"], error).otherwise(entry["value"])

    position = probability * (col("total") - 1)
    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
