"""Ranked group aggregations. The number of groups may be as large as the number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tamis.functions.conditions import any_null
from tamis.functions.names import column, columns
from tamis.functions.numbers import or_zero, safe_divide
from tamis.operators.ordering import with_row_number
from tamis.operators.profiling import fraction_of_count
from tamis.operators.windows import (
    WindowAggregation,
    accumulate,
    group_sum,
    row_number,
    running_sum,
)
from tamis.runtime import materialize


def value_counts(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``row_share`` and ``count_rank`` for each non-null value per group, breaking ties by value."""
    keys = [*by, name]
    counts_df = materialize(
        df.filter(~any_null(keys))
        .groupBy(*columns(keys))
        .agg(count("*").alias("n_rows"))
    )
    window_aggs = {"_all": group_sum("n_rows"), "count_rank": row_number()}
    ranked_df = accumulate(
        counts_df, WindowAggregation(by, [-col("n_rows"), name], window_aggs)
    )
    return ranked_df.select(
        *columns(keys),
        "n_rows",
        safe_divide("n_rows", "_all").alias("row_share"),
        "count_rank",
    )


def group_totals(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each non-null key's ``total``, its descending ``rank`` and the ``cumulative_share`` through that rank."""
    totals_df = (
        df.filter(~any_null(keys))
        .groupBy(*columns(keys))
        .agg(or_zero(F.sum(column(value_col))).alias("total"))
    )
    window_aggs = {
        "rank": row_number(),
        "_so_far": running_sum("total"),
        "_all": group_sum("total"),
    }
    ranked_df = accumulate(
        materialize(totals_df),
        WindowAggregation([], [-col("total"), *keys], window_aggs),
    )
    return ranked_df.select(
        *columns(keys),
        "total",
        "rank",
        safe_divide("_so_far", "_all").alias("cumulative_share"),
    )


def distinct_values(
    df: DataFrame, name: str, order_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct values, including null, ranked by first occurrence.

    ``first`` is the value's minimum ``order_col`` and ``seen_order`` is its one-based rank.
    """
    first_seen_df = df.groupBy(*columns([*by, name])).agg(
        F.min(column(order_col)).alias("first")
    )
    return with_row_number(
        materialize(first_seen_df), ["first"], by, name="seen_order", start=1
    )


def frequent_values(df: DataFrame, name: str, min_fraction: float) -> list:
    """Return the sorted non-null values found in at least ``min_fraction`` of all rows.

    The result has at most ``1 / min_fraction`` values.
    """
    counts_df = (
        df.filter(column(name).isNotNull())
        .groupBy(column(name))
        .agg(count("*").alias("_rows"))
    )
    frequent_df = counts_df.filter(
        col("_rows") >= df.agg(fraction_of_count(count("*"), min_fraction)).scalar()
    )
    return sorted(row[0] for row in frequent_df.collect())
