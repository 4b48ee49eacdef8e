"""Operators that depend on row order. DataFrames are unordered, so the caller always specifies the ordering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    struct,
    when,
)

from tamis.functions.conditions import any_null
from tamis.functions.names import ColumnOrName, column, columns
from tamis.operators.joins import join_lookup, join_null_safe
from tamis.operators.windows import (
    WindowAggregation,
    accumulate,
    row_number,
    running_min,
    running_sum,
)
from tamis.runtime import materialize


def sort_rows(
    df: DataFrame, by: Sequence[ColumnOrName], ascending: bool = True
) -> DataFrame:
    """Sort with nulls last, whether ascending or descending."""
    return df.orderBy(
        *map(asc_nulls_last if ascending else desc_nulls_last, columns(by))
    )


def head_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ``sort_rows`` order. Each task keeps only its local top ``n``."""
    return sort_rows(df, order_by).limit(n)


def tail_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows in ``sort_rows`` order. Unlike ``DataFrame.tail``, this returns a DataFrame."""
    return sort_rows(
        df.orderBy(*map(desc_nulls_first, columns(order_by))).limit(n), order_by
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle, so group size does not
    matter. For larger ``k``, filter the result of ``with_row_number``.
    """
    rank = F.row_number().over(
        Window.partitionBy(*columns(by)).orderBy(*columns(order_by))
    )
    return df.withColumn(rank_col, rank).filter(column(rank_col) <= k)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``recency_cols`` for each key, aggregating map-side before the shuffle."""
    other_cols = [
        name for name in df.columns if name not in key_cols and name not in recency_cols
    ]
    latest_df = df.groupBy(*columns(key_cols)).agg(
        F.max(struct(*columns([*recency_cols, *other_cols]))).alias("_latest")
    )
    return latest_df.select(*columns(key_cols), "_latest.*").select(
        *columns(df.columns)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "row_pos",
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, per group or across the whole table. See ``accumulate``."""
    return accumulate(
        df, WindowAggregation(by, order_by, {name: row_number()})
    ).withColumn(name, column(name) + (start - 1))


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    orderings: Mapping[str, Sequence[ColumnOrName]],
) -> DataFrame:
    """Add a running sum of ``value_col`` for each named ordering.

    The sum is null on rows with a null value or grouping key. A null value does not reset it for later rows.
    """
    totals_df = accumulate(
        df,
        *(
            WindowAggregation(by, order_by, {name: running_sum(value_col)})
            for name, order_by in orderings.items()
        ),
    )
    return totals_df.withColumns(
        {name: when(~any_null([value_col, *by]), column(name)) for name in orderings}
    )


def get_head_and_tail(
    df: DataFrame, by: Sequence[str], order_col: str, n: int = 5
) -> DataFrame:
    """Return the first and last ``n`` rows of each group, without duplicates. ``order_col`` must be unique.

    Adds ``row_pos``, ``in_head`` and ``in_tail``. Tail positions are derived from the group's row count, so the rows
    in between are never shuffled.
    """
    head_df = top_k_per_group(df, by, [column(order_col).asc()], n, "_from_start")
    tail_df = top_k_per_group(df, by, [column(order_col).desc()], n, "_from_end")
    group_sizes_df = df.groupBy(*columns(by)).agg(count("*").alias("_size"))
    head_tail_df = join_null_safe(
        head_df.unionByName(tail_df, allowMissingColumns=True), group_sizes_df, by
    )
    position = coalesce(col("_from_start") - 1, col("_size") - col("_from_end"))
    return head_tail_df.filter(col("_from_start").isNotNull() | (position >= n)).select(
        *columns(df.columns),
        position.alias("row_pos"),
        (position < n).alias("in_head"),
        (position >= col("_size") - n).alias("in_tail"),
    )


def drop_last_row(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Remove the last row of each group, such as a footer.

    The anti-join key (group and order columns) is unique, so large groups do not cause skew. The last rows' keys are
    materialized first so that Spark knows their size and, if they are small, broadcasts them to avoid shuffling ``df``.
    """
    last_keys_df = materialize(
        get_latest_per_key(df.select(*columns([*by, *order_by])), by, order_by)
    )
    return join_null_safe(df, last_keys_df, [*by, *order_by], "left_anti")


def find_pareto_front(
    df: DataFrame, by: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Return the non-dominated rows of each group, minimizing ``x_col`` and ``y_col``.

    A row is dominated if another row is no higher in both columns and lower in at least one. No pairwise comparison
    is needed: in ascending x order, a point is on the front if and only if it sets a new running minimum of y.
    """
    non_null_df = df.filter(~any_null([x_col, y_col]))
    min_y_df = materialize(
        non_null_df.groupBy(*columns([*by, x_col])).agg(
            F.min(column(y_col)).alias(y_col)
        )
    )
    point = struct(column(y_col), column(x_col))
    front_df = accumulate(
        min_y_df, WindowAggregation(by, [x_col], {"_record": running_min(point)})
    ).filter(col("_record") == point)
    return join_lookup(
        non_null_df, front_df.drop("_record"), [*by, x_col, y_col], "left_semi"
    )
