"""Data cleaning operators for missing values, rare categories and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from tamis.functions.conditions import any_null, null_safe_not_equal
from tamis.functions.names import column, columns
from tamis.functions.numbers import or_zero
from tamis.operators.joins import join_lookup
from tamis.operators.profiling import DEFAULT_MAX_NULL_FRACTION, fraction_of_count
from tamis.operators.windows import (
    WindowAggregation,
    accumulate,
    row_number,
    running_min,
)
from tamis.runtime import cached, materialize


def exclude_value(df: DataFrame, name: str, value: object) -> DataFrame:
    """Drop the rows where column ``name`` equals ``value``. Unlike a ``!=`` filter, this keeps nulls."""
    return df.filter(null_safe_not_equal(name, lit(value)))


def impute_from_total(df: DataFrame, first: str, second: str, total: str) -> DataFrame:
    """Impute a missing term from ``total = first + second``. Non-null values are never changed."""
    first_value, second_value, total_value = columns([first, second, total])
    return df.withColumns(
        {
            first: coalesce(first_value, total_value - second_value),
            second: coalesce(second_value, total_value - first_value),
        }
    )


def _columns_with_few_nulls(
    df: DataFrame, names: Sequence[str], max_null_fraction: float, weight: Column
) -> list[str]:
    """Return the columns in ``names`` that have nulls, but in at most ``max_null_fraction`` of the weighted rows."""
    max_nulls = fraction_of_count(F.sum(weight), max_null_fraction)
    flags_df = df.agg(
        *(
            or_zero(F.sum(when(column(name).isNull(), weight))).between(1, max_nulls)
            for name in names
        )
    )
    return [
        name for name, has_few_nulls in zip(names, flags_df.first()) if has_few_nulls
    ]


def has_unexpected_null(
    df: DataFrame,
    names: Sequence[str],
    max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION,
) -> Column:
    """Return a predicate for rows with a null in any of ``names`` that is at most ``max_null_fraction`` null in ``df``.

    Null fractions are computed eagerly in one pass, so the result is a plain null check that allows predicate pushdown.
    """
    return any_null(_columns_with_few_nulls(df, names, max_null_fraction, lit(1)))


def drop_rows_by_null_share(
    df: DataFrame,
    names: Sequence[str],
    max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION,
) -> DataFrame:
    """Drop rows with a null in any of ``names`` that is at most ``max_null_fraction`` null. Runs a single iteration."""
    return df.filter(~has_unexpected_null(df, names, max_null_fraction))


def get_null_drop_iteration(
    df: DataFrame,
    names: Sequence[str],
    max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION,
) -> Column:
    """Return the one-based iteration that drops each row if ``drop_rows_by_null_share`` is repeated to convergence.

    Rows with the same null pattern are kept or dropped together, so ``df`` is scanned once to count the patterns. The
    iterations, at most one per column, then run on those counts.
    """
    null_patterns = df.groupBy(
        *(when(column(name).isNotNull(), True).alias(name) for name in names)
    )
    cols_by_iteration: list[list[str]] = []
    with cached(null_patterns.agg(count("*").alias("_rows"))) as remaining_df:
        while required_cols := _columns_with_few_nulls(
            remaining_df, names, max_null_fraction, col("_rows")
        ):
            cols_by_iteration.append(required_cols)
            remaining_df = remaining_df.filter(~any_null(required_cols))
    drop_iterations = [
        when(any_null(required_cols), iteration)
        for iteration, required_cols in enumerate(cols_by_iteration, start=1)
    ]
    return coalesce(*drop_iterations, lit(None).cast("int"))


def with_group_counts(df: DataFrame, name: str, count_col: str) -> DataFrame:
    """Add ``count_col`` with the number of rows that have the same value of ``name``, or null if that value is null."""
    counts_df = (
        df.filter(column(name).isNotNull())
        .groupBy(column(name))
        .agg(count("*").alias(count_col))
    )
    return join_lookup(df, counts_df, [name], "left")


def drop_rare_categories(
    df: DataFrame, name: str, min_count: int = 3, count_col: str = "n_in_category"
) -> DataFrame:
    """Drop the rows whose category has fewer than ``min_count`` rows. Rows with a null category are kept."""
    return with_group_counts(df, name, count_col).filter(
        column(count_col).isNull() | (column(count_col) >= min_count)
    )


def find_duplicate_rows(
    df: DataFrame, names: Sequence[str], order_col: str, first: str = "first"
) -> DataFrame:
    """Return the rows that duplicate an earlier row on ``names``, as ordered by ``order_col``.

    Adds the earliest occurrence's ``order_col`` as ``first`` and the occurrence number as ``copy_no``. Only row hashes
    are shuffled to find candidates. The few rows with a repeated hash are then ranked on their actual column values.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*columns(names)))
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    candidates_df = materialize(
        join_lookup(hashed_df, duplicate_hashes_df, ["_hash"], "left_semi").drop(
            "_hash"
        )
    )
    duplicate_window = WindowAggregation(
        names, [order_col], {first: running_min(order_col), "copy_no": row_number()}
    )
    return accumulate(candidates_df, duplicate_window).filter(col("copy_no") > 1)
