"""Reimbursement cost reports by class and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    inline,
    lit,
    percentile_approx,
    struct,
    substring,
    when,
    year,
)

from tamis.functions.numbers import MONEY_TYPE, money_sum, sum_money, safe_divide
from tamis.operators.aggregates import group_totals
from tamis.operators.ordering import with_running_totals
from tamis.operators.reshape import pivot_sum
from tamis.operators.windows import nulls_last
from tamis.plans.exports.files import FILE_KEY, filter_by_edition
from tamis.plans.reimbursement import CODE_LENGTHS, MEASURES

# The rank error of an approximate quartile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000


def _with_year(lines: DataFrame) -> DataFrame:
    return lines.filter(col("month_start").isNotNull()).withColumn(
        "cal_year", year("month_start")
    )


def rank_classes_by_cost(lines: DataFrame) -> DataFrame:
    """Rank class labels by descending total amount, with their cumulative share of total spending."""
    return group_totals(lines, ["libelle_atc"], "montant").select(
        "libelle_atc",
        col("total").cast(MONEY_TYPE).alias("total_montant"),
        col("rank").alias("cost_rank"),
        "cumulative_share",
    )


def compute_running_amounts(lines: DataFrame) -> DataFrame:
    """Compute running totals of the amount per file and class, in file order and in chronological order."""
    partition_cols = [*FILE_KEY, "code_atc", "libelle_atc"]
    orderings = {
        "running_by_file": ["line_id"],
        "running_by_month": [*nulls_last("month_start"), "line_id"],
    }
    running_totals = with_running_totals(lines, partition_cols, "montant", orderings)
    return running_totals.select(
        "line_id", "montant", *(col(name).cast(MONEY_TYPE) for name in orderings)
    )


def roll_up_hierarchy(lines: DataFrame, edition: str = "bis") -> DataFrame:
    """Roll up yearly totals from the ATC5 classes to all their ancestors, with each node's share of its parent.

    Lines are pre-aggregated by code, so only the aggregates are exploded to the ancestor levels. The empty prefix
    holds the grand total.
    """
    prefix_lengths = [0, *CODE_LENGTHS.values()]
    measure_sums = [sum_money(name).alias(name) for name in MEASURES]
    leaf_lines = _with_year(filter_by_edition(lines, edition, "atc5")).filter(
        F.length("code_atc") == prefix_lengths[-1]
    )
    leaf_totals = leaf_lines.groupBy("cal_year", "code_atc").agg(
        count("*").alias("n_lines"), *measure_sums
    )
    prefixes = [substring("code_atc", 1, length) for length in prefix_lengths]
    prefix_parent_pairs = [
        struct(prefix.alias("code_prefix"), parent.alias("parent"))
        for prefix, parent in zip(prefixes, [lit(None), *prefixes])
    ]
    node_totals = (
        leaf_totals.select("*", inline(array(*prefix_parent_pairs)))
        .groupBy("cal_year", "code_prefix", "parent")
        .agg(F.sum("n_lines").alias("n_lines"), *measure_sums)
    )
    # Sibling codes differ only in their last few characters, and their amounts sum to the parent's total.
    parent_amount = F.sum("montant").over(Window.partitionBy("cal_year", "parent"))
    parent_share = when(
        col("parent").isNotNull(), safe_divide("montant", parent_amount)
    )
    return node_totals.withColumn("parent_share", parent_share).drop("parent")


def compute_yearly_growth(
    lines: DataFrame, edition: str = "bis", level: str = "atc2"
) -> DataFrame:
    """Compute amount, boxes, cost per box and growth over the previous calendar year, per class and year."""
    yearly_totals = (
        _with_year(filter_by_edition(lines, edition, level))
        .filter(col("code_atc").isNotNull())
        .groupBy("code_atc", "cal_year")
        .agg(sum_money("montant").alias("montant"), sum_money("boites").alias("boites"))
    )
    previous_year_window = (
        Window.partitionBy("code_atc").orderBy("cal_year").rangeBetween(-1, -1)
    )

    def yoy_growth(col_name: str) -> Column:
        previous = first(col_name).over(previous_year_window)
        return safe_divide(col(col_name) - previous, previous).alias(
            f"{col_name}_growth"
        )

    return yearly_totals.select(
        "*",
        safe_divide("montant", "boites").alias("cost_per_box"),
        yoy_growth("montant"),
        yoy_growth("boites"),
    )


def pivot_by_month(lines: DataFrame, edition: str = "bis") -> DataFrame:
    """Pivot amounts to one row per office, class and year and one column per month, ``m01`` to ``m12``."""
    dated_lines = _with_year(filter_by_edition(lines, edition)).withColumn(
        "cal_month", F.month("month_start")
    )
    group_cols = ["office_id", "atc_level", "code_atc", "libelle_atc", "cal_year"]
    return pivot_sum(
        dated_lines,
        group_cols,
        "cal_month",
        "montant",
        {month: f"m{month:02d}" for month in range(1, 13)},
        money_sum,
    )


def estimate_amount_quartiles(lines: DataFrame) -> DataFrame:
    """Estimate amount quartiles per edition, level and year, using one mergeable sketch per group."""
    quartiles = percentile_approx("montant", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    grouped = (
        _with_year(lines)
        .filter(col("montant").isNotNull())
        .groupBy("edition", "atc_level", "cal_year")
    )
    return grouped.agg(
        count("*").alias("n_values"),
        F.min("montant").alias("min_montant"),
        *(quartiles[index].alias(f"q{index + 1}") for index in range(3)),
        F.max("montant").alias("max_montant"),
    )
