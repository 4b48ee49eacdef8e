"""Compare the two editions of the exports, and upsert them into one table of current figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count_if, least, lit, when
from pyspark.sql.types import StructType

from tamis.functions.conditions import all_of, any_null
from tamis.functions.numbers import MONEY_TYPE, money_sum, sum_money
from tamis.operators.joins import join_lookup
from tamis.operators.ordering import get_latest_per_key
from tamis.plans.exports.files import EDITIONS, FIGURE_KEY, LINE_SCHEMA
from tamis.plans.reimbursement import MEASURES
from tamis.sources.keyed_table import KeyedTable

_EXPORT_KEY = ["office_id", "atc_level"]


def _value_for_edition(edition: str, column_name: str) -> Column:
    return when(col("edition") == edition, col(column_name))


def _line_counts_by_edition() -> list[Column]:
    return [
        count_if(col("edition") == edition).alias(f"{edition}_lines")
        for edition in EDITIONS
    ]


def compare_editions(lines: DataFrame) -> DataFrame:
    """Return each export's line count and total amount in both editions, and the differences between them."""
    totals = [
        sum_money(_value_for_edition(edition, "montant")).alias(f"{edition}_montant")
        for edition in EDITIONS
    ]
    export_stats_df = lines.groupBy(*_EXPORT_KEY).agg(
        *_line_counts_by_edition(), *totals
    )
    return export_stats_df.select(
        *_EXPORT_KEY,
        "first_lines",
        "bis_lines",
        (col("bis_lines") - col("first_lines")).alias("line_change"),
        "first_montant",
        "bis_montant",
        (col("bis_montant") - col("first_montant"))
        .cast(MONEY_TYPE)
        .alias("montant_change"),
    )


def find_changed_figures(lines: DataFrame) -> DataFrame:
    """Return the figures ``added``, ``removed`` or ``revised`` in the second edition, for exports with both editions."""
    measure_sums = {
        f"{edition}_{name}": money_sum(_value_for_edition(edition, name))
        for name in MEASURES
        for edition in EDITIONS
    }
    figures_df = lines.groupBy(*FIGURE_KEY).agg(
        *_line_counts_by_edition(),
        *(total.alias(name) for name, total in measure_sums.items()),
    )
    is_unchanged = all_of(
        col(f"first_{name}").eqNullSafe(col(f"bis_{name}")) for name in MEASURES
    )
    change_kind = (
        when(col("first_lines") == 0, "added")
        .when(col("bis_lines") == 0, "removed")
        .when(~is_unchanged, "revised")
    )
    changes_df = figures_df.select(
        *FIGURE_KEY, change_kind.alias("change_kind"), *measure_sums
    ).dropna(subset="change_kind")
    reissued_df = (
        lines.groupBy(*_EXPORT_KEY)
        .agg(*_line_counts_by_edition())
        .filter(least("first_lines", "bis_lines") > 0)
    )
    return join_lookup(
        changes_df, reissued_df.select(*_EXPORT_KEY), _EXPORT_KEY, "left_semi"
    )


def _get_figures_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = StructType.fromDDL(f"{LINE_SCHEMA}, reported_at timestamp, edition_no int")
    return KeyedTable(
        spark,
        path,
        schema,
        FIGURE_KEY,
        recency=["edition_no", "reported_at", "line_id"],
    )


def upsert_lines(lines: DataFrame, path: str) -> None:
    """Upsert the lines with no nulls in ``FIGURE_KEY`` into the table at ``path``, creating it if needed.

    The latest line per key is kept, ordered by edition, then report time, then line ID. This ordering depends only
    on the data, so upserts are idempotent and can be interrupted, retried or reordered without changing the result.
    """
    table = _get_figures_table(lines.sparkSession, path)
    versioned_df = lines.withColumn(
        "edition_no", array_position(lit(list(EDITIONS)), col("edition"))
    )
    table.upsert(
        get_latest_per_key(
            versioned_df.filter(~any_null(FIGURE_KEY)), table.key, table.recency
        )
    )


def read_current_figures(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``upsert_lines``, which holds the latest line for each figure."""
    return (
        _get_figures_table(spark, path)
        .read()
        .select(*FIGURE_KEY, "line_id", "edition", "libelle_atc", *MEASURES)
    )
