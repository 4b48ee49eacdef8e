"""Incrementally update monthly totals per class as later reports supersede earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from tamis.functions.conditions import any_null
from tamis.functions.numbers import MONEY_TYPE, sum_money, or_zero
from tamis.operators.ordering import get_latest_per_key
from tamis.plans.exports.files import FIGURE_KEY
from tamis.runtime import cached
from tamis.sources.keyed_table import KeyedTable
from tamis.streaming.runner import for_each_batch

_TOTALS_SCHEMA = (
    f"atc_level string, code_atc string, month_start date, n_figures bigint, montant {MONEY_TYPE}, boites {MONEY_TYPE}, "
    "last_reported_at timestamp"
)
# The first key column determines the bucket, so putting the month first lets a batch of recent months skip older ones.
_CLASS_MONTH_KEY = ["month_start", "atc_level", "code_atc"]
_SUM_COLUMNS = ["montant", "boites"]


def update_class_totals(lines: DataFrame, folder: str) -> DataFrame:
    """Update the ``totals`` table per class and month from a stream of export lines, and return it.

    The ``figures`` table holds the latest line for each figure. Each micro-batch adds the delta between its lines
    and those they supersede to the totals, so a class reported by every office is never re-aggregated in full.
    The batch's input is scanned only once.
    """
    spark = lines.sparkSession
    recency_columns = ["reported_at", "line_id"]
    reports = lines.filter(~any_null(FIGURE_KEY)).select(
        *FIGURE_KEY, *recency_columns, *_SUM_COLUMNS
    )
    figures = KeyedTable(
        spark,
        f"{folder}/figures",
        reports.schema,
        [*_CLASS_MONTH_KEY, "office_id", "taux"],
        recency_columns,
    )
    totals = KeyedTable(
        spark, f"{folder}/totals", StructType.fromDDL(_TOTALS_SCHEMA), _CLASS_MONTH_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(get_latest_per_key(batch, figures.key, recency_columns)) as latest,
            cached(figures.newer(latest, one_per_key=True)) as updates,
            cached(_compute_deltas(updates)) as deltas,
        ):
            current_totals = totals.read(deltas.select(*_CLASS_MONTH_KEY))
            # Write the totals first: until they are committed, a replayed batch must still see the lines it supersedes.
            totals.upsert(_sum_totals(current_totals.unionByName(deltas)), batch_id)
            figures.upsert(updates, batch_id)

    for_each_batch(reports, folder, process_batch)
    return totals.read()


def _compute_deltas(updates: DataFrame) -> DataFrame:
    """Compute deltas per class and month. Sums are not downcast: a delta can exceed both the old and new total."""
    return updates.groupBy(*_CLASS_MONTH_KEY).agg(
        count_if(col("stored").isNull()).alias("n_figures"),
        *(
            F.sum(or_zero(name) - or_zero(col("stored")[name])).alias(name)
            for name in _SUM_COLUMNS
        ),
        F.max("reported_at").alias("last_reported_at"),
    )


def _sum_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*_CLASS_MONTH_KEY).agg(
        F.sum("n_figures").alias("n_figures"),
        *(sum_money(name).alias(name) for name in _SUM_COLUMNS),
        F.max("last_reported_at").alias("last_reported_at"),
    )
