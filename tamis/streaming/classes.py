"""Pair head and tail sheet rows that arrive months apart and in either order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    greatest,
    size,
    struct,
    when,
)

from tamis.functions.conditions import any_null
from tamis.plans.classes.audits import same_code
from tamis.plans.classes.monthly import POSITION_KEY
from tamis.plans.reimbursement import HALVES
from tamis.streaming.runner import read_aggregate_state, upsert_aggregate

_SIDE_SCHEMA = (
    "struct<half: string, code_atc: string, n_values: int, received_at: timestamp>"
)


def append_half_year_pairs(class_rows: DataFrame, folder: str) -> DataFrame:
    """Append matched head and tail rows to the ``pairs`` table once both have arrived, and return the full table.

    Rows are buffered in Spark's state store, projected to the few fields that a pair needs, so a micro-batch looks
    up only its own position keys and never reads the ``pairs`` table. Redelivered rows are deduplicated.
    """
    side = struct(
        "half", "code_atc", size(array_compact("cells.val")), "received_at"
    ).cast(_SIDE_SCHEMA)
    sides = (
        class_rows.select(*POSITION_KEY, "half", side.alias("side"))
        .dropDuplicates([*POSITION_KEY, "half"])
        .groupBy(*POSITION_KEY)
        .agg(
            *(
                F.max(when(col("half") == half, col("side"))).alias(half)
                for half in HALVES
            )
        )
    )
    return upsert_aggregate(
        _to_pairs(sides.filter(~any_null(HALVES))), folder, "pairs", POSITION_KEY
    )


def read_unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows still missing their other half as of the last completed ``append_half_year_pairs`` batch."""
    sides = read_aggregate_state(
        spark, folder, ", ".join(f"{half} {_SIDE_SCHEMA}" for half in HALVES)
    )
    return (
        sides.filter(any_null(HALVES))
        .withColumn("side", coalesce(*HALVES))
        .select(*POSITION_KEY, "side.*")
    )


def _to_pairs(sides: DataFrame) -> DataFrame:
    return sides.select(
        *POSITION_KEY,
        col("head.code_atc").alias("head_code"),
        col("tail.code_atc").alias("tail_code"),
        same_code(col("head.code_atc"), col("tail.code_atc")).alias("same_code"),
        (col("head.n_values") + col("tail.n_values")).alias("n_values"),
        greatest("head.received_at", "tail.received_at").alias("paired_at"),
        (col("tail.received_at") < col("head.received_at")).alias("tail_first"),
    )
