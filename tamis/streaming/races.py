"""Maintain live race tables from a stream of finishers with duplicate, late and corrected rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.types import StructType

from tamis.functions.dates import duration_seconds
from tamis.operators.ordering import top_k_per_group
from tamis.operators.reshape import union_by_name
from tamis.plans.races.finishers import bib
from tamis.plans.races.times import BIN_MINUTES
from tamis.runtime import cached
from tamis.sources.keyed_table import KeyedTable
from tamis.streaming.runner import for_each_batch, upsert_aggregate

_LEADERBOARD_SCHEMA = "race_id bigint, race_rank int, dossard bigint, result_id bigint, total_seconds bigint"
_RUNNER_KEY = ["race_id", "dossard"]
_RANKING_ORDER = ["total_seconds", "dossard"]


def update_finish_windows(
    finishers: DataFrame,
    folder: str,
    minutes: int = BIN_MINUTES,
    late_after: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Update the ``windows`` table of finisher counts per race and finish-time window, and return it.

    Results are deduplicated by ``result_id``. ``n_late`` counts those received more than ``late_after`` after
    the finish time.
    """
    is_late = col("received_at") > col("finished_at") + lit(late_after)
    counts = (
        finishers.filter(col("finished_at").isNotNull())
        .select("result_id", "race_id", "finished_at", is_late.alias("is_late"))
        .dropDuplicates(["result_id"])
        .groupBy("race_id", window("finished_at", f"{minutes} minutes"))
        .agg(count("*").alias("n_finishers"), count_if("is_late").alias("n_late"))
        .select(
            "race_id",
            col("window.start").alias("window_start"),
            "n_finishers",
            "n_late",
        )
    )
    return upsert_aggregate(counts, folder, "windows", ["race_id", "window_start"])


def update_leaderboard(finishers: DataFrame, folder: str, size: int = 10) -> DataFrame:
    """Update the ``leaderboard`` table with the top ``size`` runners per race, and return it.

    Only the latest row per runner is ranked. New rows only need to be compared with the current leaders. Correcting
    a leader can promote any other runner, so the ``runners`` table retains all of them and is read back for ranking
    only for races with a corrected leader.
    """
    spark = finishers.sparkSession
    results = finishers.select(
        "race_id",
        bib().alias("dossard"),
        "received_at",
        "result_id",
        duration_seconds("temps").alias("total_seconds"),
    ).dropna(subset="dossard")
    runners = KeyedTable(
        spark,
        f"{folder}/runners",
        results.schema,
        _RUNNER_KEY,
        ["received_at", "result_id"],
    )
    leaderboard = KeyedTable(
        spark,
        f"{folder}/leaderboard",
        StructType.fromDDL(_LEADERBOARD_SCHEMA),
        ["race_id", "race_rank"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(runners.newer(batch).drop("stored")) as updates:
            affected_races = updates.select("race_id").distinct()
            leaders = leaderboard.read(affected_races)
            races_to_recompute = leaders.join(updates, _RUNNER_KEY, "left_semi").select(
                "race_id"
            )
            unchanged = union_by_name([leaders, runners.read(races_to_recompute)]).join(
                updates, _RUNNER_KEY, "left_anti"
            )
            candidates = (
                union_by_name([updates, unchanged])
                .select(*_RUNNER_KEY, "result_id", "total_seconds")
                .dropna()
            )
            # Write the leaderboard first: until it is committed, a replayed batch must still see its rows as new.
            leaderboard.replace(
                affected_races,
                top_k_per_group(
                    candidates.distinct(),
                    ["race_id"],
                    _RANKING_ORDER,
                    size,
                    "race_rank",
                ),
                batch_id,
            )
            runners.upsert(updates, batch_id)

    for_each_batch(results, folder, process_batch)
    return leaderboard.read()
