"""Tests that sliced windows match standard windows without processing a large group in a single task."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql.functions import col, lit, when

from tamis.operators import windows
from tamis.operators.windows import (
    WindowAggregation,
    accumulate,
    accumulate_bounded,
    nulls_last,
    row_number,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_max_partition_fraction,
    plan_of,
)

ORDER_VALUES = {
    "string": [None, "", "a", "é", "😀", '"\\\n', "1"],
    "double": [None, -0.0, 0.0, 1e-300, 0.1, -1e300, 1e22],
    "decimal(20,2)": [
        None,
        Decimal("-0.01"),
        Decimal("999999999999999999.99"),
        Decimal(5),
    ],
    "date": [None, date(1999, 12, 31), date(2024, 2, 29)],
    "timestamp": [
        None,
        *(
            datetime(2024, 1, 1, microsecond=micros, tzinfo=UTC)
            for micros in (1, 2, 999_999)
        ),
    ],
}


@pytest.mark.parametrize("kind", ORDER_VALUES)
def test_sliced_window_matches_standard_window(spark, monkeypatch, kind):
    monkeypatch.setattr(windows, "MIN_ROWS_PER_SLICE", 10)
    choice = random.Random(0).choice
    rows = [
        (
            row_id,
            choice([None, "hot", "hot", str(row_id % 40)]),
            choice(ORDER_VALUES[kind]),
            choice([None, None, -3, 8]),
        )
        for row_id in range(900)
    ]
    df = create_df(
        spark, f"id bigint, `the.key` string, term {kind}, amount bigint", rows
    ).repartition(5)
    window_functions = {
        "place": row_number(),
        "so_far": windows.running_sum("amount"),
        "lowest": windows.running_min("amount"),
        "total": windows.group_sum("amount"),
    }
    grouped_agg = WindowAggregation(["the.key"], ["term", "id"], window_functions)
    global_agg = WindowAggregation(
        [], [*nulls_last("term"), -col("id")], {"overall": row_number()}
    )

    expected_df = accumulate_bounded(accumulate_bounded(df, grouped_agg), global_agg)
    assert_same_rows(accumulate(df, grouped_agg, global_agg), expected_df)


def test_single_large_group_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(400_000).withColumn("same", lit("one group"))

    ranked_df = accumulate(
        df, WindowAggregation(["same"], ["same", "id"], {"place": row_number()})
    )

    assert ranked_df.filter("place <> id + 1").isEmpty()
    assert get_max_partition_fraction(ranked_df) < 0.3


def test_slice_boundaries_are_literals_in_query_plan(spark):
    ranked_df = accumulate(
        spark.range(100_000), WindowAggregation([], ["id"], {"place": row_number()})
    )

    assert "json" not in plan_of(ranked_df).lower()


def test_only_oversized_groups_are_sliced(spark):
    df = spark.range(100_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5000)
    )
    aggregations = [
        WindowAggregation(["key"], [sign * col("id")], {f"place{sign}": row_number()})
        for sign in (1, -1)
    ]

    boundaries, _ = windows._find_slice_boundaries(df, aggregations)
    unskewed_plan = plan_of(accumulate(df.dropna(), *aggregations))

    assert len({json.loads(key)["group"] for key in boundaries.keys}) == 1
    assert unskewed_plan.count("Exchange") == 1 and "Join" not in unskewed_plan


@pytest.mark.parametrize("n_rows", [40_000, 120_000])
@pytest.mark.parametrize("n_groups", [1, 4000])
def test_rows_per_task_stay_bounded_as_input_grows(
    spark, setting, monkeypatch, n_groups, n_rows
):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 4000, raising=False)
    monkeypatch.setattr(windows, "MIN_ROWS_PER_SLICE", 100)
    setting("spark.sql.shuffle.partitions", "2")
    df = spark.range(n_rows).withColumn("key", col("id") % n_groups)

    ranked_df = accumulate(
        df, WindowAggregation(["key"], ["id"], {"place": row_number()})
    )

    assert ranked_df.filter(f"place = id div {n_groups} + 1").count() == n_rows
    assert get_max_partition_fraction(ranked_df) * n_rows < 12_000


def test_windows_with_compatible_partition_keys_share_one_shuffle_on_large_input(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    setting("spark.sql.shuffle.partitions", "2")
    df = spark.range(2000).selectExpr(
        "id", "nullif(id % 70, 0) AS `the.key`", "id % 3 AS other"
    )
    partition_keys = [["the.key"], ["the.key"], ["the.key", "other"], ["other"]]
    aggregations = [
        WindowAggregation(keys, [(-1) ** i * col("id")], {f"place{i}": row_number()})
        for i, keys in enumerate(partition_keys)
    ]

    ranked_df = accumulate(df, *aggregations)

    assert plan_of(ranked_df).count("Exchange") == 2
    assert_same_rows(ranked_df, reduce(accumulate_bounded, aggregations, df))
