"""Tests for joins with null, duplicate and skewed keys."""

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    spark_partition_id,
)

from tamis.operators import joins, key_sketch
from tamis.operators.joins import (
    join_by_position,
    join_lookup,
    join_on_key,
    join_salted,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_max_partition_fraction,
    plan_of,
    to_tuples,
)

LEFT_ROWS = [
    (row, [None, "hot", "hot", "left only", str(row)][row % 5]) for row in range(100)
]
RIGHT_ROWS = [
    (row, [None, "hot", "right only", str(row + 1)][row % 4]) for row in range(60)
]


def test_join_by_position_truncates_to_shorter_side(spark):
    left_df = create_df(spark, "row int, code string", [(0, "a"), (1, "b"), (2, "c")])
    right_df = create_df(
        spark, "row int, code string, extra int", [(1, "z", 7), (0, "a", 8)]
    )

    joined_df = join_by_position(left_df, right_df, ["row"])

    assert joined_df.columns == ["row", "code_x", "code_y", "extra"]
    assert_same_rows(joined_df, [(0, "a", "a", 8), (1, "b", "z", 7)])


@pytest.mark.parametrize("rows_per_tile", [3, 16, 256])
def test_join_on_key_returns_each_pair_once_for_any_tile_size(
    spark, monkeypatch, rows_per_tile
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", rows_per_tile)

    joined_df = join_on_key(
        *(
            create_df(spark, "row int, key string", rows)
            for rows in (LEFT_ROWS, RIGHT_ROWS)
        ),
        ["key"],
    )

    assert joined_df.columns == ["row_x", "key", "row_y"]
    assert_same_rows(
        joined_df,
        [
            (a, key, b)
            for a, key in LEFT_ROWS
            for b, right_key in RIGHT_ROWS
            if key == right_key
        ],
    )


def test_join_on_key_distributes_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df, right_df = (
        spark.range(size).withColumn("key", col("id") > 0) for size in (2000, 300)
    )

    assert get_max_partition_fraction(join_on_key(left_df, right_df, ["key"])) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("is_small", [True, False])
def test_join_lookup_broadcasts_only_small_tables_and_matches_null_safe_join(
    spark, monkeypatch, setting, how, is_small
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 4)
    monkeypatch.setattr(
        joins, "MAX_BROADCAST_BYTES", joins.MAX_BROADCAST_BYTES * is_small
    )
    df = create_df(spark, "row int, key string", LEFT_ROWS)
    lookup_df = create_df(
        spark, "key string, label int", [(None, 1), ("hot", 2), ("4", 3), ("unused", 4)]
    )

    joined_df = join_lookup(df, lookup_df, ["key"], how)

    assert ("SortMergeJoin" not in plan_of(joined_df)) == is_small
    assert_same_rows(joined_df, joins.join_null_safe(df, lookup_df, ["key"], how))


def test_all_hot_keys_are_tiled_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 2)
    df = spark.range(1500 * 8).withColumn("key", col("id") % 1500)

    joined_df = join_on_key(df, df, ["key"]).withColumn("task", spark_partition_id())

    key_stats_df = joined_df.groupBy("key").agg(
        count("*").alias("n_pairs"), (count_distinct("task") > 1).alias("is_split")
    )
    assert to_tuples(key_stats_df.groupBy("n_pairs", "is_split").count()) == [
        (64, True, 1500)
    ]


def test_tiled_join_scans_each_side_once_with_mismatched_key_types(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df, right_df = (
        spark.range(400).selectExpr("id", f"{dtype}(least(id, 99)) AS key")
        for dtype in ("int", "bigint")
    )

    joined_df = join_on_key(left_df, right_df, ["key"])

    assert (
        plan_of(joined_df).count("Range"),
        plan_of(joined_df).count("- Exchange"),
    ) == (2, 2)
    assert joined_df.count() == 99 + 301**2


def test_sketch_detects_hot_keys_when_cardinality_far_exceeds_bucket_count(
    spark, monkeypatch
):
    monkeypatch.setattr(key_sketch, "MOST_CELLS", 1024)
    df = spark.range(2_000_000).selectExpr("if(id < 5000, id % 5, id) AS key")

    sketch = key_sketch.build_key_sketch(df, df, col("key"))

    hot_buckets, excess_counts = sketch.heavy_cells(joins.ROWS_PER_TILE)
    expected_buckets = {
        bucket for (bucket,) in to_tuples(spark.range(5).select(sketch.cell(col("id"))))
    }
    assert set(hot_buckets) == expected_buckets and excess_counts.min() >= 1000
    assert sketch.n_pairs() == pytest.approx(7_000_000, rel=0.1)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_keys_colliding_with_hot_key_in_sketch_join_correctly(spark, monkeypatch, how):
    monkeypatch.setattr(key_sketch, "MOST_CELLS", 8)
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(900).withColumn("key", least("id", lit(300)))
    lookup_df = spark.range(0, 999, 2).toDF("key")

    joined_df = join_lookup(df, lookup_df, ["key"], how)

    assert "Generate" in plan_of(joined_df)
    assert_same_rows(joined_df, joins.join_null_safe(df, lookup_df, ["key"], how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_df(spark, "row int, key string", LEFT_ROWS + LEFT_ROWS[:7])
    lookup_df = create_df(
        spark, "key string, label int", [(None, 1), ("hot", 2), ("4", 3), ("unused", 4)]
    )

    assert_same_rows(
        join_salted(df, lookup_df, ["key"], how),
        joins.join_null_safe(df, lookup_df, ["key"], how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(2000).withColumn("key", least("id", lit(9)))
    lookup_df = spark.range(10).toDF("key")

    assert get_max_partition_fraction(join_salted(df, lookup_df, ["key"])) < 0.4
