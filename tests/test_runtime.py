"""Tests for intermediate table storage, repartitioning and concurrent execution."""

from types import SimpleNamespace

import pytest

from tamis import runtime
from tamis.filesystem import create_temp_folder
from tests.support import assert_same_rows, create_df, plan_of


def test_materialize_writes_to_shared_folder_and_preserves_schema(spark):
    df = create_df(spark, "part string, `a.b` int", [("007", 1), (None, 2)])

    materialized_df = runtime.materialize(df, partition_by=["part"])

    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.dtypes == df.dtypes
    assert_same_rows(materialized_df, df)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert runtime.get_shared_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_stub_session("yarn"))


def test_create_temp_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_folder(spark, str(tmp_path))


def test_only_small_tables_are_repartitioned_to_default_parallelism(spark):
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(10**12)

    assert (
        runtime.repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert runtime.repartition_if_small(large_df) is large_df
    assert (
        runtime.rebalance(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert "REBALANCE" in plan_of(runtime.rebalance(large_df))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(3).count, spark.range(1).count]
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
