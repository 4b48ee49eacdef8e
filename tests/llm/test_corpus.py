from contextlib import ExitStack

from pyspark.sql.functions import col, xxhash64

from tamis.llm import corpus
from tamis.llm.corpus import materialize, downsample_by_hash
from tests.support import assert_same_rows, plan_of, to_tuples


def test_materialized_df_depends_only_on_checkpoint_dir(spark):
    df = spark.range(100).groupBy((col("id") % 3).alias("key")).count()

    materialized_df = materialize(df)

    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert "Exchange" not in plan_of(
        materialized_df
    ) and "InMemoryRelation" not in plan_of(materialized_df)
    assert_same_rows(materialized_df, [(0, 34), (1, 33), (2, 33)])
    assert_same_rows(df, materialized_df)


def test_overlapping_shuffle_cleanup_contexts_restore_session_conf(spark):
    with ExitStack() as first_context:
        first_context.enter_context(corpus._shuffle_cleanup_enabled(spark))
        with corpus._shuffle_cleanup_enabled(spark):
            first_context.close()
            assert spark.conf.get(corpus._SHUFFLE_CLEANUP_CONF) == "true"

    assert spark.conf.get(corpus._SHUFFLE_CLEANUP_CONF) == "false"


def test_downsampling_reduces_rows_and_preserves_sample(spark):
    df = spark.range(50_000)
    hash_col = xxhash64("id")

    downsampled_df = downsample_by_hash(df, hash_col, 50_000, 100)

    assert downsampled_df.count() < 300
    assert to_tuples(downsampled_df.orderBy(hash_col).limit(100)) == to_tuples(
        df.orderBy(hash_col).limit(100)
    )
    assert downsample_by_hash(df, hash_col, 50_000, 25_000).count() == 50_000
