"""Published outputs, keyed tables and SQL over named tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from tamis.sources.keyed_table import KeyedTable
from tamis.sources.outputs import publish, publish_csv, publish_table, read_published
from tamis.sources.sql import sql_query
from tamis.sources.tables import write_parquet
from tests.support import assert_same_rows, create_df, to_tuples

TABLE_SCHEMA = "part int, key string, at int, x string"


def test_a_rerun_replaces_an_output_and_a_failed_run_does_not(spark, tmp_path):
    def write_then_crash(df, path):
        write_parquet(df, path)
        raise OSError("stopped")

    (tmp_path / "notes.txt").write_text("not ours")
    first = publish(spark.range(1), str(tmp_path))
    with pytest.raises(OSError, match="stopped"):
        publish(spark.range(2), str(tmp_path), write_then_crash)
    assert read_published(spark, str(tmp_path)).count() == 1

    publish(spark.range(3), str(tmp_path))

    assert read_published(spark, str(tmp_path)).count() == 3
    assert (
        pq.read_table(tmp_path / (tmp_path / "_CURRENT").read_text().strip()).num_rows
        == 3
    )
    assert spark.read.parquet(first).count() == 1 and (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("publish_as", [publish_csv, publish_table])
def test_a_named_table_shows_only_the_latest_complete_run(spark, tmp_path, publish_as):
    output = f"{tmp_path}/it's here"
    name = f"latest_{publish_as.__name__}"
    first = [(1, "a", 0, "gone"), (2, "b", 0, None)]
    second = [(2, "c", 1, ""), (3, "d", 1, 'x"\r\n')]

    def shown():
        return spark.table(name).select("part", "key", "at", "x")

    earlier = publish_as(create_df(spark, TABLE_SCHEMA, first), output, ["part"], name)
    assert_same_rows(shown(), first)
    returned = publish_as(
        create_df(spark, TABLE_SCHEMA, second), output, ["part"], name
    )
    with pytest.raises(Exception, match="stopped"):
        publish_as(
            spark.range(1).withColumn("x", raise_error("stopped").cast("int")),
            output,
            table=name,
        )

    assert_same_rows(shown(), second)
    assert_same_rows(
        spark.newSession().table(name).filter("part = 3").select("key"), [("d",)]
    )
    assert sorted(returned.inputFiles()) == sorted(shown().inputFiles())
    publish_as(spark.range(2), output, table=name)
    assert_same_rows(spark.table(name), [(0,), (1,)])
    assert_same_rows(earlier, first)


def test_a_table_of_someone_else_is_never_taken_over(spark, tmp_path):
    spark.range(3).write.saveAsTable("theirs", path=f"{tmp_path}/theirs")

    with pytest.raises(ValueError, match="not a published output"):
        publish_csv(spark.range(1), f"{tmp_path}/ours", table="theirs")

    assert spark.table("theirs").count() == 3 and not (tmp_path / "ours").exists()


def test_a_csv_output_is_written_once(spark, tmp_path):
    spark.sparkContext.setJobGroup("publishing", "")

    returned = publish_csv(spark.range(3).withColumn("text", lit("")), str(tmp_path))

    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("publishing")) == 1
    assert_same_rows(returned, [(number, "") for number in range(3)])


def create_keyed_table(spark, folder, **options):
    return KeyedTable(
        spark, str(folder), StructType.fromDDL(TABLE_SCHEMA), ["part", "key"], **options
    )


def test_the_most_recent_row_wins_whenever_it_is_merged(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path, recency=["at"])
    table.upsert(
        create_df(spark, TABLE_SCHEMA, [(1, "a", 5, "kept"), (1, "b", 5, "replaced")])
    )
    incoming = create_df(
        spark,
        TABLE_SCHEMA,
        [(1, "a", 4, "late"), (1, "b", 6, None), (2, "a", 1, "added")],
    )

    assert_same_rows(
        table.newer(incoming).select("part", "key", "stored.x"),
        [(1, "b", "replaced"), (2, "a", None)],
    )
    table.upsert(incoming)
    assert_same_rows(
        table.read(), [(1, "a", 5, "kept"), (1, "b", 6, None), (2, "a", 1, "added")]
    )


def test_a_replayed_change_is_not_applied_twice(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    for change, text in ((0, "first"), (1, "second"), (1, "replayed"), (0, "replayed")):
        table.upsert(create_df(spark, TABLE_SCHEMA, [(1, "a", 0, text)]), change)

    assert to_tuples(table.read()) == [(1, "a", 0, "second")]


@pytest.mark.parametrize("compact_every", [1, 2, 32])
def test_replace_removes_only_within_its_scope_across_snapshots(
    spark, tmp_path, compact_every
):
    table = create_keyed_table(
        spark, tmp_path, n_buckets=1, compact_every=compact_every
    )
    table.upsert(
        create_df(
            spark,
            TABLE_SCHEMA,
            [(part, key, 0, "old") for part in (1, 2, 3) for key in "ab"],
        )
    )

    table.replace(
        create_df(spark, "part int", [(1,), (3,)]),
        create_df(spark, TABLE_SCHEMA, [(1, "b", 0, "new")]),
    )
    table.upsert(create_df(spark, TABLE_SCHEMA, [(3, "a", 0, "back")]))

    assert_same_rows(
        table.read(),
        [
            (1, "b", 0, "new"),
            (2, "a", 0, "old"),
            (2, "b", 0, "old"),
            (3, "a", 0, "back"),
        ],
    )
    assert len(get_input_dirs(table.read())) == (3 if compact_every > 2 else 1)


def get_input_dirs(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_keys_at_both_ends_of_a_table_open_only_their_own_buckets(spark, tmp_path):
    create_keyed_table(spark, tmp_path, n_buckets=12).upsert(
        create_df(spark, TABLE_SCHEMA, [(part, "a", 0, "x") for part in range(200)])
    )
    table = create_keyed_table(spark, tmp_path)

    ends = table.read(create_df(spark, "part bigint", [(0,), (199,), (199,)]))

    assert len(get_input_dirs(ends)) <= 2 and len(get_input_dirs(table.read())) == 12
    assert_same_rows(ends.select("part"), [(0,), (199,)])


def test_compaction_leaves_other_buckets_alone(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path, n_buckets=4, compact_every=2)
    table.upsert(
        create_df(spark, TABLE_SCHEMA, [(part, "a", 0, "x") for part in range(50)])
    )
    before = get_input_dirs(table.read())

    for at in (1, 2):
        table.upsert(create_df(spark, TABLE_SCHEMA, [(7, "a", at, "x")]))

    after = get_input_dirs(table.read())
    assert len(after) == 4 and len(after & before) == 3
    assert_same_rows(
        table.read(), [(part, "a", 2 * (part == 7), "x") for part in range(50)]
    )


def test_replace_writes_only_what_differs(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    table.upsert(
        create_df(
            spark,
            TABLE_SCHEMA,
            [(1, "same", 0, None), (1, "changed", 0, None), (1, "gone", 0, "x")],
        )
    )

    rows = [(1, "same", 0, None), (1, "changed", 0, "x"), (1, "new", 0, "x")]
    table.replace(
        create_df(spark, "part int", [(1,)]), create_df(spark, TABLE_SCHEMA, rows)
    )

    assert_same_rows(table.read(), rows)
    assert_same_rows(
        read_published(spark, f"{tmp_path}/changes").select("key"),
        [("changed",), ("gone",), ("new",)],
    )


def test_sql_takes_accented_names_parameters_and_its_own_clauses(spark):
    rows = [("été {x}", 1), ("été {x}", 2), ("b", 4), ("c", 9)]
    lines = create_df(spark, "`Libellé` string, `Montant_remboursé` int", rows)
    statement = """
        WITH choisi AS (SELECT * FROM données WHERE Libellé IN ('été {x}', :other)) -- l'été
        SELECT `Libellé`, sum(Montant_remboursé) AS Total_dû FROM choisi GROUP BY Libellé ORDER BY 2 DESC;
    """

    totals = sql_query(spark, statement, {"données": lines}, {"other": "b"})

    assert to_tuples(totals.select("Libellé", col("Total_dû"))) == [
        ("b", 4),
        ("été {x}", 3),
    ]
    assert not spark.catalog.tableExists("`données`")
