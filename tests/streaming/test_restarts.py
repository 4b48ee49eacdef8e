"""Tests that a stream restarted after a stop or crash produces the same table as a single batch over all rows."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tamis.plans.classes.monthly import POSITION_KEY
from tamis.sources import outputs
from tamis.streaming import classes, expected_sql, exports, races, vehicles, workbooks
from tamis.streaming.runner import read_parquet_stream, replay_as_stream
from tests.plans import workbook_model
from tests.support import assert_same_rows, run_sql, read_table_rows, to_tuples

JOBS = {
    "monthly": (workbooks.update_monthly_table, "workbooks", None),
    "pairs": (
        classes.append_half_year_pairs,
        "class_rows",
        expected_sql.STREAM_HALF_YEAR_PAIRING,
    ),
    "totals": (
        exports.update_class_totals,
        "export_lines",
        expected_sql.STREAM_CLASS_MONTHLY_TOTALS,
    ),
    "report": (
        vehicles.update_energy_report,
        "vehicles",
        expected_sql.STREAM_ENERGY_REPORT,
    ),
    "windows": (
        races.update_finish_windows,
        "finishers",
        expected_sql.STREAM_FINISH_LINE_WINDOWS,
    ),
    "leaderboard": (
        races.update_leaderboard,
        "finishers",
        expected_sql.STREAM_RACE_LEADERBOARD,
    ),
}


class RestartScenario:
    """Runs a job on a table split randomly into two batches, so that duplicates and corrections span the restart."""

    def __init__(self, spark, tables_dir, folder, name):
        self.spark, self.folder = spark, folder
        self.job, table_name, sql = JOBS[name]
        rows = pq.read_table(f"{tables_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
        self.pending = [rows.take(shuffled_indices[start::2]) for start in (0, 1)]
        self.expected = (
            run_sql(tables_dir, sql)
            if sql
            else workbook_model.monthly(rows.to_pylist())
        )
        (folder / "feed").mkdir()

    def deliver(self):
        pq.write_table(
            self.pending.pop(), self.folder / f"feed/{len(self.pending)}.parquet"
        )

    def run(self):
        return self.job(
            read_parquet_stream(self.spark, f"{self.folder}/feed", files_per_batch=1),
            f"{self.folder}/job",
        )


@pytest.mark.parametrize("name", JOBS)
def test_replaying_batch_without_checkpoint_commit_is_idempotent(
    spark, awkward_tables, tmp_path, name
):
    scenario = RestartScenario(spark, awkward_tables, tmp_path, name)
    while scenario.pending:
        scenario.deliver()
        result_df = scenario.run()
    assert_same_rows(result_df, scenario.expected)

    commit_files = list((tmp_path / "job/checkpoint/commits").glob("*1*"))
    for file in commit_files:
        file.unlink()

    assert commit_files
    assert_same_rows(scenario.run(), scenario.expected)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("monthly", "monthly"),
        ("monthly", "workbooks"),
        ("totals", "totals"),
        ("totals", "figures"),
        ("pairs", "pairs"),
        ("leaderboard", "leaderboard"),
        ("leaderboard", "runners"),
        ("windows", "windows"),
    ],
)
def test_recovers_from_mid_batch_crash_without_data_loss(
    spark, awkward_tables, tmp_path, monkeypatch, name, table
):
    scenario = RestartScenario(spark, awkward_tables, tmp_path, name)
    create_marker = outputs.create_marker

    def crash_before_second_commit(session, path):
        if f"/job/{table}/changes/_published/v0000000001" in path:
            raise OSError("stopped")
        create_marker(session, path)

    scenario.deliver()
    scenario.deliver()
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(outputs, "create_marker", crash_before_second_commit)
        scenario.run()

    assert_same_rows(scenario.run(), scenario.expected)


def test_reports_unreadable_latest_workbooks(spark, awkward_tables, tmp_path):
    latest = workbook_model.get_latest_workbooks(
        read_table_rows(awkward_tables, "workbooks")
    )
    in_scope = [
        workbook
        for workbook in latest
        if workbook["file_name"].startswith(("2021", "2022"))
    ]
    expected = [
        (workbook["workbook_id"],)
        for workbook in in_scope
        if workbook_model.decode(workbook["xlsx"]) is None
    ]
    stream_df = replay_as_stream(
        spark, f"{awkward_tables}/workbooks.parquet", ["workbook_id"]
    )

    workbooks.update_monthly_table(stream_df, str(tmp_path))

    assert expected
    assert_same_rows(
        workbooks.unreadable_deliveries(spark, str(tmp_path)).select("workbook_id"),
        expected,
    )


def test_table_with_enough_files_is_replayed_in_place_and_conf_is_restored(
    spark, sample_tables, tmp_path
):
    spark.read.parquet(f"{sample_tables}/vehicles.parquet").repartition(
        6
    ).write.parquet(f"{tmp_path}/table")
    original_conf = spark.conf.getAll

    report_df = vehicles.update_energy_report(
        replay_as_stream(spark, f"{tmp_path}/table", ["vehicle_id"]), f"{tmp_path}/job"
    )

    assert_same_rows(
        to_tuples(report_df), run_sql(sample_tables, expected_sql.STREAM_ENERGY_REPORT)
    )
    assert f"{tmp_path}/table/" in (tmp_path / "job/checkpoint/sources/0/2").read_text()
    assert spark.conf.getAll == original_conf


def test_only_unmatched_rows_remain_pending(spark, awkward_tables, tmp_path):
    table_path = f"{awkward_tables}/class_rows.parquet"

    pairs_df = classes.append_half_year_pairs(
        replay_as_stream(spark, table_path, ["row_pos", "half"]), str(tmp_path)
    )

    unmatched_df = classes.read_unmatched_rows(spark, str(tmp_path)).drop("n_values")
    source_df = spark.read.parquet(table_path)
    assert unmatched_df.count() == source_df.count() - 2 * pairs_df.count()
    assert_same_rows(
        unmatched_df,
        source_df.join(pairs_df, list(POSITION_KEY), "left_anti").select(
            *unmatched_df.columns
        ),
    )


def test_redelivery_adds_no_duplicate_pairs_or_unmatched_rows(
    spark, awkward_tables, tmp_path
):
    rows = pq.read_table(f"{awkward_tables}/class_rows.parquet")
    (tmp_path / "feed").mkdir()
    for name in ("first", "again"):
        pq.write_table(rows, tmp_path / f"feed/{name}.parquet")

    pairs_df = classes.append_half_year_pairs(
        read_parquet_stream(spark, f"{tmp_path}/feed", files_per_batch=1),
        f"{tmp_path}/job",
    )

    assert_same_rows(
        pairs_df, run_sql(awkward_tables, expected_sql.STREAM_HALF_YEAR_PAIRING)
    )
    assert all("/v0000000000-" in path for path in pairs_df.inputFiles())
    assert (
        classes.read_unmatched_rows(spark, f"{tmp_path}/job").count()
        == len(rows) - 2 * pairs_df.count()
    )
