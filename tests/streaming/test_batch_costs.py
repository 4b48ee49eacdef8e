"""Tests for the read and write costs of streaming micro-batches. All test data is synthetic."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.streaming import StreamingQuery

from tamis.streaming import classes, exports, races
from tamis.streaming.runner import read_parquet_stream
from tests.support import assert_same_rows, create_df

CLASS_ROWS_SCHEMA = (
    "office_id bigint, report_year int, atc_level string, row_pos bigint, half string, code_atc string, "
    "cells array<struct<heading: string, val: double>>, received_at timestamp"
)
FINISHERS_SCHEMA = (
    "result_id bigint, race_id bigint, finished_at timestamp, received_at timestamp"
)
LINES_SCHEMA = (
    "line_id bigint, office_id bigint, atc_level string, code_atc string, taux string, month_start date, "
    "montant decimal(20,2), boites decimal(20,2), reported_at timestamp"
)
MAY = date(2023, 5, 1)
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)
ONE_HOUR_LATER = NOON + timedelta(hours=1)


@pytest.fixture
def progress(monkeypatch):
    """Collect the progress reports of the micro-batches that run during the test."""
    reports = []
    await_termination = StreamingQuery.awaitTermination

    def await_and_record_progress(query):
        await_termination(query)
        reports.extend(query.recentProgress)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_progress)
    return reports


def deliver(spark, folder, schema, rows):
    """Append one file to the source folder and return a stream that reads one file per micro-batch."""
    create_df(spark, schema, rows).coalesce(1).write.parquet(
        f"{folder}/feed", mode="append"
    )
    return read_parquet_stream(spark, f"{folder}/feed", files_per_batch=1)


def count_files_per_partition(table):
    return Counter(path.rpartition("/")[0] for path in table.inputFiles())


def build_sheet_rows(office_id, n_rows, halves=("head", "tail")):
    cells = [{"heading": "a", "val": 1.0}, {"heading": "b", "val": None}]
    return [
        (office_id, 2023, "atc1", row_pos, half, "A", cells, NOON)
        for row_pos in range(n_rows)
        for half in halves
    ]


def test_pairs_batch_writes_one_file_per_bucket(spark, tmp_path):
    deliver(
        spark,
        tmp_path,
        CLASS_ROWS_SCHEMA,
        build_sheet_rows(1, 50) + build_sheet_rows(2, 50, ["head"]),
    )
    stream_df = deliver(
        spark, tmp_path, CLASS_ROWS_SCHEMA, build_sheet_rows(2, 50, ["tail"])
    )

    pairs_df = classes.append_half_year_pairs(stream_df, f"{tmp_path}/job")

    assert pairs_df.count() == 100
    assert list(count_files_per_partition(pairs_df).values()) == [1, 1]


def test_large_office_pairs_are_written_by_multiple_tasks(spark, tmp_path, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    stream_df = deliver(spark, tmp_path, CLASS_ROWS_SCHEMA, build_sheet_rows(1, 2000))

    pairs_df = classes.append_half_year_pairs(stream_df, f"{tmp_path}/job")

    assert pairs_df.count() == 2000
    assert len(pairs_df.inputFiles()) > 1


def test_pairing_handles_null_keys_duplicates_and_batches_without_matches(
    spark, tmp_path
):
    head, tail = (
        (None, 2023, None, 0, half, None, [], NOON) for half in ("head", "tail")
    )
    for rows in ([head, head], [], [tail, head], [tail]):
        stream_df = deliver(spark, tmp_path, CLASS_ROWS_SCHEMA, rows)

    pairs_df = classes.append_half_year_pairs(stream_df, f"{tmp_path}/job")

    assert_same_rows(
        pairs_df, [(None, 2023, None, 0, None, None, True, 0, NOON, False)]
    )


def test_state_row_tracking_is_opt_in_and_does_not_affect_windows(
    spark, tmp_path, setting, progress
):
    rows = [
        (1, 7, NOON, NOON),
        (1, 7, NOON, NOON),
        (2, 7, None, NOON),
        (None, 7, NOON, ONE_HOUR_LATER),
        (3, None, NOON, None),
    ]
    races.update_finish_windows(
        deliver(spark, tmp_path, FINISHERS_SCHEMA, rows), f"{tmp_path}/job"
    )

    assert all(
        state.numRowsUpdated > 0 and state.numRowsTotal <= 0
        for state in progress[-1].stateOperators
    )

    setting("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
    stream_df = deliver(
        spark, tmp_path, FINISHERS_SCHEMA, [*rows, (4, 7, NOON, ONE_HOUR_LATER)]
    )
    windows_df = races.update_finish_windows(stream_df, f"{tmp_path}/job")

    assert sorted(state.numRowsTotal for state in progress[-1].stateOperators) == [2, 4]
    assert_same_rows(windows_df, [(7, NOON, 3, 2), (None, NOON, 1, 0)])


def line(line_id, office_id, amount, reported_at=NOON, code="A"):
    return (
        line_id,
        office_id,
        "atc1",
        code,
        "65%",
        MAY,
        None if amount is None else Decimal(amount),
        None,
        reported_at,
    )


def test_class_totals_read_each_batch_once(spark, tmp_path, progress):
    deliver(
        spark, tmp_path, LINES_SCHEMA, [line(office, office, 1) for office in range(20)]
    )
    stream_df = deliver(
        spark,
        tmp_path,
        LINES_SCHEMA,
        [line(100 + office, office, 2, ONE_HOUR_LATER) for office in range(10, 40)],
    )

    totals_df = exports.update_class_totals(stream_df, f"{tmp_path}/job")

    assert_same_rows(totals_df, [("atc1", "A", MAY, 40, 70, 0, ONE_HOUR_LATER)])
    assert [report.numInputRows for report in progress] == [20, 30]


def test_class_totals_handle_nulls_duplicates_empty_batches_and_large_corrections(
    spark, tmp_path
):
    large_amount = 9 * 10**17
    first_batch = [
        line(1, 1, 5),
        line(1, 1, 5),
        line(2, 2, None, None),
        line(3, None, 7),
        line(4, 1, large_amount, code="B"),
    ]
    second_batch = [
        line(1, 1, 5),
        line(0, 1, 9),
        line(5, 2, 1),
        line(6, 1, 7, code=None),
        line(7, 1, -large_amount, code="B"),
    ]
    for rows in (first_batch, [], second_batch):
        stream_df = deliver(spark, tmp_path, LINES_SCHEMA, rows)

    totals_df = exports.update_class_totals(stream_df, f"{tmp_path}/job")

    assert_same_rows(
        totals_df,
        [
            ("atc1", "A", MAY, 2, 6, 0, NOON),
            ("atc1", "B", MAY, 1, -large_amount, 0, NOON),
        ],
    )
