"""Test the side outputs that jobs publish in addition to their return values."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from tamis.operators.profiling import column_profile
from tamis.plans.classes import jobs as class_jobs
from tamis.plans.classes.queries import workbook_class_cost_ranking
from tamis.plans.exports import editions
from tamis.plans.exports import jobs as export_jobs
from tamis.plans.exports.expected_sql import MONTHLY_TABLE_UPSERT
from tamis.plans.products import jobs as product_jobs
from tamis.plans.races import jobs as race_jobs
from tamis.plans.vehicles import jobs as vehicle_jobs
from tamis.plans.workbooks.queries import workbook_read_errors
from tamis.sources import outputs
from tamis.sources.outputs import resolve_latest_path, read_published
from tamis.sources.tables import read_table
from tests.plans import workbook_model
from tests.support import assert_same_rows, run_sql, read_table_rows, to_tuples


@pytest.fixture
def table(spark, awkward_tables):
    return lambda name: read_table(spark, awkward_tables, name)


@pytest.fixture
def published(spark, tmp_path):
    return lambda name: read_published(spark, f"{tmp_path}/{name}")


def total(df, col_name):
    return df.agg(F.sum(col_name)).first()[0]


def test_stacked_table_profile_matches_completeness_report(spark, table, tmp_path):
    report_df = class_jobs.stack_sheets(table("class_rows"), str(tmp_path)).filter(
        "atc_level = 'atc3'"
    )

    stacked_df = spark.read.parquet(
        resolve_latest_path(spark, f"{tmp_path}/stacked") + "/atc3"
    ).drop(*table("class_rows").columns)

    profile_df = column_profile(stacked_df).withColumn(
        "column_name", regexp_replace("column_name", r"~\d+$", "")
    )
    assert_same_rows(
        *(
            df.select("column_name", "n_rows", "n_present")
            for df in (profile_df, report_df)
        )
    )


def test_audit_detail_rows_match_summary_counts(spark, table, published, tmp_path):
    sheet_audit_df = product_jobs.audit_sheets(table("product_rows"), str(tmp_path))
    export_audit_df = export_jobs.audit_exports(
        spark, table("export_lines"), str(tmp_path)
    )

    n_footers = sheet_audit_df.filter("NOT footer_suspect").count()
    assert (
        published("non_numeric_codes").count()
        == total(sheet_audit_df, "n_non_numeric") + n_footers
    )
    assert published("rows_with_gaps").count() == total(
        sheet_audit_df, "n_rows_with_gaps"
    )
    assert published("malformed_code_lines").count() == total(
        export_audit_df, "n_bad_codes"
    )


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward_tables, table, published, tmp_path, monkeypatch
):
    lines_df = table("export_lines")
    create_marker = outputs.create_marker

    def fail_before_second_edition(session, path):
        if "/figures/changes/_published/v0000000001" in path:
            raise OSError("stopped")
        create_marker(session, path)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(outputs, "create_marker", fail_before_second_edition)
        export_jobs.merge_editions(lines_df, str(tmp_path))
    assert to_tuples(
        editions.read_current_figures(spark, f"{tmp_path}/figures")
        .select("edition")
        .distinct()
    ) == [("first",)]

    export_jobs.merge_editions(lines_df, str(tmp_path))
    for edition in ("bis", "first"):
        editions.upsert_lines(
            lines_df.filter(col("edition") == edition), f"{tmp_path}/figures"
        )

    figures_df = editions.read_current_figures(spark, f"{tmp_path}/figures")
    assert_same_rows(figures_df, run_sql(awkward_tables, MONTHLY_TABLE_UPSERT))
    null_key_df = lines_df.filter(
        "code_atc IS NULL OR taux IS NULL OR month_start IS NULL"
    )
    assert_same_rows(published("rejected_lines"), null_key_df)


def test_vehicle_jobs_publish_retained_columns_and_rows_missing_nox(
    table, published, tmp_path
):
    column_decisions = vehicle_jobs.prune_columns(
        table("vehicles"), str(tmp_path)
    ).collect()
    imputed_df = vehicle_jobs.impute_emission_tests(table("vehicles"), str(tmp_path))

    retained_cols = [
        row.column_name for row in column_decisions if row.verdict == "keep"
    ]
    assert published("vehicles").columns == ["vehicle_id", *retained_cols]
    assert published("vehicles").count() == column_decisions[0].n_rows
    assert_same_rows(
        published("missing_nox"), imputed_df.filter("nox_origin = 'missing'")
    )


def test_every_result_is_either_repaired_or_rejected(table, published, tmp_path):
    repaired_df = race_jobs.repair_finishers(table("finishers"), str(tmp_path))

    processed_ids_df = repaired_df.select("result_id").union(
        published("rejected_rows").select("result_id")
    )

    assert_same_rows(
        processed_ids_df, table("finishers").select("result_id").distinct()
    )


def test_read_errors_report_exactly_the_unreadable_workbooks(spark, tables):
    unreadable_rows = [
        row
        for row in read_table_rows(tables, "workbooks")
        if workbook_model.decode(row["xlsx"]) is None
    ]

    errors_df = workbook_read_errors(spark, tables).select("workbook_id")

    assert_same_rows(errors_df, [(row["workbook_id"],) for row in unreadable_rows])


def test_cost_ranking_from_workbooks_matches_reference(spark, sample_tables):
    totals = defaultdict(int)
    for _, level, _, label, _, _, _, amount, _ in workbook_model.monthly(
        read_table_rows(sample_tables, "workbooks")
    ):
        if level == "atc2":
            totals[label] += amount or 0
    ranking = sorted(totals, key=lambda label: (-totals[label], label))

    actual_df = workbook_class_cost_ranking(spark, sample_tables).drop(
        "cumulative_share"
    )

    assert_same_rows(
        actual_df,
        [(label, totals[label], rank) for rank, label in enumerate(ranking, start=1)],
    )
