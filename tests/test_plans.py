"""Query plan regression tests: bounded scans and shuffles, predicate pushdown, and no Python UDFs on raw rows."""

import re

import pytest

from tamis.catalog import all_queries
from tamis.plans.classes.jobs import stack_sheets
from tamis.plans.products.exports import read_pairs, read_typed_tables
from tamis.plans.products.jobs import convert_through_csv, export_yearly
from tamis.sources.tables import read_table
from tests.support import plan_of

# Maximum (scans, shuffles) in each query's final plan, with automatic broadcast joins disabled.
PLAN_BUDGETS = {
    "amount_rate_check": (1, 0),
    "class_cell_accounting": (2, 3),
    "class_hierarchy_rollup": (1, 3),
    "class_month_gaps": (1, 1),
    "class_month_pivot": (1, 1),
    "class_monthly_outliers": (1, 2),
    "class_running_amount": (1, 1),
    "edition_comparison": (1, 1),
    "energy_report": (1, 1),
    "export_csv_round_trip": (1, 0),
    "export_duplicate_lines": (1, 1),
    "export_sql_class_totals": (1, 1),
    "level_reconciliation": (1, 1),
    "product_class_join_inflation": (1, 1),
    "product_cost_drivers": (2, 2),
    "race_time_histogram": (1, 3),
    "race_time_summary": (1, 3),
    "race_two_group_split": (1, 3),
    "vehicle_clean_scored": (1, 0),
    "vehicle_column_profile": (1, 1),
    "vehicle_duplicate_records": (1, 1),
    "vehicle_null_rule_fixpoint": (1, 0),
    "vehicle_rare_energy_filter": (2, 0),
}


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_query_stays_within_scan_and_shuffle_budget(
    spark, setting, sample_tables, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    max_scans, max_shuffles = PLAN_BUDGETS[name]

    plan = plan_of(all_queries()[name](spark, sample_tables))

    assert plan.count("FileScan") <= max_scans
    assert plan.count("- Exchange") <= max_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_class_family_lines_pushes_down_filters_and_prunes_columns(
    spark, sample_tables
):
    plan = plan_of(
        all_queries()["class_family_lines"](spark, sample_tables), "formatted"
    )

    assert "EqualTo(atc_level,atc4), StringStartsWith(code_atc,S01E)" in plan
    assert "montant" not in plan


def test_vehicle_cleaning_prunes_columns_and_pushes_down_null_filters(
    spark, sample_tables
):
    plan = plan_of(all_queries()["energy_report"](spark, sample_tables), "formatted")

    assert (
        "IsNotNull(conso_vitesse_mixte_min)" in plan
        and "IsNotNull(essai_co2_type_1)" in plan
    )
    assert "description_commerciale" not in plan


def test_alignment_check_prunes_cells_column(spark, sample_tables):
    assert "cells" not in plan_of(
        all_queries()["half_year_alignment_check"](spark, sample_tables), "formatted"
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(stack_sheets, "class_rows"), (convert_through_csv, "product_rows")],
)
def test_wide_export_reads_input_once(spark, sample_tables, tmp_path, job, table):
    source_df = read_table(spark, sample_tables, table)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(source_df.mapInArrow(count_rows, source_df.schema), str(tmp_path)).collect()

    assert rows_read.value == source_df.count()


def test_exports_are_read_by_native_csv_reader_without_shuffle(
    spark, sample_tables, tmp_path
):
    export_yearly(
        spark,
        read_table(spark, sample_tables, "workbooks"),
        str(tmp_path),
        years=[2023],
    )

    export_dfs = [
        all_queries()["export_csv_round_trip"](spark, sample_tables),
        read_typed_tables(spark, f"{tmp_path}/products")["2023"].rows,
        read_pairs(spark, f"{tmp_path}/products")[0],
    ]

    for plan in map(plan_of, export_dfs):
        assert plan.count("FileScan csv") == 1 and not re.search(
            "- Exchange|Arrow", plan
        )
