"""Tests for column operators and wide/long reshaping."""

import pytest

from tamis.operators import columns, reshape
from tests.support import assert_same_rows, create_df, to_tuples

CELLS_SCHEMA = "part int, cells array<struct<heading string, val double>>"


def test_normalize_column_names_replaces_characters_and_rejects_collisions(spark):
    df = create_df(spark, "`Poids à  vide` int, `T-haute.Min` int", [])

    assert columns.normalize_column_names(df).columns == [
        "Poids_à__vide",
        "T-haute.Min",
    ]
    assert columns.normalize_column_names(df, " -", fold=True).columns == [
        "Poids_a__vide",
        "T_haute.Min",
    ]
    with pytest.raises(ValueError, match="a_b"):
        columns.normalize_column_names(create_df(spark, "`a b` int, A_b int", []))


def test_column_operators_treat_names_literally(spark):
    df = create_df(spark, "`Class.` int, b_x int, c_x_x int", [(1, 2, 3)])

    assert to_tuples(columns.select_columns_by_position(df, 0, 2)) == [(1, 2)]
    assert to_tuples(columns.move_column(df, "Class.", 1)) == [(2, 1, 3)]
    assert columns.strip_column_suffix(df, "_x").columns == ["Class.", "b", "c_x"]
    assert to_tuples(columns.drop_columns(df, ["Class.", "absent"])) == [(2, 3)]
    with pytest.raises(KeyError, match="absent"):
        columns.drop_columns(df, ["absent"], strict=True)


def test_value_operators_only_modify_columns_of_matching_type(spark):
    df = create_df(spark, "`t.1` string, x double, n int", [("a-b c", -1.015, -7)])

    assert to_tuples(columns.round_numeric(df)) == [("a-b c", -1.01, -7)]
    assert to_tuples(columns.replace_in_strings(df, "[ -]", "_")) == [
        ("a_b_c", -1.015, -7)
    ]


def test_weighted_sum_is_null_if_any_term_is_null(spark):
    df = create_df(spark, "a double, b double", [(0.5, 0.02), (0.5, None)])

    scored_df = columns.with_weighted_sum(
        df, {"x": ("a", 1), "y": ("b", 25)}, "total"
    ).drop("a", "b")

    assert to_tuples(scored_df) == [(0.5, 0.5, 1.0), (0.5, None, None)]


def test_melt_preserves_nulls_and_pivot_sum_restores_wide_format(spark):
    rows = [("k", 1, None), ("k", 2, "x"), (None, 3, "3"), ("z", None, "4")]
    wide_df = create_df(spark, "key string, a int, b string", rows)

    long_df = reshape.melt(wide_df, ["key"])

    assert long_df.count() == 8
    pivoted_df = reshape.pivot_sum(
        long_df, ["key"], "variable", "value", {"a": "a", "b": "b", "unused": "c"}
    )
    assert_same_rows(pivoted_df, [("k", 3.0, None, None), ("z", None, 4.0, None)])


def test_union_aligns_columns_and_keeps_duplicates(spark):
    first_df = create_df(spark, "a int, b int", [(1, 2)])
    second_df = create_df(spark, "c int, a int", [(3, 1)])

    assert_same_rows(
        reshape.union_by_name([first_df, second_df, first_df]),
        [(1, 2, None), (1, None, 3), (1, 2, None)],
    )


def test_ragged_rows_are_padded_and_header_row_is_promoted(spark):
    df = create_df(
        spark,
        "row int, cells array<string>",
        [(0, ["x"]), (1, ["Nom", None, "nom"]), (2, ["a"]), (3, [])],
    )

    assert to_tuples(reshape.expand_array_to_columns(df, "cells"))[0] == (
        0,
        "x",
        None,
        None,
    )
    promoted_df = reshape.promote_header(df, "cells", "row", 1)
    assert promoted_df.columns == ["row", "Nom", "unnamed_1", "nom~2"]
    assert to_tuples(promoted_df) == [(2, "a", None, None), (3, None, None, None)]
    with pytest.raises(ValueError, match="one header"):
        reshape.promote_header(df, "cells", "row", 9)


def test_wide_tables_use_per_partition_headers_and_keep_first_duplicate_cell(spark):
    rows = [
        (1, [("b", None), ("b", 2.0), (None, 3.0), ("B", 4.0)]),
        (1, [("part", 5.0)]),
        (2, [("a.`\n", 6.0)]),
        (3, []),
    ]

    tables = reshape.build_wide_tables(create_df(spark, CELLS_SCHEMA, rows), "part")

    assert {partition: df.columns for partition, df in tables.items()} == {
        1: ["part", "B", "b~2", "part~2"],
        2: ["part", "a.`\n"],
        3: ["part"],
    }
    assert to_tuples(tables[1]) + to_tuples(tables[2]) == [
        (1, 4.0, None, None),
        (1, None, None, 5.0),
        (2, 6.0),
    ]


def test_wide_table_is_split_when_it_exceeds_column_limit(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COLUMNS_PER_TABLE", 2)
    row = (1, list(zip("edcba", [5.0, 4.0, 3.0, 2.0, 1.0])))

    tables = reshape.build_wide_tables(
        create_df(spark, CELLS_SCHEMA, [row, row]), "part"
    )

    assert {
        name: (df.columns, *set(to_tuples(df.drop("row_id"))))
        for name, df in tables.items()
    } == {
        1: (["row_id", "part", "a", "b"], (1, 1.0, 2.0)),
        "1~2": (["row_id", "part", "c", "d"], (1, 3.0, 4.0)),
        "1~3": (["row_id", "part", "e"], (1, 5.0)),
    }
    (row_ids,) = {frozenset(to_tuples(df.select("row_id"))) for df in tables.values()}
    assert len(row_ids) == 2


def test_stage_cells_collects_headers_and_row_count_in_single_write_job(spark):
    rows = [
        (1, [("b", 1.0), (None, 2.0), ("a", None)]),
        (1, [("b", 3.0)]),
        (2, []),
        (None, None),
    ]
    spark.sparkContext.setJobGroup("staging", "")

    staged = reshape.stage_cells(create_df(spark, CELLS_SCHEMA, rows), "part")

    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("staging")) == 1
    assert (staged.headings, staged.n_rows) == ({1: ["a", "b"], 2: [], None: []}, 4)
    assert_same_rows(staged.rows, create_df(spark, CELLS_SCHEMA, rows))
    assert reshape.stage_cells(create_df(spark, CELLS_SCHEMA, rows).limit(0), "part")[
        1:
    ] == ({}, 0)
