"""Tests for the cleaning and profiling operators, including threshold boundary cases."""

from pyspark.sql.functions import col, lit

from tamis.operators import cleaning, profiling
from tests.support import assert_same_rows, create_df, to_tuples


def create_df_with_nulls(spark, n_rows, **null_rows):
    rows = [
        (
            row_id,
            *(None if row_id in null_ids else 1 for null_ids in null_rows.values()),
        )
        for row_id in range(n_rows)
    ]
    return create_df(
        spark, ", ".join(f"{name} int" for name in ["row", *null_rows]), rows
    )


def test_exclude_value_keeps_nulls(spark):
    df = create_df(spark, "energy string", [("ELECTRIC",), ("ESSENCE",), (None,)])

    assert to_tuples(cleaning.exclude_value(df, "energy", "ELECTRIC")) == [
        ("ESSENCE",),
        (None,),
    ]


def test_impute_from_total_fills_single_null_and_preserves_existing_values(spark):
    df = create_df(
        spark,
        "a int, b int, t int",
        [(None, 2, 5), (1, None, 5), (None, None, 5), (None, 7, 5), (1, 1, 5)],
    )

    imputed_df = cleaning.impute_from_total(df, "a", "b", "t").drop("t")

    assert to_tuples(imputed_df) == [(3, 2), (1, 4), (None, None), (-2, 7), (1, 1)]


def test_column_with_exactly_five_percent_nulls_is_nearly_complete(spark):
    df = create_df_with_nulls(spark, 20, a={0}, b={1, 2})

    filtered_df = cleaning.drop_rows_by_null_share(df, ["a", "b"])
    profile = profiling.profile_missing_values(df).select(
        "column_name", "pct_null", "nearly_complete", "null_rank"
    )

    assert [row[0] for row in to_tuples(filtered_df)] == list(range(1, 20))
    assert to_tuples(profile) == [
        ("row", 0.0, True, 1),
        ("a", 5.0, True, 2),
        ("b", 10.0, False, 3),
    ]


def test_null_drop_iteration_can_bring_next_column_under_threshold(spark):
    df = create_df_with_nulls(
        spark, 100, a=range(4), b=range(8), c=range(12), d=range(50)
    )

    iterations_df = df.select("row", cleaning.get_null_drop_iteration(df, list("abcd")))

    assert to_tuples(iterations_df) == [
        (row_id, row_id // 4 + 1 if row_id < 12 else None) for row_id in range(100)
    ]


def test_drops_rare_categories_and_keeps_null_categories(spark):
    df = create_df(
        spark, "kind string", [(kind,) for kind in ["a", "a", "a", "A", "A", None]]
    )

    assert_same_rows(
        cleaning.drop_rare_categories(df, "kind"), [("a", 3)] * 3 + [(None, None)]
    )


def test_find_duplicate_rows_uses_null_safe_equality(spark):
    rows = [(7, "x", None), (3, "x", None), (5, "x", None), (9, None, "x")]
    df = create_df(spark, "row int, a string, b string", rows)

    assert_same_rows(
        cleaning.find_duplicate_rows(df, ["a", "b"], "row").drop("a", "b"),
        [(5, 3, 2), (7, 3, 3)],
    )


def test_column_verdicts_at_threshold_boundaries(spark):
    df = spark.range(20).selectExpr(
        "if(id < 10, NULL, 1) AS half",
        "if(id < 11, NULL, 0) AS sparse",
        "if(id < 19, 0, 1) AS zeros",
        "if(id < 18, 0, 1) AS some_zeros",
        "'0' AS text",
    )

    verdicts = dict(
        to_tuples(profiling.column_verdicts(df).select("column_name", "verdict"))
    )

    assert verdicts["half"] == verdicts["some_zeros"] == verdicts["text"] == "keep"
    assert (verdicts["sparse"], verdicts["zeros"]) == ("sparse", "mostly_zero")


def test_profile_segments_handles_overlapping_and_empty_segments(spark):
    segments = {"all": lit(True), "first": col("row") < 2, "none": col("a") > 1}

    profile = profiling.profile_segments(
        create_df_with_nulls(spark, 4, a={0}), segments
    ).filter("column_name = 'a'")

    assert_same_rows(
        profile, [("all", "a", 4, 3), ("first", "a", 2, 1), ("none", "a", 0, 0)]
    )
