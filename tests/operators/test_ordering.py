"""Tests for operators that depend on row order."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.operators import aggregates, ordering
from tests.support import assert_same_rows, create_df, plan_of, to_tuples

POINT_STRATEGY = st.tuples(
    st.sampled_from([None, 1]), st.integers(-3, 3), st.integers(-3, 3)
)


def test_nulls_sort_last_in_both_directions(spark):
    df = create_df(spark, "x int", [(2,), (None,), (3,), (1,)])

    assert to_tuples(ordering.sort_rows(df, ["x"], ascending=False)) == [
        (3,),
        (2,),
        (1,),
        (None,),
    ]
    assert to_tuples(ordering.head_rows(df, ["x"], 2)) == [(1,), (2,)]
    assert to_tuples(ordering.tail_rows(df, ["x"], 2)) == [(3,), (None,)]


def test_running_total_skips_nulls_without_resetting(spark):
    df = create_df(
        spark,
        "row int, key string, x int",
        [(0, "a", 1), (1, "a", None), (2, "a", 2), (3, None, 5)],
    )

    totals_df = ordering.with_running_totals(df, ["key"], "x", {"total": ["row"]})

    assert_same_rows(
        totals_df.select("row", "total"), [(0, 1), (1, None), (2, 3), (3, None)]
    )


def test_head_and_tail_returns_overlapping_rows_once(spark):
    df = create_df(
        spark,
        "file string, line int",
        [(None, 10), (None, 30), (None, 20), *(("b", n) for n in range(6))],
    )

    head_tail_df = ordering.get_head_and_tail(df, ["file"], "line", n=2).drop("line")

    small_group_rows = [
        (None, 0, True, False),
        (None, 1, True, True),
        (None, 2, False, True),
    ]
    assert_same_rows(
        head_tail_df,
        [*small_group_rows, *(("b", n, n < 2, n > 3) for n in (0, 1, 4, 5))],
    )


def test_drop_last_row_removes_one_row_per_group(spark):
    df = create_df(
        spark,
        "sheet string, a int, b int",
        [("x", 1, 9), ("x", 2, 0), ("x", 2, 1), (None, 0, 0)],
    )

    assert_same_rows(
        ordering.drop_last_row(df, ["sheet"], ["a", "b"]), [("x", 1, 9), ("x", 2, 0)]
    )


def test_get_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = create_df(
        spark, "x int, key string, at int", [(5, "a", 1), (None, "a", 2), (7, None, 1)]
    )

    assert_same_rows(
        ordering.get_latest_per_key(df, ["key"], ["at"]), [(None, "a", 2), (7, None, 1)]
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = plan_of(
        ordering.top_k_per_group(
            spark.range(100).selectExpr("id", "id % 3 AS key"), ["key"], ["id"], 2
        )
    )

    assert plan.index("Exchange") < plan.index("row_number(), 2, Partial")


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(POINT_STRATEGY, min_size=20, max_size=60))
def test_pareto_front_matches_brute_force(spark, points):
    def is_dominated(group, x, y):
        return any(
            g == group and a <= x and b <= y and (a, b) != (x, y) for g, a, b in points
        )

    front_df = ordering.find_pareto_front(
        create_df(spark, "g int, x int, y int", points), ["g"], "x", "y"
    )

    assert_same_rows(front_df, [point for point in points if not is_dominated(*point)])


def test_rankings_exclude_null_keys_and_break_ties_by_key(spark):
    rows = [(4, "b", 2), (3, "a", 1), (2, None, 9), (1, "a", 1), (0, "c", None)]
    df = create_df(spark, "row int, key string, x int", rows)

    assert_same_rows(
        aggregates.value_counts(df, "key"),
        [("a", 2, 0.5, 1), ("b", 1, 0.25, 2), ("c", 1, 0.25, 3)],
    )
    totals_df = aggregates.group_totals(df, ["key"], "x")
    assert_same_rows(totals_df, [("a", 2, 1, 0.5), ("b", 2, 2, 1.0), ("c", 0, 3, 1.0)])
    first_seen_df = aggregates.distinct_values(df, "key", "row")
    assert_same_rows(
        first_seen_df, [("c", 0, 1), ("a", 1, 2), (None, 2, 3), ("b", 4, 4)]
    )
    assert aggregates.frequent_values(df, "key", 0.4) == ["a"]
