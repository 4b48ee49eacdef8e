"""Tests for column functions, with ANSI mode enabled and disabled."""

import unicodedata
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tamis.functions import accents, conditions, dates, numbers, text
from tests.support import create_df, to_tuples

CASES = {
    "to_numeric": (
        numbers.to_numeric,
        "string",
        {"12": 12.0, "1e3": 1000.0, " -.5 ": -0.5, "5.": 5.0}
        | dict.fromkeys(
            [
                "12d",
                "1f",
                "1,5",
                "",
                ".",
                "NaN",
                "Infinity",
                "1e999",
                "9" * 400,
                "1\n",
                "\t1",
                "１",
                None,
            ]
        ),
    ),
    "comma_to_numeric": (
        numbers.comma_to_numeric,
        "string",
        {"1,5": 1.5, "-12": -12.0, "+0,25": 0.25}
        | dict.fromkeys(["1.5", "5,", ",5", " 1", "NA", None]),
    ),
    "to_integer": (
        numbers.to_integer,
        "string",
        {"12": 12, "12.9": 12, "-3.9": -3, "+007": 7}
        | dict.fromkeys(["12b", " 1", "1" * 16, "", None]),
    ),
    "round_half_even": (
        numbers.round_half_even,
        "double",
        {0.125: 0.12, 1.015: 1.01, 0.545: 0.55, 0.575: 0.57},
    ),
    "to_money": (
        numbers.to_money,
        "double",
        {1.015: Decimal("1.01"), -0.004: Decimal(0), 1e17: Decimal(10**17)},
    ),
    "format_fixed": (
        numbers.format_fixed,
        "double",
        {0.125: "0.12", -0.004: "0.00", 1e7: "10000000.00", None: None},
    ),
    "parse_year_month": (
        dates.parse_year_month,
        "string",
        {"2021-07": date(2021, 7, 1)}
        | dict.fromkeys(["2021-13", "2021-00", "2021-7", "2021-07-02", "", None]),
    ),
    "date_from_parts": (
        lambda month: dates.date_from_parts(lit(2024), month),
        "int",
        {2: date(2024, 2, 1), 0: None, 13: None, None: None},
    ),
    "month_name": (
        dates.month_name,
        "int",
        {1: "January", 12: "December", 0: None, 13: None, None: None},
    ),
    "duration_minutes": (
        dates.duration_minutes,
        "string",
        {"00:59:59": 59, "1:0:0": 60}
        | dict.fromkeys(["DNF", "59:59", "00:52:10.4", "0:1:2\n", "1000:0:0", None]),
    ),
    "duration_seconds": (
        dates.duration_seconds,
        "string",
        {"01:02:03": 3723, "--:--:--": None},
    ),
    "to_trimmed_text": (
        text.to_trimmed_text,
        "string",
        {"\t a  b\u3000\n": "a  b", "\x85 ": "", "\u200b": "\u200b"},
    ),
    "underscored": (
        lambda value: text.underscored(value, " -"),
        "string",
        {"a  b-c": "a__b_c", None: None},
    ),
    "null_if_missing": (
        text.null_if_missing,
        "string",
        {"NA": None, "": None, " NA": " NA", "na": "na"},
    ),
    "regex_extract": (
        lambda value: text.regex_extract(value, "a(b*)"),
        "string",
        {"abb ab": "bb", "a": "", "c": None},
    ),
    "concat_columns": (
        lambda value: text.concat_columns([lit("A"), value]),
        "string",
        {"b": "A b", None: "A "},
    ),
    "compact_cells": (
        text.compact_cells,
        "array<string>",
        {(" a ", "", " ", None, "b"): ["a", "b"], (): []},
    ),
    "is_numeric_text": (
        text.is_numeric_text,
        "string",
        {"012": True, "１２": True, "½": True}
        | dict.fromkeys(["1.0", "-1", "1\n", "", None], False),
    ),
    "fold_accents": (
        accents.fold_accents,
        "string",
        {"Œuvre à Straße, Ñu é ø": "OEuvre a Strasse, Nu e ø"},
    ),
    "spelling_key": (
        accents.spelling_key,
        "string",
        {
            " CŒUR Été ": "coeur ete",
            "한": unicodedata.normalize("NFD", "한"),
            None: None,
        },
    ),
    "threshold_label": (
        lambda value: conditions.threshold_label(value, 60, "fast", "slow"),
        "int",
        {59: "fast", 60: "slow", None: "slow"},
    ),
    "flag_members": (
        lambda value: conditions.flag_members(value, ["a", "b"]),
        "string",
        {"a": True, "c": False, None: False},
    ),
    "median_of_sorted": (
        numbers.median_of_sorted,
        "array<int>",
        {(1, 2, 9): 2, (1, 2, 5, 9): 3.5, (): None},
    ),
}


def evaluate(spark, function, data_type, inputs):
    results = create_df(
        spark, f"`a.b` {data_type}", [(value,) for value in inputs]
    ).select(function("a.b"))
    return [value for (value,) in to_tuples(results)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_function_on_edge_cases(spark, setting, name, ansi):
    function, data_type, expected = CASES[name]
    setting("spark.sql.ansi.enabled", ansi)

    assert evaluate(spark, function, data_type, expected) == list(expected.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(10**9), 10**9), min_size=50, max_size=200))
def test_round_half_even_matches_numpy_on_half_cents(spark, half_cents):
    values = [count / 200 for count in half_cents]

    assert evaluate(spark, numbers.round_half_even, "double", values) == list(
        np.round(values, 2)
    )


def test_fold_accents_matches_fold_text(spark):
    letters = "".join(
        filter(str.isalpha, map(chr, [*range(0x20, 0x500), *range(0x1E00, 0x2000)]))
    )

    assert evaluate(spark, accents.fold_accents, "string", [letters]) == [
        accents.fold_text(letters)
    ]


def test_trim_handles_long_internal_whitespace(spark):
    padded = "a" + " " * 500_000 + "b"

    assert evaluate(spark, text.to_trimmed_text, "string", [f" {padded} "]) == [padded]
