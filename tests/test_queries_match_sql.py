"""Tests that every query expressible in SQL matches the result of running its ``expected_sql`` in DuckDB."""

from importlib import import_module

import pytest

from tamis.catalog import all_queries
from tests.support import assert_declared_columns_and_key, assert_same_rows, run_sql

QUERY_PACKAGES = [
    "plans.classes",
    "plans.products",
    "plans.exports",
    "plans.vehicles",
    "plans.races",
    "streaming",
]
SQL_STATEMENTS = {
    name.lower(): statement
    for package in QUERY_PACKAGES
    for name, statement in vars(import_module(f"tamis.{package}.expected_sql")).items()
    if name.isupper() and name.lower() in all_queries()
}


@pytest.mark.parametrize("kind", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, result, name, kind):
    expected = run_sql(request.getfixturevalue(f"{kind}_tables"), SQL_STATEMENTS[name])

    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)
    assert_declared_columns_and_key(name, result)
    assert result.num_rows > 0
