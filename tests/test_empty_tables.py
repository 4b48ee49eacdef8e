"""Tests that every query runs on empty input tables."""

import pytest

from tamis.catalog import all_queries
from tests.support import assert_declared_columns_and_key

# Profiling queries describe the columns, so they return rows even when the input table is empty.
PROFILE_ROW_COUNTS = {
    "vehicle_column_profile": 51,
    "vehicle_column_pruning": 51,
    "vehicle_numeric_summary": 42,
    "vehicle_remaining_gaps": 17,
    "vehicle_segment_coverage": 153,
}


@pytest.mark.parametrize("kind", ["empty"])
@pytest.mark.parametrize("name", all_queries())
def test_query_runs_on_empty_tables(result, name):
    assert result.num_rows == PROFILE_ROW_COUNTS.get(name, 0)
    assert_declared_columns_and_key(name, result)
