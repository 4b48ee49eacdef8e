"""Null-safe predicates and labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tamis.functions.names import ColumnOrName, column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_null(cols: Iterable[ColumnOrName]) -> Column:
    """Return whether any of ``cols`` is null; false if there are none."""
    return reduce(operator.or_, (column(col).isNull() for col in cols), lit(False))


def null_safe_not_equal(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for inequality, treating null as equal to null and different from any other value."""
    return ~column(left).eqNullSafe(column(right))


def flag_members(value: ColumnOrName, members: Iterable[object]) -> Column:
    """Return whether ``value`` is in ``members``; false for null."""
    return coalesce(column(value).isin(list(members)), lit(False))


def threshold_label(
    value: ColumnOrName, threshold: float, below_label: str, default_label: str
) -> Column:
    """Return ``below_label`` if ``value`` is strictly below ``threshold``, else ``default_label`` (also for null)."""
    return when(column(value) < threshold, below_label).otherwise(default_label)
