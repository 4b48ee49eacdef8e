"""Numeric parsing, rounding, aggregation and formatting."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    lit,
    replace,
    rint,
    shiftright,
    size,
    try_divide,
    when,
)

from tamis.functions.names import ColumnOrName, column
from tamis.functions.text import regex_extract

# Sum monetary amounts as decimals so that totals do not depend on partitioning.
MONEY_TYPE = "decimal(20,2)"

_SIMPLE_DECIMAL_PATTERN = r"\A-?[0-9]{1,18}+(?:\.[0-9]++)?\z"
_GENERAL_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
COMMA_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:,[0-9]++)?\z"
BIGINT_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < math.inf, number)


def to_numeric(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal as a double. A plain cast would also accept ``12d``, ``NaN`` and ``1e999``."""
    text = column(text)
    number = text.try_cast("double")
    # Fast path: most values are too short to overflow, so the first branch parses them only once.
    return when(text.rlike(_SIMPLE_DECIMAL_PATTERN), number).when(
        text.rlike(_GENERAL_DECIMAL_PATTERN), _finite_or_null(number)
    )


def comma_to_numeric(text: ColumnOrName) -> Column:
    """Parse a number with an optional sign and decimal comma, such as ``-12,5``, as a double."""
    text = column(text)
    return when(
        text.rlike(COMMA_DECIMAL_PATTERN),
        _finite_or_null(replace(text, lit(","), lit(".")).try_cast("double")),
    )


def to_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer of up to 15 digits, truncating any fraction: ``12.9`` becomes 12."""
    return regex_extract(text, r"\A([+-]?[0-9]{1,15})(?:\.[0-9]++)?\z").cast("bigint")


def round_half_even(number: ColumnOrName, decimals: int = 2) -> Column:
    """Round like NumPy: scale in floating point, round half to even and scale back, so 1.015 becomes 1.01.

    Spark's ``round`` and ``bround`` use the decimal representation, and both return 1.02.
    """
    scale = 10.0**decimals
    return rint(column(number) * scale) / scale


def format_fixed(number: ColumnOrName, decimals: int = 2) -> Column:
    """Round with ``round_half_even`` and format with fixed decimal places. Negative zero is written without a sign."""
    without_negative_zero = round_half_even(number, decimals) + 0.0
    return when(
        column(number).isNotNull(),
        format_string(f"%.{decimals}f", without_negative_zero),
    )


def to_money(number: ColumnOrName) -> Column:
    """Round a double to cents and cast it to ``MONEY_TYPE``."""
    return round_half_even(number).cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: sum ``amount``, returning null if there are no non-null values."""
    return F.sum(column(amount)).cast(MONEY_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: sum ``amount``, returning 0 if there are no non-null values."""
    return or_zero(money_sum(amount))


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column(number), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def median_of_sorted(values: ColumnOrName) -> Column:
    """Return the median of a sorted array. The result is exact for decimals."""
    values = column(values)
    lower_index = shiftright(size(values) - 1, 1)
    upper_index = shiftright(size(values), 1)
    return (get(values, lower_index) + get(values, upper_index)) * lit(Decimal("0.5"))
