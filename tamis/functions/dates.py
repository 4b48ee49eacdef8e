"""Column expressions for months and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_format,
    get,
    lit,
    make_date,
    split_part,
    when,
)

from tamis.functions.names import ColumnOrName, column
from tamis.functions.text import regex_extract

MONTH_PATTERN = "(?:0[1-9]|1[0-2])"
_DURATION_PATTERN = r"\A[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3}\z"


def parse_year_month(
    text: ColumnOrName, pattern: str = rf"\A([0-9]{{4}}-{MONTH_PATTERN})\z"
) -> Column:
    """Parse the ``YYYY-MM`` captured by ``pattern`` (by default the whole string) as the first day of that month."""
    return regex_extract(text, pattern).try_cast("date")


def date_from_parts(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month for a numeric year and month."""
    year, month = column(year), column(month)
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number."""
    names = array(
        *(date_format(lit(f"2000-{number:02d}-15"), "MMMM") for number in range(1, 13))
    )
    return get(names, column(month) - 1)


def _duration_part(text: Column, index: int) -> Column:
    return split_part(text, lit(":"), lit(index)).try_cast("bigint")


def duration_minutes(text: ColumnOrName) -> Column:
    """Convert ``H:M:S`` to minutes (60 * H + M). Seconds are truncated, not rounded."""
    text = column(text)
    return when(
        text.rlike(_DURATION_PATTERN),
        60 * _duration_part(text, 1) + _duration_part(text, 2),
    )


def duration_seconds(text: ColumnOrName) -> Column:
    """Convert ``H:M:S`` to seconds."""
    return 60 * duration_minutes(text) + _duration_part(column(text), 3)
