"""Interpret numeric workbook cells. Dates are stored as serial day numbers and identified only by their number format."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

import numpy as np

from tamis.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Cell kinds are bit flags, so the kinds found in a column can be combined into a bitmask.
TEXT, WHOLE, FRACTIONAL, BOOLEAN, DATE, TIMESTAMP, DURATION = (
    1 << bit for bit in range(7)
)

# Built-in number formats that a workbook can reference by ID without defining them, including the East Asian ones.
BUILT_IN_FORMATS = {
    **dict.fromkeys([*range(14, 18), *range(27, 32), 36, *range(50, 59)], DATE),
    **dict.fromkeys([*range(18, 22), *range(32, 36), *range(45, 48)], DURATION),
    22: TIMESTAMP,
}
# Matches quoted text, escaped or padding characters, and colour, locale or condition tags, but not elapsed-time tokens.
_FORMAT_DECORATION_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?!h+\]|m+\]|s+\])[^\]]*\]|general|am/pm', re.DOTALL
)
_MILLIS_PER_DAY = 86_400_000
_UNIX_EPOCH = date(1970, 1, 1)
# Excel's 1900 date system incorrectly treats 1900 as a leap year; this is the serial number of 29 February 1900.
_FAKE_LEAP_DAY_SERIAL = 60
# Control characters, and underscores that would be mistaken for an escape, are stored as sequences such as _x000D_.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(00[0-9A-F]{2}|FFF[EF])_")


class WorkbookFormats(NamedTuple):
    """A workbook's number format metadata: the ``format_kind`` of each cell style, and the date system."""

    kinds: dict[str, int | None]
    counts_from_1904: bool


class TypedValue(float):
    """A float tagged with a kind: a Boolean (0 or 1), duration (milliseconds), or date or timestamp (epoch milliseconds)."""

    kind: int

    @classmethod
    def of(cls, kind: int, number: float) -> TypedValue:
        """Create a value from ``number``, tagged with ``kind``."""
        value = cls(number)
        value.kind = kind
        return value

    @classmethod
    def from_iso(cls, text: str) -> TypedValue:
        """Parse an ISO 8601 date, timestamp or time of day, as stored in Strict Open XML workbooks."""
        is_time = ":" in text[:4]
        parsed = datetime.fromisoformat(
            f"{_UNIX_EPOCH}T{text.lstrip('T')}" if is_time else text
        )
        millis = round(1000 * parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())
        return cls.of(
            DURATION if is_time else TIMESTAMP if millis % _MILLIS_PER_DAY else DATE,
            millis,
        )


def unescaped(text: str) -> str:
    """Decode the ``_xHHHH_`` escape sequences in a stored string."""
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def format_kind(format_code: str) -> int | None:
    """Classify a format code as ``DATE``, ``TIMESTAMP`` or ``DURATION``. Return None for a plain number format."""
    format_chars = set(
        _FORMAT_DECORATION_PATTERN.sub("", format_code.lower()).partition(";")[0]
    )
    if format_chars & set("hs["):
        return TIMESTAMP if format_chars & set("yd") else DURATION
    return DATE if format_chars & set("ymd") else None


def interpret_number(number: float, kind: int | None, counts_from_1904: bool) -> float:
    """Convert a numeric cell according to its format ``kind``. Values outside the supported date range stay numbers.

    A date with a time component is promoted to a timestamp, so that a date-only format does not hide the time.
    """
    if kind is None or not abs(number) < (date.max - date.min).days:
        return number
    millis = round(number * _MILLIS_PER_DAY)
    if kind == DURATION:
        return TypedValue.of(kind, millis)
    origin = (
        date(1904, 1, 1)
        if counts_from_1904
        else date(1899, 12, 31 if number < _FAKE_LEAP_DAY_SERIAL else 30)
    )
    if not 0 <= millis // _MILLIS_PER_DAY <= (date.max - origin).days:
        return number
    return TypedValue.of(
        TIMESTAMP if millis % _MILLIS_PER_DAY else kind,
        millis + (origin - _UNIX_EPOCH).days * _MILLIS_PER_DAY,
    )


def interpret_numbers(
    numbers: np.ndarray, format_kinds: np.ndarray, counts_from_1904: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Vectorized ``interpret_number`` that returns arrays of kinds and values. Format kind 0 means a plain number."""

    def epoch_day(*date_parts: int) -> int:
        return (date(*date_parts) - _UNIX_EPOCH).days

    is_temporal = (format_kinds != 0) & (np.abs(numbers) < (date.max - date.min).days)
    millis = np.rint(np.where(is_temporal, numbers, 0) * _MILLIS_PER_DAY).astype(
        np.int64
    )
    origin_1900 = np.where(
        numbers < _FAKE_LEAP_DAY_SERIAL,
        epoch_day(1899, 12, 31),
        epoch_day(1899, 12, 30),
    )
    epoch_millis = (
        millis
        + (epoch_day(1904, 1, 1) if counts_from_1904 else origin_1900) * _MILLIS_PER_DAY
    )
    is_duration = is_temporal & (format_kinds == DURATION)
    is_date = (
        is_temporal
        & ~is_duration
        & (millis >= 0)
        & (epoch_millis // _MILLIS_PER_DAY <= epoch_day(9999, 12, 31))
    )

    kinds = np.where(
        (numbers == np.rint(numbers)) & (np.abs(numbers) <= 1 << 53), WHOLE, FRACTIONAL
    )
    kinds = np.where(is_date | is_duration, format_kinds, kinds)
    kinds[is_date & (millis % _MILLIS_PER_DAY != 0)] = TIMESTAMP
    return kinds, np.where(
        is_date, epoch_millis, np.where(is_duration, millis, numbers)
    )


def get_value_kind(value: str | float | None) -> int | None:
    """Return the kind of a cell value, or None for an empty cell."""
    if isinstance(value, TypedValue):
        return value.kind
    if isinstance(value, float):
        return WHOLE if value.is_integer() and abs(value) <= 1 << 53 else FRACTIONAL
    return None if value is None else TEXT


def format_heading(value: str | float) -> str:
    """Format a cell value as a column name. Month and year headers are often stored as dates or numbers."""
    kind = get_value_kind(value)
    if kind in (DATE, TIMESTAMP):
        return str(datetime(1970, 1, 1) + timedelta(milliseconds=value)).removesuffix(
            " 00:00:00"
        )
    if kind == DURATION:
        return str(timedelta(milliseconds=value))
    return str({BOOLEAN: bool, WHOLE: int, FRACTIONAL: float, TEXT: str}[kind](value))
