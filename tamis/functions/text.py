"""Text clean-up."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

from tamis.functions.names import ColumnOrName, column

# The ways in which delivered text files spell a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# The look-behind keeps long inner runs of white space from being scanned once per character.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def to_trimmed_text(value: ColumnOrName) -> Column:
    """``value`` as text without surrounding Unicode white space; ``trim`` would leave tabs and no-break spaces."""
    return regexp_replace(column(value).cast("string"), _TRIM_PATTERN, "")


def underscored(text: ColumnOrName, characters: str = " ") -> Column:
    """``text`` with an underscore for each of ``characters``. Runs are not collapsed."""
    result = column(text)
    for character in characters:
        result = replace(result, lit(character), lit("_"))
    return result


def ascii_lower(text: ColumnOrName) -> Column:
    """``text`` with A to Z in lower case. Unlike ``lower``, this spares each executor seconds of loading ICU."""
    return translate(column(text), ascii_uppercase, ascii_lowercase)


def null_if_missing(text: ColumnOrName) -> Column:
    """Null where ``text`` is exactly one of ``MISSING_TOKENS``."""
    text = column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def regex_extract(text: ColumnOrName, pattern: str) -> Column:
    """The first group of the first match of ``pattern``; null, not empty text, without a match."""
    return get(regexp_extract_all(column(text), lit(pattern), 1), 0)


def concat_columns(parts: Iterable[ColumnOrName], separator: str = " ") -> Column:
    """Join ``parts``. A missing part counts as empty, so its separator stays."""
    return concat_ws(separator, *(coalesce(column(part), lit("")) for part in parts))


def compact_cells(cells: ColumnOrName) -> Column:
    """Trim every text of an array and remove the empty ones, so that later cells shift left."""
    return F.filter(transform(column(cells), to_trimmed_text), lambda cell: cell != "")


def is_numeric_text(text: ColumnOrName) -> Column:
    """Whether ``text`` consists of Unicode number characters only; false if it is null or empty."""
    return coalesce(column(text).rlike(r"\A\p{N}++\z"), lit(False))
