"""Accent folding for column names and values."""

from __future__ import annotations

import unicodedata
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, regexp_replace, replace, translate

from tamis.functions.names import ColumnOrName, column
from tamis.functions.text import to_trimmed_text
from tamis.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# ASCII expansions for letters that have no Unicode decomposition.
_LIGATURES = {"œ": "oe", "Œ": "OE", "æ": "ae", "Æ": "AE", "ß": "ss"}
_LIGATURE_TRANSLATION = str.maketrans(_LIGATURES)


def _strip_combining_marks(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    )


# Maps accented Latin, Greek and Cyrillic letters to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, chain(range(0x00C0, 0x0500), range(0x1E00, 0x2000)))
    if letter.isalpha() and (base := _strip_combining_marks(letter)) != letter
}


def fold_text(text: str) -> str:
    """Normalize ``text`` to NFD, strip combining marks and expand ligatures."""
    return _strip_combining_marks(text).translate(_LIGATURE_TRANSLATION)


def fold_accents(text: ColumnOrName) -> Column:
    """Apply ``fold_text`` for European alphabets using native Spark expressions, cheap enough to run on every row."""
    without_marks = regexp_replace(column(text), r"\p{M}", "")
    result = translate(
        without_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    for ligature, expansion in _LIGATURES.items():
        result = replace(result, lit(ligature), lit(expansion))
    return result


def spelling_key(text: ColumnOrName) -> Column:
    """Build a matching key for any script that ignores case, accents, Unicode form and surrounding whitespace.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values only.
    """

    @pandas_udf("string")
    def fold_spellings(spellings: pd.Series) -> pd.Series:
        return spellings.map(
            lambda spelling: fold_text(spelling.lower()), na_action="ignore"
        )

    return to_trimmed_text(fold_spellings(column(text)))
