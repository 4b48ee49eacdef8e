"""Shared helpers for the reimbursement jobs: ATC drug class levels and sheet heading parsing.

Each office reports a year as two workbooks, the *head* (January to June) and the *tail* (July to December). A sheet
has one column per measure and month, with a heading such as ``Montant remboursé 2021-01``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tamis.functions.dates import MONTH_PATTERN, parse_year_month
from tamis.functions.names import ColumnOrName, column
from tamis.functions.numbers import to_numeric
from tamis.functions.text import underscored
from tamis.operators.columns import map_columns
from tamis.operators.reshape import cell, melt_with_labels

YEARS = (2021, 2022, 2023, 2024)
HALVES = ("head", "tail")
# Code length at each level of the ATC drug classification. A code's prefixes are its parent codes.
CODE_LENGTHS = {"atc2": 3, "atc3": 4, "atc4": 5, "atc5": 7}
LEVELS = tuple(CODE_LENGTHS)
# Heading prefix for each measure (reimbursement base, amount reimbursed, number of boxes).
MEASURES = {
    "base": "Base_de_remboursement",
    "montant": "Montant_remboursé",
    "boites": "Nombre_de_boites_remboursées",
}


def validate_levels(levels: Iterable[str]) -> list[str]:
    """Lowercase and deduplicate ``levels``. Raise ``ValueError`` if any is unknown or none is given."""
    names = list(dict.fromkeys(level.lower() for level in levels))
    unknown = [name for name in names if name not in CODE_LENGTHS]
    if unknown or not names:
        raise ValueError(f"Levels must be among {', '.join(LEVELS)}, not {unknown}.")
    return names


def code_length(level: ColumnOrName = "atc_level") -> Column:
    """Return the ATC code length for ``level``."""
    return coalesce(
        *(when(column(level) == name, length) for name, length in CODE_LENGTHS.items())
    )


def parse_heading_measure(heading: ColumnOrName) -> Column:
    """Return the ``MEASURES`` prefix that matches the heading, treating spaces as underscores, or null if none does."""
    normalized_heading = underscored(heading)
    first_prefix, *other_prefixes = MEASURES.values()
    measure = when(normalized_heading.startswith(first_prefix), first_prefix)
    for prefix in other_prefixes:
        measure = measure.when(normalized_heading.startswith(prefix), prefix)
    return measure


def parse_heading_month(heading: ColumnOrName, suffix: str = "") -> Column:
    """Parse the month from a heading ending in a valid ``20YY-MM`` plus the ``suffix`` regex, or return null."""
    return parse_year_month(heading, rf"(20[0-9]{{2}}-{MONTH_PATTERN}){suffix}\z")


def is_monthly_heading(heading: ColumnOrName, measure: str) -> Column:
    """Check whether a raw heading names a monthly column for ``measure``, a key of ``MEASURES``."""
    return (
        column(heading).startswith(MEASURES[measure].replace("_", " "))
        & parse_heading_month(heading).isNotNull()
    )


def with_underscored_headings(df: DataFrame) -> DataFrame:
    """Replace spaces with underscores in each heading of the ``cells`` array."""
    return df.withColumn(
        "cells", transform("cells", lambda c: cell(underscored(c["heading"]), c["val"]))
    )


def melt_monthly(wide: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Melt a table with real measure columns to ``ids, nom_colonne, month_start, measure_name, valeur``.

    Each heading is a constant, so it is decoded once while planning and not for every row.
    """
    value_cols = [name for name in wide.columns if name not in ids]
    labels = {
        name: {
            "nom_colonne": heading,
            "month_start": parse_heading_month(heading),
            "measure_name": parse_heading_measure(heading),
        }
        for name, heading in zip(value_cols, map(lit, value_cols))
    }
    numeric_df = map_columns(
        wide, value_cols, lambda value: to_numeric(value.cast("string"))
    )
    return melt_with_labels(numeric_df, ids, labels, "valeur")


def split_halves(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into its head (January to June) and tail (July to December) rows."""
    return df.filter(col("half") == "head"), df.filter(col("half") == "tail")


def paired_cells(pairs_df: DataFrame) -> DataFrame:
    """Explode ``cells`` and ``cells_tail`` to one row per cell, with ``half``, ``cell_no``, ``heading`` and ``val``."""
    passthrough_cols = [
        name for name in pairs_df.columns if name not in ("half", "cells", "cells_tail")
    ]
    index, n_head = col("index"), col("n_head")
    exploded_df = pairs_df.withColumn("n_head", size("cells")).select(
        *passthrough_cols,
        "n_head",
        posexplode(concat("cells", "cells_tail")).alias("index", "cell"),
    )
    return exploded_df.select(
        *passthrough_cols,
        when(index < n_head, "head").otherwise("tail").alias("half"),
        when(index < n_head, index).otherwise(index - n_head).alias("cell_no"),
        "cell.*",
    )
