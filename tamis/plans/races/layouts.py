"""Extract finishers from pages whose layout is not known in advance.

Three things that are hard-coded for the standard layout are inferred from each page instead:

* A row is a header if it names a time column and at least two other known columns. A page may have several
  headers, each of which applies to the rows up to the next one.
* Cells are read from table cell elements, including empty ones, so values do not shift. A row with missing or
  extra cells is realigned to the header using the highest-scoring alignment for the whole row.
* A row below a header is a result if it has a time or a bib, unless it is only a note that happens to contain one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    greatest,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)

from tamis.functions.accents import fold_accents
from tamis.functions.dates import duration_minutes
from tamis.functions.numbers import to_integer
from tamis.functions.text import ascii_lower, to_trimmed_text
from tamis.operators.columns import with_column_no_pushdown
from tamis.runtime import rebalance
from tamis.sources.html import with_table_rows

# Regex patterns for inferring a value's type. Order matters: the first match is used.
_VALUE_TYPE_PATTERNS = {
    "empty": "",
    "time": r"[-0-9]+:[-0-9:.,]+|(?i:DN[FS]|DSQ|abandon)",
    "number": "[0-9]+",
    "marked number": r"[0-9]+(?:\.[0-9]*|\p{L}{1,3})",
    "speed": "[0-9.,]+ ?km/h",
    "remark": "(?i:record|pb|dipl[oô]me)",
    "code": r"\p{Lu}[\p{Lu}0-9]{1,2}",
    "surname": r"[^0-9\p{Ll}]+",
    "full name": r"[^0-9\p{Ll}]{4,} [^0-9]+",
    "word": r"[^0-9\s]+",
    "words": "[^0-9]+",
}
_NUMERIC_VALUE_TYPES = ("number", "marked number")
_TEXT_VALUE_TYPES = ("code", "surname", "full name", "word", "words")


class _ColumnSpec(NamedTuple):
    """A known column's headings (in ``_normalize_heading`` form) and its usual and possible value types."""

    headings: tuple[str, ...]
    usual: tuple[str, ...]
    possible: tuple[str, ...] = ()


_COLUMN_SPECS = {
    "position": _ColumnSpec(("pos", "position"), ("number",), _NUMERIC_VALUE_TYPES),
    "classement": _ColumnSpec(
        ("class", "classement", "clt", "place", "rang", "rank"),
        ("number",),
        _NUMERIC_VALUE_TYPES,
    ),
    "nom": _ColumnSpec(
        ("nom", "surname", "last name"), ("surname",), _TEXT_VALUE_TYPES
    ),
    "prenom": _ColumnSpec(("prenom", "first name"), ("word",), _TEXT_VALUE_TYPES),
    "nom_prenom": _ColumnSpec(
        ("nom prenom", "nom et prenom", "coureur", "name", "runner"),
        ("full name",),
        _TEXT_VALUE_TYPES,
    ),
    "club": _ColumnSpec(
        ("club", "equipe", "team"), ("word", "words"), _TEXT_VALUE_TYPES
    ),
    "temps": _ColumnSpec(("temps", "chrono", "time"), ("time",)),
    "categ": _ColumnSpec(("categ", "categorie", "cat", "category"), ("code",)),
    "dossard": _ColumnSpec(("dossard", "doss", "dos", "bib"), _NUMERIC_VALUE_TYPES),
    "net time": _ColumnSpec(("temps reel", "temps net", "net time"), (), ("time",)),
    "town": _ColumnSpec(("ville", "commune", "town"), (), _TEXT_VALUE_TYPES),
    "count": _ColumnSpec(("age", "nombre", "tours", "laps"), (), ("number",)),
    "speed": _ColumnSpec(("vitesse", "speed"), ("speed",), _NUMERIC_VALUE_TYPES),
    "remark": _ColumnSpec(("extra", "remarque"), ("remark",), _TEXT_VALUE_TYPES),
}
_MIN_KNOWN_HEADINGS = 3
_MIN_CELLS = 3
# Alignment scores for a value whose type is usual, possible or invalid for its column, and for a skipped cell.
_USUAL = 3
_POSSIBLE = 2
_MISFIT = -4
_SURPLUS = -1


def _normalize_heading(heading: Column) -> Column:
    return trim(regexp_replace(ascii_lower(fold_accents(heading)), "[^a-z]+", " "))


def _infer_column_names(cells: Column) -> Column:
    """Map each cell to a known column name by its full text, falling back to its first word."""
    name_by_heading = {
        heading: name
        for name, spec in _COLUMN_SPECS.items()
        for heading in spec.headings
    }
    name_lookup = map_from_arrays(
        lit(list(name_by_heading)), lit(list(name_by_heading.values()))
    )
    normalized = transform(cells, _normalize_heading)
    return transform(
        normalized,
        lambda text: coalesce(
            name_lookup[text], name_lookup[substring_index(text, " ", 1)]
        ),
    )


def _is_header(cells: Column) -> Column:
    has_numbers = exists(cells, lambda text: text.rlike(r"\A[0-9]"))
    known_columns = array_compact(_infer_column_names(cells))
    return (
        ~has_numbers
        & array_contains(known_columns, "temps")
        & (size(known_columns) >= _MIN_KNOWN_HEADINGS)
    )


def _infer_value_type(value: Column) -> Column:
    matches = [
        when(value.rlike(rf"\A(?:{pattern})\z"), value_type)
        for value_type, pattern in _VALUE_TYPE_PATTERNS.items()
    ]
    return coalesce(*matches, lit("other"))


def _match_score(name: Column, shape: Column) -> Column:
    """Score value type ``shape`` against column ``name``. Unknown columns and empty cells match anything."""
    scores = {
        f"{column}:{value_type}": score
        for column, spec in _COLUMN_SPECS.items()
        for value_types, score in ((spec.possible, _POSSIBLE), (spec.usual, _USUAL))
        for value_type in value_types
    }
    spec_score = map_from_arrays(lit(list(scores)), lit(list(scores.values())))[
        concat(name, lit(":"), shape)
    ]
    return coalesce(
        spec_score, when(name.isNull() | (shape == "empty"), 1), lit(_MISFIT)
    )


def _align_cells_to_columns(column_names: Column, value_types: Column) -> Column:
    """Return the index of the cell assigned to each column, or -1 if it has none.

    Uses dynamic-programming sequence alignment: column by column, it keeps the best alignment for each number of
    consumed cells. A column stays empty, takes the next cell, or skips one extra cell and takes the following one.
    Ties are broken by filling earlier columns first.
    """
    n_cells = size(value_types)

    def make_state(score: Column, cell_indexes: Column) -> Column:
        return struct(score.alias("points"), cell_indexes.alias("picks"))

    def advance_states(states: Column, name: Column) -> Column:
        def select_best_state(state: Column, n_consumed: Column) -> Column:
            def assign_cell(previous: Column, skip_score: int) -> Column:
                score = (
                    previous["points"]
                    + skip_score
                    + _match_score(name, get(value_types, n_consumed - 1))
                )
                return when(
                    previous.isNotNull(),
                    make_state(score, array_append(previous["picks"], n_consumed - 1)),
                )

            unassigned = when(
                state.isNotNull(),
                make_state(state["points"], array_append(state["picks"], -1)),
            )
            return greatest(
                unassigned,
                assign_cell(get(states, n_consumed - 1), 0),
                assign_cell(get(states, n_consumed - 2), _SURPLUS),
            )

        return transform(states, select_best_state)

    def select_best_alignment(states: Column) -> Column:
        final_states = transform(
            states,
            lambda state, n_consumed: make_state(
                state["points"] + _SURPLUS * (n_cells - n_consumed), state["picks"]
            ),
        )
        return array_max(final_states)["picks"]

    empty_state = make_state(lit(0), array().cast("array<int>"))
    initial_states = transform(
        sequence(lit(0), n_cells), lambda n_consumed: when(n_consumed == 0, empty_state)
    )
    return aggregate(
        column_names, initial_states, advance_states, select_best_alignment
    )


def _flatten_html_tables(html: str) -> Column:
    """Insert end tags so each row and cell closes the previous one, despite omitted tags or nested layout tables."""
    cells_closed = regexp_replace(
        html, r"(?i)<(?<!</t[dh]><)(?=t[dh][\s>])", "</td></th><"
    )
    return regexp_replace(cells_closed, r"(?i)<(?=tr[\s>])", "</tr><")


def find_headers(pages: DataFrame) -> DataFrame:
    """Parse each page into ``rows`` of trimmed cells, with the positions of its header rows in ``headers``."""
    flattened_pages = pages.select(
        "page_id", "race_id", _flatten_html_tables("html").alias("html")
    )
    parsed_pages = with_table_rows(flattened_pages, "html", cell_tags=("td", "th"))
    trimmed_pages = parsed_pages.withColumn(
        "rows", transform("rows", lambda cells: transform(cells, to_trimmed_text))
    )
    header_positions = array_compact(
        transform("rows", lambda cells, index: when(_is_header(cells), index))
    )
    return trimmed_pages.withColumn("headers", header_positions)


def _assign_headers_to_rows(parsed_pages: DataFrame) -> DataFrame:
    """Explode the rows below each header, with that header's position and column ``names``.

    The result is rebalanced so that a long page is spread across partitions.
    """
    header_row = col("header_row")
    section_end = coalesce(get("headers", col("section") + 1), size("rows"))
    return rebalance(
        parsed_pages.select("*", posexplode("headers").alias("section", "header_row"))
        .withColumn("names", _infer_column_names(get("rows", header_row)))
        .select(
            "*",
            posexplode(
                F.slice("rows", header_row + 2, section_end - header_row - 1)
            ).alias("offset", "cells"),
        )
        .drop("rows", "headers", "section")
    )


def extract_results_any_layout(parsed_pages: DataFrame) -> DataFrame:
    """Extract finishers from ``find_headers`` output, with each row's ``header_row`` and a ``realigned`` flag.

    If a header has only a surname column, ``Club`` is assumed to hold the given name, as on the timing site.
    """
    column_names = col("names")
    value_types = col("shapes")
    n_cells = size("cells")
    is_aligned = (n_cells == size(column_names)) & (
        array_min(zip_with(column_names, value_types, _match_score)) > _MISFIT
    )
    has_remark = array_contains(value_types, "remark")
    needs_realignment = (n_cells != size(column_names)) | (has_remark & ~is_aligned)
    typed_rows = _assign_headers_to_rows(parsed_pages).withColumn(
        "shapes", transform("cells", _infer_value_type)
    )
    aligned_cells = transform(
        _align_cells_to_columns(column_names, value_types),
        lambda index: get("cells", index),
    )
    layout = struct(
        needs_realignment.alias("realigned"),
        when(needs_realignment, aligned_cells).otherwise(col("cells")).alias("cells"),
    )
    rows = with_column_no_pushdown(typed_rows, "layout", layout)

    def get_cell(*candidate_names: str) -> Column:
        position = coalesce(
            *(
                nullif(array_position(column_names, name), lit(0))
                for name in candidate_names
            )
        )
        return nullif(get("layout.cells", position.cast("int") - 1), lit(""))

    combined_name = when(
        array_contains(column_names, "nom"),
        concat_ws(" ", get_cell("nom"), get_cell("prenom", "club")),
    )
    has_time = _infer_value_type(get_cell("temps")) == "time"
    has_bib = _infer_value_type(get_cell("dossard")).isin(*_NUMERIC_VALUE_TYPES)
    has_runner = _infer_value_type(get_cell("nom_prenom", "nom")).isin(
        "surname", "full name"
    )
    # A number or time alone is not enough: footers such as "Page | 1" or "Temps limite | 2:30:00" also contain one.
    is_result = (has_time & (has_runner | (n_cells >= _MIN_CELLS))) | (
        has_bib & (has_runner | ~col("realigned"))
    )
    return (
        rows.withColumn("realigned", col("layout.realigned"))
        .filter(is_result)
        .select(
            "page_id",
            (col("header_row") + col("offset") + 1).cast("bigint").alias("row_pos"),
            "race_id",
            col("header_row").cast("bigint"),
            get_cell("classement", "position").alias("classement"),
            coalesce(get_cell("nom_prenom"), combined_name).alias("nom_prenom"),
            get_cell("temps").alias("temps"),
            get_cell("categ").alias("categ"),
            to_integer(get_cell("dossard")).alias("dossard"),
            duration_minutes(get_cell("temps")).alias("temps_min"),
            "realigned",
        )
    )
