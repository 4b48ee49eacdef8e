"""Column-level DataFrame operators. None of them shuffles the input rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, every, explode, regexp_replace, struct, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from tamis.functions.accents import fold_text
from tamis.functions.names import column, columns
from tamis.functions.numbers import (
    BIGINT_PATTERN,
    comma_to_numeric,
    round_half_even,
    to_numeric,
)
from tamis.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def get_column_names_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns that match any of ``types``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def map_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to the named columns in a single projection."""
    return df.withColumns({name: transform(column(name)) for name in names})


def map_text_columns(df: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply ``transform`` to every string column."""
    return map_columns(df, get_column_names_by_type(df, StringType), transform)


def infer_numeric_columns(
    df: DataFrame, decimal: str = ".", as_text: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns whose values are all numeric to bigint or double, inferring the types in one full scan.

    Columns with leading zeros, such as ``007``, are treated as codes and remain strings, as do those in ``as_text``.
    """
    to_double = {".": to_numeric, ",": comma_to_numeric}[decimal]
    names = [
        name for name in get_column_names_by_type(df, StringType) if name not in as_text
    ]

    def build_type_checks(text: Column) -> Column:
        is_numeric = when(
            text.isNotNull(), to_double(text).isNotNull() & ~text.rlike(r"\A0[0-9]")
        )
        return struct(every(text.rlike(BIGINT_PATTERN)), every(is_numeric))

    type_flags = (
        dict(zip(names, df.agg(*map(build_type_checks, columns(names))).first()))
        if names
        else {}
    )
    bigint_cols = [
        name
        for name, (is_integer, is_numeric) in type_flags.items()
        if is_numeric and is_integer
    ]
    double_cols = [
        name
        for name, (is_integer, is_numeric) in type_flags.items()
        if is_numeric and not is_integer
    ]
    return map_columns(
        map_columns(df, bigint_cols, lambda text: text.cast("bigint")),
        double_cols,
        to_double,
    )


def replace_in_strings(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace all matches of a regular expression in every string column."""
    return map_text_columns(df, lambda text: regexp_replace(text, pattern, replacement))


def round_numeric(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Round every floating-point column with ``round_half_even``."""
    return map_columns(
        df,
        get_column_names_by_type(df, DoubleType, FloatType),
        lambda value: round_half_even(value, decimals),
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block pushdown of downstream filters on it.

    Catalyst would otherwise inline the expression into the filter and evaluate it twice. It does not inline generators.
    """
    return df.withColumn(name, explode(array(expr)))


def with_weighted_sum(
    df: DataFrame, terms: Mapping[str, tuple[str, float]], total: str
) -> DataFrame:
    """Add a weighted column for each ``(source column, weight)`` term, plus their sum, which is null if any term is."""
    weighted_terms = {
        name: column(source) * weight for name, (source, weight) in terms.items()
    }
    first_term, *other_terms = weighted_terms.values()
    return df.withColumns({**weighted_terms, total: sum(other_terms, first_term)})


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make ``names`` unique by appending ``~2``, ``~3``, etc. to duplicates, ignoring case as Spark does."""
    seen = {"", *(name.lower() for name in taken)}
    unique_names = []
    for name in names:
        candidate, occurrence = name, 1
        while candidate.lower() in seen:
            occurrence += 1
            candidate = f"{name}~{occurrence}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}.")
    return df.toDF(*names)


def normalize_column_names(
    df: DataFrame, characters: str = " ", fold: bool = False
) -> DataFrame:
    """Replace each of ``characters`` in the column names with an underscore. If ``fold`` is set, also strip accents."""
    translation_table = str.maketrans(dict.fromkeys(characters, "_"))
    return _rename_columns(
        df,
        [
            (fold_text(name) if fold else name).translate(translation_table)
            for name in df.columns
        ],
    )


def strip_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Remove ``suffix``, such as one added by a join, from the column names that end with it."""
    return _rename_columns(df, [name.removesuffix(suffix) for name in df.columns])


def drop_columns(
    df: DataFrame, names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Drop the named columns. Missing columns raise ``KeyError`` if ``strict`` is set and are ignored otherwise."""
    missing_cols = [name for name in names if name not in df.columns]
    if strict and missing_cols:
        raise KeyError(f"No such columns: {missing_cols}")
    return df.select(*columns(name for name in df.columns if name not in names))


def select_columns_by_position(
    df: DataFrame, start: int | None = None, stop: int | None = None
) -> DataFrame:
    """Select the columns from position ``start`` (inclusive) to ``stop`` (exclusive)."""
    return df.select(*columns(df.columns[start:stop]))


def move_column(df: DataFrame, name: str, position: int) -> DataFrame:
    """Move a column to the zero-based ``position``."""
    names = [other for other in df.columns if other != name]
    names.insert(position, name)
    return df.select(*columns(names))
