"""Write, read and audit the yearly product export files.

An export has one CSV folder per year, with identifier columns up to ``taux`` followed by one column per heading. Very
wide years are split across additional folders (``2021~2`` and so on). All offices share these files, so ``_columns``
maps each office to its columns. If that table is missing, every office is assumed to have all columns for the year.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    from_json,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tamis.filesystem import exists, list_names
from tamis.functions.conditions import any_null
from tamis.functions.names import column, quoted
from tamis.functions.numbers import or_zero, to_numeric
from tamis.functions.text import is_numeric_text, null_if_missing
from tamis.operators import reshape
from tamis.operators.joins import join_lookup
from tamis.plans.products.sheets import (
    DESCRIPTIVE_COLUMNS,
    EXPORTED_COLUMNS,
    OFFICE_YEAR_KEY,
)
from tamis.plans.products.yearly import SHEET_PAIR_KEY, pairs_to_cells, column_names
from tamis.runtime import observe_metrics, run_concurrently
from tamis.sources.csv_files import read_csv_texts
from tamis.sources.delimited import write_csv
from tamis.sources.outputs import resolve_latest_path, publish_folder
from tamis.sources.tables import write_parquet

# Data types of the columns that identify a row's source, across all product exports.
_POSITION_TYPES = {
    "office_id": "bigint",
    "report_year": "int",
    "half": "string",
    **dict.fromkeys(
        [reshape.ROW_ID, "row_pos", "head_row", "tail_row", "head_pos", "tail_pos"],
        "bigint",
    ),
}
_OFFICE_COLUMNS_PATH = "_columns/by_office"


class TypedTable(NamedTuple):
    """An export folder with typed columns. ``counts`` returns the observed metrics once ``rows`` has been written."""

    rows: DataFrame
    n_headings: int
    counts: Callable[[], dict]


class _ExportFolder(NamedTuple):
    """Rows with identifier columns, plus raw ``texts`` and parsed ``numbers`` arrays aligned with ``headings``."""

    rows: DataFrame
    headings: list[str]


def write_export(pairs: DataFrame, headings: DataFrame, output: str) -> None:
    """Publish the ``join_sheets`` result with the headings from ``get_pair_headings``.

    Each pair is computed once and written directly to its output file.
    """
    spark = pairs.sparkSession
    names_by_year = reshape.collect_headings_by_partition(
        headings.withColumn("heading", explode_outer(column_names())), "report_year"
    )
    positions = [
        (year, name, index)
        for year in names_by_year
        for index, name in enumerate(names_by_year[year])
        if name
    ]
    column_positions = spark.createDataFrame(
        pa.table(
            list(zip(*positions)) or [[]] * 3,
            ["report_year", "column_name", "column_no"],
        ),
        "report_year int, column_name string, column_no int",
    )
    office_columns = headings.select(
        *OFFICE_YEAR_KEY, explode(array_distinct("headings")).alias("column_name")
    )
    office_columns = office_columns.join(
        column_positions, ["report_year", "column_name"]
    )
    tables = reshape.build_wide_tables(
        pairs_to_cells(pairs), "report_year", names_by_year
    )

    def write_tables(folder: str) -> None:
        writes = [
            partial(write_csv, table, f"{folder}/{name}")
            for name, table in tables.items()
        ]
        run_concurrently(
            spark,
            [
                *writes,
                partial(
                    write_parquet, office_columns, f"{folder}/{_OFFICE_COLUMNS_PATH}"
                ),
            ],
        )

    publish_folder(spark, output, write_tables)


def read_typed_tables(spark: SparkSession, export_path: str) -> dict[str, TypedTable]:
    """Read each export folder as a typed table, with string descriptive columns and numeric measure columns.

    The product code stays a string to preserve leading zeros, and a numeric copy is added as ``cip13_number``. The
    metrics are ``n_rows``, ``n_numbers`` and ``n_coerced`` (non-empty, non-numeric cells that were coerced to null).
    """

    def to_typed_table(df: DataFrame, headings: list[str]) -> TypedTable:
        n_numbers = size(array_compact("numbers"))
        cell_counts = {
            "n_numbers": n_numbers,
            "n_coerced": size(F.filter("texts", lambda text: text != "")) - n_numbers,
        }
        df = df.withColumns(cell_counts | {"cip13_number": to_numeric("cip13")}).drop(
            "texts"
        )
        df, get_metrics = observe_metrics(
            df,
            n_rows=count("*"),
            **{name: or_zero(F.sum(name)) for name in cell_counts},
        )
        return TypedTable(
            reshape.expand_array_to_columns(df.drop(*cell_counts), "numbers", headings),
            len(headings),
            get_metrics,
        )

    return {
        name: to_typed_table(*folder)
        for name, folder in _read_folders(spark, export_path).items()
    }


def read_pairs(spark: SparkSession, export_path: str) -> tuple[DataFrame, DataFrame]:
    """Read the output of ``write_export``.

    Returns the pairs, with the indices of their null measures in ``empty_columns``, and the office-to-column mapping.
    """

    def create_empty_df(names: list[str], extra_fields: str) -> DataFrame:
        fields = [f"{name} {_POSITION_TYPES.get(name, 'string')}" for name in names]
        return spark.createDataFrame([], ", ".join([*fields, extra_fields])).limit(0)

    pair_columns = [*SHEET_PAIR_KEY, *EXPORTED_COLUMNS]
    split_dfs = []
    complete_dfs = [create_empty_df(pair_columns, "filled array<int>")]
    header_dfs = [create_empty_df(OFFICE_YEAR_KEY, "column_no int, column_name string")]
    for name, (df, headings) in _read_folders(spark, export_path).items():
        offset = (int(name.partition("~")[2] or 1) - 1) * reshape.COLUMNS_PER_TABLE
        non_null_indices = transform(
            "numbers", lambda number, index: when(number.isNotNull(), index + offset)
        )
        indexed_df = df.withColumn("filled", array_compact(non_null_indices)).drop(
            "texts", "numbers"
        )
        (split_dfs if reshape.ROW_ID in df.columns else complete_dfs).append(indexed_df)
        # Pass the headings as one JSON literal, so thousands of them need only a single JVM call.
        exploded_headings = posexplode(
            from_json(lit(json.dumps(headings)), "array<string>")
        )
        header_df = (
            df.select(*OFFICE_YEAR_KEY)
            .distinct()
            .select("*", exploded_headings.alias("column_no", "column_name"))
        )
        header_dfs.append(header_df.withColumn("column_no", col("column_no") + offset))
    if split_dfs:
        grouped_by_row = reshape.union_by_name(split_dfs).groupBy(
            reshape.ROW_ID, *pair_columns
        )
        complete_dfs.append(
            grouped_by_row.agg(flatten(collect_list("filled")).alias("filled"))
        )

    mapping_path = f"{resolve_latest_path(spark, export_path)}/{_OFFICE_COLUMNS_PATH}"
    office_columns = (
        spark.read.parquet(mapping_path)
        if exists(spark, mapping_path)
        else reshape.union_by_name(header_dfs)
    )
    expected = office_columns.groupBy(*OFFICE_YEAR_KEY).agg(
        sort_array(collect_list("column_no")).alias("expected")
    )
    empty_columns = array_except(coalesce("expected", array()), "filled").alias(
        "empty_columns"
    )
    return (
        join_lookup(
            reshape.union_by_name(complete_dfs), expected, OFFICE_YEAR_KEY, "left"
        ).select(*pair_columns, empty_columns),
        office_columns,
    )


def filter_pairs_with_nulls(pairs: DataFrame) -> DataFrame:
    """Return the pairs from ``read_pairs`` with a null in any column expected for their office and year."""
    return pairs.filter(_has_missing_values())


def column_audit(pairs: DataFrame, office_columns: DataFrame) -> DataFrame:
    """Count nulls per office, year and column in the output of ``read_pairs``.

    Each row also has that office and year's counts of rows, columns, rows with missing values and non-numeric codes.
    """
    descriptive_null_counts = [
        struct(
            lit(name).alias("column_name"), count_if(col(name).isNull()).alias("n_null")
        )
        for name in EXPORTED_COLUMNS
    ]
    yearly_stats = pairs.groupBy(*OFFICE_YEAR_KEY).agg(
        array(*descriptive_null_counts).alias("descriptive"),
        count("*").alias("n_rows"),
        count_if(_has_missing_values()).alias("n_rows_with_gaps"),
        count_if(~is_numeric_text("cip13")).alias("n_non_numeric"),
    )
    column_key = [*OFFICE_YEAR_KEY, "column_no"]
    measure_null_counts = (
        pairs.withColumn("column_no", explode("empty_columns"))
        .groupBy(*column_key)
        .count()
    )
    measure_stats = (
        office_columns.join(measure_null_counts, column_key, "left")
        .groupBy(*OFFICE_YEAR_KEY)
        .agg(
            collect_list(struct("column_name", or_zero("count").alias("n_null"))).alias(
                "measure"
            )
        )
    )
    all_columns = concat("descriptive", coalesce("measure", array()))
    column_stats = yearly_stats.join(measure_stats, OFFICE_YEAR_KEY, "left").select(
        "*", posexplode(all_columns).alias("place", "column")
    )
    return column_stats.select(
        *OFFICE_YEAR_KEY,
        when(col("place") < len(EXPORTED_COLUMNS), "descriptive")
        .otherwise("measure")
        .alias("column_kind"),
        "column.*",
        "n_rows",
        size(all_columns).alias("n_columns"),
        "n_rows_with_gaps",
        "n_non_numeric",
    )


def _has_missing_values() -> Column:
    return any_null(EXPORTED_COLUMNS) | (size("empty_columns") > 0)


def _read_folders(spark: SparkSession, export_path: str) -> dict[str, _ExportFolder]:
    latest_path = resolve_latest_path(spark, export_path)

    def read_folder(name: str) -> _ExportFolder:
        raw_df = read_csv_texts(spark, f"{latest_path}/{name}")
        n_id_columns = raw_df.columns.index(DESCRIPTIVE_COLUMNS[-1]) + 1
        id_columns = raw_df.columns[:n_id_columns]
        headings = raw_df.columns[n_id_columns:]
        df = raw_df.select(
            *(
                null_if_missing(column(c))
                .cast(_POSITION_TYPES.get(c, "string"))
                .alias(c)
                for c in id_columns
            ),
            expr(f"array({', '.join(map(quoted, headings))})")
            .cast("array<string>")
            .alias("texts"),
        )
        numbers = transform("texts", lambda text: when(text != "", to_numeric(text)))
        return _ExportFolder(df.withColumn("numbers", numbers), headings)

    folder_names = [
        name
        for name in list_names(spark, latest_path)
        if not name.startswith(("_", "."))
    ]
    return dict(
        zip(
            folder_names,
            run_concurrently(
                spark, [partial(read_folder, name) for name in folder_names]
            ),
        )
    )
