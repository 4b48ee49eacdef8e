"""Schema and CSV I/O for *export lines*, which the monthly job writes and the audits read.

An export file holds one office's monthly table at one ATC level, in the ``first`` edition or the later ``bis``.
``line_id`` is unique and defines the row order within a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    format_string,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nullif,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tamis.functions.conditions import any_null
from tamis.functions.text import null_if_missing
from tamis.operators.columns import map_text_columns
from tamis.operators.ordering import with_row_number
from tamis.operators.reshape import expand_array_to_columns
from tamis.plans.reimbursement import LEVELS, MEASURES
from tamis.runtime import materialize
from tamis.sources.csv_files import (
    parse_partition_columns,
    assert_matches_header,
    validate_indexed_files,
    with_fields,
)
from tamis.sources.csv_index import DEFAULT_ENCODING, Encodings, index_csv
from tamis.sources.delimited import is_written_csv, read_written_csv, write_csv
from tamis.sources.folders import list_folder
from tamis.sources.outputs import (
    Writer,
    resolve_latest_path,
    publish_csv,
    publish_parts,
)

EDITIONS = ("first", "bis")
FILE_KEY = ["office_id", "edition", "atc_level"]
DATA_COLUMNS = [
    "code_atc",
    "libelle_atc",
    "taux",
    "month_start",
    "base",
    "montant",
    "boites",
]
LINE_COLUMNS = ["line_id", *FILE_KEY, *DATA_COLUMNS]
# Business key of a monthly figure across editions. The label is descriptive, so it is not part of the key.
FIGURE_KEY = ["office_id", "atc_level", "code_atc", "taux", "month_start"]
LINE_SCHEMA = (
    "line_id bigint, office_id bigint, edition string, atc_level string, code_atc string, libelle_atc string, "
    "taux string, month_start date, base decimal(20,2), montant decimal(20,2), boites decimal(20,2)"
)


def filter_by_edition(
    lines: DataFrame, edition: str, level: str | None = None
) -> DataFrame:
    """Filter lines to one edition and, optionally, one ATC level."""
    edition_lines = lines.filter(col("edition") == edition)
    return (
        edition_lines
        if level is None
        else edition_lines.filter(col("atc_level") == level)
    )


def write_exports(lines: DataFrame, output_path: str, table: str | None = None) -> None:
    """Publish the lines as CSV partitioned by level, replacing any previous run, and register ``table`` if given."""
    publish_csv(lines.select(*LINE_COLUMNS), output_path, ["atc_level"], table)


def get_level_headings(level: str) -> dict[str, str]:
    """Map data columns to their headers in a *level file*, the format analysts use to exchange one level's lines."""
    headers = [
        f"Code_{level.upper()}",
        f"Libelle_{level.upper()}",
        "Taux_de_remboursement",
        "date",
        *MEASURES.values(),
    ]
    return dict(zip(DATA_COLUMNS, headers))


def write_level_files(
    lines: DataFrame, output_path: str, writer: Writer = write_csv
) -> None:
    """Publish the lines of all offices as one directory of level files per level, replacing any previous run."""
    lines_by_level = {
        level: lines.filter(col("atc_level") == level)
        .select(*DATA_COLUMNS)
        .withColumnsRenamed(get_level_headings(level))
        for level in LEVELS
    }
    publish_parts(lines.sparkSession, lines_by_level, output_path, writer)


def read_export_files(
    spark: SparkSession,
    source: str,
    edition: str = "first",
    encodings: Encodings = DEFAULT_ENCODING,
) -> DataFrame:
    """Read CSV exports or level files into typed lines, each with its ``path`` and ``record_no``.

    Each file is parsed using its own header. The level comes from a column, the partition directory or the header
    names, and the edition defaults to ``edition``. ``line_id`` and ``office_id`` are null if the file lacks them.
    A corrupt or badly encoded file, a missing data column or a value of the wrong type fails the job.
    """
    index = index_csv(
        list_folder(spark, resolve_latest_path(spark, source)), ",", encodings
    )
    header = col("header")
    validate_indexed_files(index)

    def find_column_index(col_name: str) -> Column:
        aliases = dict.fromkeys(
            [
                col_name,
                *(
                    get_level_headings(level).get(col_name, col_name)
                    for level in LEVELS
                ),
            ]
        )
        return (
            coalesce(
                *(nullif(array_position(header, alias), lit(0)) for alias in aliases)
            ).cast("int")
            - 1
        )

    level_from_path = map_from_entries(parse_partition_columns())["atc_level"]
    levels_from_header = [
        when(array_contains(header, get_level_headings(level)["code_atc"]), level)
        for level in LEVELS
    ]
    missing_columns_error = raise_error(
        format_string("%s lacks some of the columns of an export.", "path")
    )
    file_layouts = index.loaded.withColumns(
        {
            "positions": when(
                any_null(map(find_column_index, DATA_COLUMNS)), missing_columns_error
            ).otherwise(array(*map(find_column_index, LINE_COLUMNS))),
            "level": coalesce(level_from_path, *levels_from_header),
            "width": size(header),
        }
    )
    values = transform("positions", lambda pos: null_if_missing(get("fields", pos)))
    records = with_fields(index.records(file_layouts.drop("header")), ",")
    records = assert_matches_header(records, size("fields") == col("width")).withColumn(
        "values", values
    )
    raw_lines = expand_array_to_columns(
        records.select("path", "record_no", "level", "values"), "values", LINE_COLUMNS
    )
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(LINE_SCHEMA)
    }
    defaults = {
        "edition": coalesce("edition", lit(edition)),
        "atc_level": coalesce("atc_level", "level"),
    }
    return raw_lines.withColumns(casts | defaults).drop("level")


def read_exports(
    spark: SparkSession, source: str | DataFrame, edition: str = "first"
) -> DataFrame:
    """Read export lines from CSV files, or return ``source`` unchanged if it is already a DataFrame.

    Output of ``write_exports`` or the monthly job is read with Spark's CSV reader and its known schema; anything
    else falls back to ``read_export_files``. If any ``line_id`` is missing, all lines are renumbered in file order.
    """
    if isinstance(source, DataFrame):
        return source
    latest_path = resolve_latest_path(spark, source)
    scan = (
        read_written_csv(spark, latest_path)
        if is_written_csv(spark, latest_path)
        else None
    )
    if scan is not None and set(scan.columns) == set(LINE_COLUMNS):
        return map_text_columns(scan, null_if_missing).select(*LINE_COLUMNS)
    if scan is not None and set(scan.columns) == {
        "office_id",
        "atc_level",
        *DATA_COLUMNS,
    }:
        location_cols = {
            "path": col("_metadata.file_path"),
            "record_no": monotonically_increasing_id(),
        }
        lines = materialize(
            map_text_columns(
                scan.withColumns(location_cols | {"edition": lit(edition)}),
                null_if_missing,
            )
        )
    else:
        lines = materialize(read_export_files(spark, source, edition))
    if (
        "line_id" not in lines.columns
        or not lines.filter(col("line_id").isNull()).isEmpty()
    ):
        lines = with_row_number(
            lines.drop("line_id"), ["path", "record_no"], name="line_id"
        )
    return lines.select(*LINE_COLUMNS)
