"""Select and decode the half-year workbooks.

Deliveries are a table of ``workbook_id, office_id, file_name, received_at, xlsx``, or a directory read into that schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    desc,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from tamis.filesystem import qualify_path
from tamis.functions.conditions import null_safe_not_equal
from tamis.operators.ordering import get_latest_per_key, top_k_per_group
from tamis.operators.reshape import union_by_name
from tamis.plans.reimbursement import HALVES, LEVELS, YEARS
from tamis.sources.xlsx import find_decoding_errors, read_xlsx_files, decode_sheet_rows

PRODUCT_SHEET = "cip13"
SHEET_TEMPLATE = "{year}_{kind}_100_non_100"
BANNER_ROWS = 5
HEADER_ROW = BANNER_ROWS + 1
FILE_KEY = ["office_id", "file_name"]
RECENCY_COLUMNS = ["received_at", "workbook_id"]
# Sheet statuses, ordered by the last read stage reached: no file, file found, sheet list read, sheet found, sheet
# fully read.
_STATUSES = ["no_file", "unreadable", "no_sheet", "unreadable", "ok"]


@dataclass(frozen=True)
class SheetSelection:
    """The sheet ``kinds`` a job reads from each year's ``{year}_head.xlsx`` and ``{year}_tail.xlsx``."""

    kinds: Sequence[str] = (*LEVELS, PRODUCT_SHEET)
    years: Sequence[int] = YEARS
    template: str = SHEET_TEMPLATE

    def wants_file(self) -> Column:
        """Return a predicate that is true when ``file_name`` is one of the selected workbooks."""
        return col("file_name").isin(
            [f"{year}_{half}.xlsx" for year in self.years for half in HALVES]
        )

    def sheet_names(self) -> Column:
        """Return an array of the sheet names for the row's ``report_year``, in the order of ``kinds``."""
        names_by_year = {
            year: [self.template.format(year=year, kind=kind) for kind in self.kinds]
            for year in self.years
        }
        return coalesce(
            *(
                when(col("report_year") == year, lit(names))
                for year, names in names_by_year.items()
            )
        )


def read_deliveries(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read deliveries from a directory of XLSX files. A DataFrame source is returned unchanged.

    The directory has one subdirectory per office, named by office ID. Top-level files are assigned to office 0.
    """
    if isinstance(source, DataFrame):
        return source
    files = read_xlsx_files(spark, source)
    relative_path = substr("path", lit(len(qualify_path(spark, source)) + 2))
    office_id = coalesce(
        when(~relative_path.contains("/"), 0),
        regexp_extract(relative_path, r"\A([0-9]+)/", 1).try_cast("bigint"),
        raise_error(concat(lit("Not in a numbered office folder: "), "path")),
    )
    return files.select(
        xxhash64("path").alias("workbook_id"),
        office_id.alias("office_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").alias("xlsx"),
    )


def decode_sheets(deliveries: DataFrame, selection: SheetSelection) -> DataFrame:
    """Run ``decode_sheet_rows`` on the selected sheets, adding ``report_year``, ``half`` and ``sheet_kind``."""
    files = deliveries.filter(selection.wants_file()).select(
        "workbook_id",
        "office_id",
        "received_at",
        substring_index("file_name", "_", 1).try_cast("int").alias("report_year"),
        regexp_extract("file_name", r"_(\w+)\.xlsx", 1).alias("half"),
        "xlsx",
    )
    sheet_names = selection.sheet_names()
    sheet_kind = get(
        lit(list(selection.kinds)),
        array_position(sheet_names, col("sheet_name")).cast("int") - 1,
    )
    return (
        decode_sheet_rows(files, "xlsx", HEADER_ROW, sheet_names)
        .withColumn("sheet_kind", sheet_kind)
        .drop("sheet_name")
    )


def decode_latest_sheets(deliveries: DataFrame, selection: SheetSelection) -> DataFrame:
    """Run ``decode_sheets`` on the latest delivery per office and file. Superseded deliveries are never opened."""
    selected = deliveries.filter(selection.wants_file())
    latest = get_latest_per_key(
        selected.select(*FILE_KEY, *RECENCY_COLUMNS), FILE_KEY, RECENCY_COLUMNS
    )
    return decode_sheets(selected.join(latest, "workbook_id", "left_semi"), selection)


def pair_status(
    deliveries: DataFrame, sheets: DataFrame, selection: SheetSelection
) -> DataFrame:
    """Report each half's status and data row count, and whether both are readable, per office, year and sheet kind."""
    exploded_kinds = explode(lit(list(selection.kinds)))
    expected = (
        deliveries.select("office_id")
        .distinct()
        .withColumn("report_year", explode(lit(list(selection.years))))
        .withColumn("sheet_kind", exploded_kinds)
    )
    # A file-level row sets the status for all sheet kinds; sheet-level rows take precedence over it.
    is_file_row = col("sheet_kind").isNull()
    actual = sheets.select(
        "office_id",
        "report_year",
        explode(
            when(is_file_row, lit(list(selection.kinds))).otherwise(array("sheet_kind"))
        ).alias("sheet_kind"),
        "half",
        "row_no",
        (when(is_file_row, 2).otherwise(4) + col("error").isNull().cast("int")).alias(
            "known"
        ),
    )

    def max_for_half(half: str, col_name: str) -> Column:
        return F.max(when(col("half") == half, col(col_name)))

    statuses = [
        element_at(lit(_STATUSES), coalesce(max_for_half(half, "known"), lit(1))).alias(
            f"{half}_status"
        )
        for half in HALVES
    ]
    row_counts = [
        (max_for_half(half, "row_no") - HEADER_ROW).alias(f"{half}_rows")
        for half in HALVES
    ]
    report = (
        union_by_name([expected, actual])
        .groupBy("office_id", "report_year", "sheet_kind")
        .agg(*statuses, *row_counts)
    )
    return report.withColumn(
        "usable", (col("head_status") == "ok") & (col("tail_status") == "ok")
    )


def decode_all_sheets(deliveries: DataFrame) -> DataFrame:
    """Run ``decode_sheet_rows`` on every sheet of every delivery, regardless of name or recency."""
    return decode_sheet_rows(
        deliveries.select("workbook_id", *FILE_KEY, "xlsx"), "xlsx", HEADER_ROW
    )


def unreadable_workbooks(sheets: DataFrame) -> DataFrame:
    """Return one ``error`` row per unreadable file or corrupt sheet in the output of ``decode_all_sheets``."""
    return sheets.filter(col("error").isNotNull()).select(
        "workbook_id", *FILE_KEY, "error"
    )


def find_read_errors(deliveries: DataFrame) -> DataFrame:
    """Return the same errors as ``unreadable_workbooks``, for jobs that do not need the cell values."""
    return unreadable_workbooks(
        find_decoding_errors(
            deliveries.select("workbook_id", *FILE_KEY, "xlsx"), "xlsx"
        )
    )


def explode_sheet_cells(
    sheets: DataFrame, ids: Sequence[str] = ("workbook_id",)
) -> DataFrame:
    """Explode ``decode_all_sheets`` output to one row per non-empty cell below the header, with zero-based positions."""
    cells = sheets.filter(col("row_no") > HEADER_ROW).select(
        *ids,
        "sheet_name",
        (col("row_no") - HEADER_ROW - 1).alias("row_pos"),
        posexplode(arrays_zip("headings", "texts", "numbers")).alias("col_pos", "cell"),
    )
    cell_fields = {
        "heading": "cell.headings",
        "text_value": "cell.texts",
        "number_value": "cell.numbers",
    }
    flattened = cells.withColumns(
        {name: col(field) for name, field in cell_fields.items()}
    ).drop("cell")
    return flattened.dropna(how="all", subset=["text_value", "number_value"])


def diff_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the cells that differ between each file's two latest deliveries. Unreadable deliveries count as empty.

    Only files that were delivered more than once are opened.
    """
    latest_two = top_k_per_group(
        deliveries.select(*FILE_KEY, *RECENCY_COLUMNS),
        FILE_KEY,
        list(map(desc, RECENCY_COLUMNS)),
        2,
        "age",
    )
    redelivered = latest_two.withColumn(
        "n", count("*").over(Window.partitionBy(*FILE_KEY))
    ).filter(col("n") == 2)
    files = deliveries.join(
        redelivered.select("workbook_id", "age"), "workbook_id"
    ).select(*FILE_KEY, "age", "xlsx")
    cells = explode_sheet_cells(
        decode_sheet_rows(files, "xlsx", HEADER_ROW), ids=[*FILE_KEY, "age"]
    )
    cell_struct = struct(
        "heading", col("text_value").alias("text"), col("number_value").alias("number")
    )
    version_ranks = {"old": 2, "new": 1}
    pivoted = cells.groupBy(*FILE_KEY, "sheet_name", "row_pos", "col_pos").agg(
        *(
            F.max(when(col("age") == rank, cell_struct)).alias(version)
            for version, rank in version_ranks.items()
        )
    )
    diff_cols = {
        f"{version}_{field}": col(version)[field]
        for version in version_ranks
        for field in ("heading", "text", "number")
    }
    return (
        pivoted.filter(null_safe_not_equal("old", "new"))
        .withColumns(diff_cols)
        .drop(*version_ranks)
    )
