"""Extract result rows from fetched pages that use the timing site's standard layout.

The pages table has columns ``page_id, race_id, url, fetched_at, html``. Cells are ``span`` elements in ``tr`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from tamis.functions.text import compact_cells
from tamis.operators.ordering import get_latest_per_key
from tamis.sources.folders import BAD_ENCODING, SKIPPED, FolderListing, list_folder
from tamis.sources.html import with_saved_html, with_table_rows
from tamis.sources.outputs import resolve_latest_path, read_published

# Row indexes are zero-based: five banner rows, the header, then up to 85 results.
HEADER_ROW = 5
LAST_RESULT_ROW = 90
# Maps each scraped column name to its heading on the page.
HEADINGS = {
    "classement": "Class.",
    "nom": "Nom",
    "club": "Club",
    "temps": "Temps",
    "categ": "Categ.",
    "dossard": "Dossard",
}
PAGE_COLUMNS = ["page_id", "race_id", "url"]
FETCH_COLUMNS = [*PAGE_COLUMNS, "fetched_at"]
ABSENT = "absent"

_SAVED_PAGES_GLOB = "*.htm*"


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from HTML files in any charset (one subfolder per race), falling back to a Parquet table.

    A page that cannot be decoded fails the job; use ``load_saved_pages`` to report it and continue instead.
    """
    listing = list_folder(spark, resolve_latest_path(spark, folder), _SAVED_PAGES_GLOB)
    if not listing.n_files:
        return read_published(spark, folder)
    load_error = raise_error(concat_ws(": ", "path", "problem"))
    return with_saved_html(listing.files.filter(isnull("passed_over")), listing).select(
        xxhash64("path").alias("page_id"),
        xxhash64(regexp_replace("path", "/[^/]*$", "")).alias("race_id"),
        col("path").alias("url"),
        col("modified_at").alias("fetched_at"),
        when(isnull("problem"), col("html")).otherwise(load_error).alias("html"),
    )


def load_saved_pages(fetches: DataFrame, folder: FolderListing) -> DataFrame:
    """Load ``html`` and ``charset`` for each fetch from ``{page_id}.html``, recording any error in ``problem``.

    Fetches are joined to the file listing by name before any file is read, so page content is never shuffled.
    """
    fetches_with_paths = fetches.select(*FETCH_COLUMNS, _file_name()).join(
        folder.files.select("file_name", "path"), "file_name", "left"
    )
    problem = when(isnull("path"), "there is no such file").otherwise(col("problem"))
    return with_saved_html(fetches_with_paths, folder).select(
        *FETCH_COLUMNS, "html", "charset", problem.alias("problem")
    )


def unloaded_files(pages: DataFrame, folder: FolderListing) -> DataFrame:
    """Return a ``status`` and ``reason`` for each ``load_saved_pages`` failure and each file with no matching fetch."""
    status = when(isnull("charset"), ABSENT).otherwise(BAD_ENCODING).alias("status")
    failed_files = pages.filter(isnotnull("problem")).select(
        _file_name(), status, col("problem").alias("reason")
    )
    unmatched_files = folder.files.join(
        pages.select(_file_name()), "file_name", "left_anti"
    )
    return failed_files.union(
        unmatched_files.select("file_name", lit(SKIPPED), lit("it belongs to no fetch"))
    )


def _file_name() -> Column:
    return concat(col("page_id").cast("string"), lit(".html")).alias("file_name")


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL, even if its content is invalid."""
    latest_fetches = get_latest_per_key(
        pages.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"]
    )
    return pages.join(latest_fetches, "page_id", "left_semi")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return ``PAGE_COLUMNS`` plus ``rows``, which holds the untrimmed span texts of each table row."""
    return with_table_rows(pages.select(*PAGE_COLUMNS, "html"), "html")


def explode_table_rows(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one record per table row, with its span count and non-empty ``cells``."""
    rows = parsed_pages.select("page_id", posexplode("rows").alias("row_pos", "spans"))
    return rows.select(
        "page_id",
        col("row_pos").cast("bigint"),
        size("spans").alias("n_spans"),
        compact_cells("spans").alias("cells"),
    )


def _with_header(parsed_pages: DataFrame, header_row: int) -> DataFrame:
    return parsed_pages.withColumn(
        "header", compact_cells(coalesce(get("rows", header_row), array()))
    )


def _missing_headings() -> Column:
    return array_except(lit(list(HEADINGS.values())), "header")


def pages_without_header(
    parsed_pages: DataFrame, header_row: int = HEADER_ROW
) -> DataFrame:
    """Return the pages whose ``header_row`` lacks expected headings, listing those in ``missing_headings``."""
    pages = _with_header(parsed_pages, header_row).select(
        *PAGE_COLUMNS, _missing_headings().alias("missing_headings")
    )
    return pages.filter(size("missing_headings") > 0)


def extract_result_rows(
    parsed_pages: DataFrame,
    header_row: int = HEADER_ROW,
    last_row: int = LAST_RESULT_ROW,
) -> DataFrame:
    """Extract the rows after ``header_row`` through ``last_row``, mapping cells to columns by each page's header."""
    layouts = (
        _with_header(parsed_pages, header_row)
        .filter(size(_missing_headings()) == 0)
        .withColumns(
            {
                name: array_position("header", heading).cast("int") - 1
                for name, heading in HEADINGS.items()
            }
        )
    )
    data_rows = F.slice("rows", header_row + 2, max(last_row - header_row, 0))
    rows = layouts.select(
        "page_id", "race_id", *HEADINGS, posexplode(transform(data_rows, compact_cells))
    )
    return rows.select(
        "page_id",
        (col("pos").cast("bigint") + header_row + 1).alias("row_pos"),
        "race_id",
        *(get("col", name).alias(name) for name in HEADINGS),
    )
