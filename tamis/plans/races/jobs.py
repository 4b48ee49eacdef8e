"""End-to-end race jobs that process their inputs and publish output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tamis.plans.races import layouts, times
from tamis.plans.races.finishers import (
    SPEED_THRESHOLD_MINUTES,
    clean_finishers,
    speed_group,
    filter_missing_bib,
)
from tamis.plans.races.pages import (
    HEADER_ROW,
    LAST_RESULT_ROW,
    PAGE_COLUMNS,
    get_latest_fetches,
    pages_without_header,
    parse_pages,
    load_saved_pages,
    extract_result_rows,
    unloaded_files,
)
from tamis.runtime import materialize
from tamis.sources.folders import FolderListing, list_folder
from tamis.sources.outputs import publish, publish_table, publish_tables

_RESULT_COLUMNS = [
    "page_id",
    "row_pos",
    "race_id",
    "classement",
    "nom_prenom",
    "temps",
    "dossard",
    "temps_min",
]


def ingest_saved_pages(
    spark: SparkSession,
    folder: str | FolderListing,
    fetches: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Load the saved HTML files, in any charset, for ``fetches`` (``page_id, race_id, url, fetched_at``).

    Publishes and returns ``race_pages``, the input of the other race jobs. Also publishes ``unloaded_files``: files
    that are missing, cannot be decoded with their charset or have no matching fetch.
    """
    listing = list_folder(spark, folder)
    pages = publish_table(
        load_saved_pages(fetches, listing), f"{output_dir}/race_pages"
    )
    publish(unloaded_files(pages, listing), f"{output_dir}/unloaded_files")
    return pages


def scrape_results(
    pages: DataFrame,
    output_dir: str,
    header_row: int = HEADER_ROW,
    last_row: int = LAST_RESULT_ROW,
) -> DataFrame:
    """Extract finishers from fetched pages.

    Publishes and returns ``results``. Also publishes ``rejected_rows`` (no bib) and ``pages_without_header``.
    """
    parsed_pages = materialize(parse_pages(pages))
    rows = extract_result_rows(parsed_pages, header_row, last_row)
    outputs = {
        "results": clean_finishers(rows).select(*_RESULT_COLUMNS),
        "rejected_rows": filter_missing_bib(rows),
        "pages_without_header": pages_without_header(parsed_pages, header_row),
    }
    return publish_tables(output_dir, outputs)["results"]


def scrape_any_layout(pages: DataFrame, output_dir: str) -> DataFrame:
    """Extract finishers from fetched pages with an unknown layout.

    Publishes and returns ``results``. Also publishes ``pages_without_header``, with each page's table row count.
    """
    parsed_pages = materialize(layouts.find_headers(pages))
    headerless_pages = parsed_pages.filter(size("headers") == 0).select(
        "page_id", "race_id", size("rows").alias("n_rows")
    )
    outputs = {
        "results": layouts.extract_results_any_layout(parsed_pages),
        "pages_without_header": headerless_pages,
    }
    return publish_tables(output_dir, outputs)["results"]


def run_study(
    pages: DataFrame, output_dir: str, cut: float = SPEED_THRESHOLD_MINUTES
) -> DataFrame:
    """Run the full analysis on the latest fetch of each page, and return summary statistics per race and group.

    Publishes ``summary``, ``finishers``, ``histogram``, ``density`` and ``pages_without_results``.
    """
    latest_pages = get_latest_fetches(pages)
    timed_results = (
        clean_finishers(extract_result_rows(parse_pages(latest_pages)))
        .select(*_RESULT_COLUMNS)
        .dropna(subset="temps_min")
    )
    finishers = publish_table(
        timed_results.withColumn("groupe", speed_group("temps_min", cut)),
        f"{output_dir}/finishers",
    )
    outputs = {
        "summary": times.summarize_groups(finishers, cut),
        "histogram": times.histogram(finishers),
        "density": times.density(finishers, cut),
        "pages_without_results": latest_pages.select(*PAGE_COLUMNS).join(
            finishers.select("page_id").distinct(), "page_id", "anti"
        ),
    }
    return publish_tables(output_dir, outputs)["summary"]


def repair_finishers(
    finishers: DataFrame, output_dir: str, cut: float = SPEED_THRESHOLD_MINUTES
) -> DataFrame:
    """Clean, deduplicate and label scraped results. Rows without a bib are published as ``rejected_rows``."""
    publish(filter_missing_bib(finishers).distinct(), f"{output_dir}/rejected_rows")
    cleaned_df = clean_finishers(finishers).select(
        "result_id",
        "race_id",
        "classement",
        "nom_prenom",
        "temps",
        "dossard",
        "bib_recovered",
        "temps_min",
    )
    return cleaned_df.distinct().withColumn("groupe", speed_group("temps_min", cut))
