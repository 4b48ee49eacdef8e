"""Race queries over a directory of input tables. Intermediate job outputs are written to a scratch directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tamis.operators.reshape import union_by_name
from tamis.plans.races import finishers, jobs, pages, times
from tamis.runtime import run_concurrently, new_scratch_path
from tamis.sources.tables import read_table


def _read_timed_results(spark: SparkSession, tables: str) -> DataFrame:
    return finishers.get_timed_results(read_table(spark, tables, "finishers"))


def html_table_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the variable-length table rows of every fetched page, before any header is applied."""
    return pages.explode_table_rows(
        pages.parse_pages(read_table(spark, tables, "race_pages"))
    )


def race_pages_to_results(spark: SparkSession, tables: str) -> DataFrame:
    """Run the scraping job and return the published finishers, with name, bib and time in minutes."""
    return jobs.scrape_results(
        read_table(spark, tables, "race_pages"), new_scratch_path(spark)
    )


def race_pages_any_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Extract finishers from both page tables, detecting headers and realigning shifted cells automatically."""

    def scrape_table(table_name: str) -> DataFrame:
        results = jobs.scrape_any_layout(
            read_table(spark, tables, table_name), new_scratch_path(spark)
        )
        return results.select(lit(table_name).alias("page_table"), "*")

    return union_by_name(
        run_concurrently(
            spark,
            [
                partial(scrape_table, table_name)
                for table_name in ("race_layout_pages", "race_pages")
            ],
        )
    )


def race_layout_pages_to_results(spark: SparkSession, tables: str) -> DataFrame:
    """Extract finishers from the latest fetch of each page, for races that each use a different layout."""
    latest_pages = pages.get_latest_fetches(
        read_table(spark, tables, "race_layout_pages")
    )
    return jobs.scrape_any_layout(latest_pages, new_scratch_path(spark))


def race_time_study(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full analysis on fetched pages and summarize each race's times, overall and by speed group."""
    return jobs.run_study(
        read_table(spark, tables, "race_pages"), new_scratch_path(spark)
    )


def finisher_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Clean scraped results: concatenate names, recover shifted bibs, and add minutes and the speed group."""
    return jobs.repair_finishers(
        read_table(spark, tables, "finishers"), new_scratch_path(spark)
    )


def race_result_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Return runners with a corrected result, who are therefore counted more than once in the time statistics."""
    return finishers.find_corrections(read_table(spark, tables, "finishers"))


def race_category_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank finishers within their race and within their category."""
    return finishers.rank_by_category(read_table(spark, tables, "finishers"))


def race_time_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each race's times."""
    return times.summarize_times(_read_timed_results(spark, tables))


def race_group_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean, median and quartiles of each race's fast and slow groups."""
    return times.build_group_report(_read_timed_results(spark, tables))


def race_time_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count each race's finishers in 4-minute bins, including empty bins."""
    return times.histogram(_read_timed_results(spark, tables))


def race_group_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute histograms of each race's fast and slow groups using shared, automatically sized bins."""
    return times.group_histogram(_read_timed_results(spark, tables))


def race_time_density(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the density of each race's times, overall and by speed group."""
    return times.density(_read_timed_results(spark, tables))


def race_shape_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the skewness, kurtosis and bimodality coefficient of each race's times."""
    return times.shape_statistics(_read_timed_results(spark, tables))


def race_two_group_split(spark: SparkSession, tables: str) -> DataFrame:
    """Find each race's threshold between fast and slow runners using k-means with k=2."""
    return times.find_two_group_split(_read_timed_results(spark, tables))


def race_time_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a two-component Gaussian mixture to each race's times."""
    return times.fit_time_mixture(_read_timed_results(spark, tables))
