"""End-to-end product jobs that read their inputs and publish their outputs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    col,
    expr,
    format_string,
    size,
)

from tamis.functions.names import quoted
from tamis.functions.numbers import to_numeric
from tamis.functions.text import is_numeric_text
from tamis.operators.reshape import (
    ROW_ID,
    stage_cells,
    union_by_name,
    build_wide_tables,
)
from tamis.plans.products import audits, exports, foreign_files, yearly
from tamis.plans.products.sheets import (
    DESCRIPTIVE_COLUMNS,
    OFFICE_YEAR_KEY,
    SHEET_KEY,
    to_product_rows,
    extract_decoded_rows,
)
from tamis.plans.reimbursement import HALVES, YEARS
from tamis.plans.workbooks import deliveries
from tamis.runtime import materialize, run_concurrently
from tamis.sources.csv_index import DEFAULT_ENCODING, Encodings, index_csv
from tamis.sources.delimited import write_csv
from tamis.sources.folders import FolderListing, list_folder
from tamis.sources.outputs import (
    publish,
    publish_csv,
    publish_parts,
    publish_table,
    publish_tables,
)

CLASS_KEY = ("Code ATC5",)
PRODUCT_KEY = ("CIP13", "Taux de remboursement")

_ROW_KEY = [*SHEET_KEY, "row_pos"]
_SUMMARY_COLUMNS = [*_ROW_KEY, "cip13", "cip13_number", "nom_court", "libelle_atc2"]
_COUNT_COLUMNS = ["n_headings", "n_rows", "n_numbers", "n_coerced"]
_REPORT_SCHEMA = pa.schema(
    {"folder": pa.string(), **dict.fromkeys(_COUNT_COLUMNS, pa.int64())}
)


class ConversionResult(NamedTuple):
    """The written Parquet ``tables``, keyed by folder name, and a ``report`` with the metrics for each."""

    tables: dict[str, DataFrame]
    report: list[dict]

    def report_table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per folder."""
        return spark.createDataFrame(
            pa.Table.from_pylist(self.report, _REPORT_SCHEMA)
        ).coalesce(1)


def load_rows(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output: str,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Load the product sheets from a folder or table of workbooks, and return their decoded rows.

    Publishes ``product_rows``, the input to the product audits and reports, and ``skipped_sheets`` with the status of
    each skipped sheet. A half-year is loaded even if the other half is missing.
    """
    sheets, status = _load_product_sheets(spark, workbooks, years)
    half_statuses = status.select(
        *OFFICE_YEAR_KEY, *(col(f"{half}_status").alias(half) for half in HALVES)
    )
    skipped = half_statuses.unpivot(
        OFFICE_YEAR_KEY, list(HALVES), "half", "status"
    ).filter(col("status") != "ok")
    publish_tables(
        output,
        {
            "product_rows": to_product_rows(extract_decoded_rows(sheets)),
            "skipped_sheets": skipped,
        },
    )
    return extract_decoded_rows(sheets)


def export_yearly(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output: str,
    years: Sequence[int] = YEARS,
    key_headings: Sequence[str] = CLASS_KEY,
) -> DataFrame:
    """Join each year's product sheets from a folder or table of workbooks, and return the joined pairs.

    Publishes ``products`` (one CSV folder per year, one column per heading) and ``skipped_years`` with the reason for
    each. A rerun overwrites both. The conventional join key, ``CLASS_KEY``, produces a many-to-many join within each
    class and therefore inflates totals; ``PRODUCT_KEY`` does not.
    """

    def export_pairs(sheets: DataFrame) -> DataFrame:
        pairs = yearly.join_sheets(sheets, key_headings)
        exports.write_export(
            pairs, yearly.get_pair_headings(sheets, key_headings), f"{output}/products"
        )
        return pairs

    return _run_yearly_export(
        spark, workbooks, output, years, key_headings, export_pairs
    )


def export_long(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output: str,
    years: Sequence[int] = YEARS,
    key_headings: Sequence[str] = CLASS_KEY,
) -> DataFrame:
    """Join the sheets as in ``export_yearly``, then unpivot to one row per pair and value.

    Publishes ``long``, which is returned, and ``skipped_years``.
    """

    def export_unpivoted(sheets: DataFrame) -> DataFrame:
        return publish_table(
            yearly.melt_pairs(yearly.join_sheets(sheets, key_headings)),
            f"{output}/long",
        )

    return _run_yearly_export(
        spark, workbooks, output, years, key_headings, export_unpivoted
    )


def _load_product_sheets(
    spark: SparkSession, source: str | DataFrame, years: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the latest product sheets, materialized so they are decoded once, and the status of each year's pair."""
    selection = deliveries.SheetSelection([deliveries.PRODUCT_SHEET], years)
    files = deliveries.read_deliveries(spark, source)
    sheets = materialize(deliveries.decode_latest_sheets(files, selection))
    return sheets, deliveries.pair_status(files, sheets, selection)


def _run_yearly_export(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output: str,
    years: Sequence[int],
    key_headings: Sequence[str],
    export_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``export_fn`` on the product sheets while concurrently publishing the years that cannot be joined."""
    sheets, status = _load_product_sheets(spark, workbooks, years)
    unusable = status.filter(~col("usable")).select(
        *OFFICE_YEAR_KEY,
        format_string("head: %s, tail: %s", "head_status", "tail_status").alias(
            "reason"
        ),
    )
    missing_join_key = sheets.filter(
        (col("row_no") == deliveries.HEADER_ROW) & ~yearly.has_headings(key_headings)
    )
    skipped = unusable.union(
        missing_join_key.select(
            *OFFICE_YEAR_KEY, format_string("%s: no_key_column", "half")
        )
    )
    return run_concurrently(
        spark,
        [
            lambda: export_fn(sheets),
            lambda: publish(skipped, f"{output}/skipped_years"),
        ],
    )[0]


def export_wide(product_rows: DataFrame, output: str) -> DataFrame:
    """Publish the wide numeric product table as ``products``, with one CSV folder per year, and return it."""
    return publish_csv(
        yearly.build_wide_table(product_rows), f"{output}/products", by=["report_year"]
    )


def audit_sheets(product_rows: DataFrame, output: str) -> DataFrame:
    """Publish ``sheet_summary``, ``non_numeric_codes`` and ``rows_with_gaps``, and return the summary."""
    audit_tables = {
        "sheet_summary": audits.sheet_summary(product_rows),
        "non_numeric_codes": audits.non_numeric_codes(product_rows),
        "rows_with_gaps": audits.rows_with_gaps(product_rows),
    }
    return publish_tables(output, audit_tables)["sheet_summary"]


def audit_export(spark: SparkSession, export_path: str, output: str) -> DataFrame:
    """Audit the ``products`` files written by ``export_yearly``.

    Publishes ``column_audit``, which is returned, and the invalid rows in ``non_numeric_codes`` and ``rows_with_gaps``.
    """
    pairs, office_columns = exports.read_pairs(spark, export_path)
    pairs = materialize(pairs)
    audit_tables = {
        "column_audit": exports.column_audit(pairs, office_columns),
        "non_numeric_codes": pairs.filter(~is_numeric_text("cip13")),
        "rows_with_gaps": exports.filter_pairs_with_nulls(pairs),
    }
    return publish_tables(output, audit_tables)["column_audit"]


def audit_csv_files(
    spark: SparkSession,
    files: str | FolderListing,
    output: str,
    encodings: Encodings = DEFAULT_ENCODING,
) -> DataFrame:
    """Audit an external product CSV file, or a folder of them, validating each against its own header.

    Publishes ``column_audit``, which is returned, the invalid records in ``non_numeric_codes``, ``records_with_gaps``
    and ``overlong_records``, and ``unloaded_files`` with the reason each file was not loaded.
    """
    index = index_csv(list_folder(spark, files), ",", encodings)
    records = materialize(foreign_files.validate_records(index))
    audit_tables = {
        "column_audit": foreign_files.column_audit(index, records),
        **foreign_files.split_records_by_error(records),
        "unloaded_files": index.unloaded,
    }
    return publish_tables(output, audit_tables)["column_audit"]


def convert_to_parquet(
    spark: SparkSession, export_path: str, output: str
) -> ConversionResult:
    """Publish each product CSV folder under ``export_path`` as ``parquet``, collecting metrics during the write."""
    typed_tables = exports.read_typed_tables(spark, export_path)
    if not typed_tables:
        raise FileNotFoundError(f"No product exports in {export_path}.")
    parquet_paths = publish_parts(
        spark,
        {name: table.rows for name, table in typed_tables.items()},
        f"{output}/parquet",
    )
    return ConversionResult(
        {
            name: spark.read.schema(table.rows.schema).parquet(parquet_paths[name])
            for name, table in typed_tables.items()
        },
        [
            {"folder": name, "n_headings": table.n_headings, **table.counts()}
            for name, table in typed_tables.items()
        ],
    )


def export_and_convert(product_rows: DataFrame, output: str) -> ConversionResult:
    """Publish each year's rows as wide ``csv`` files and convert them to ``parquet``. Fail on a row count mismatch."""
    spark = product_rows.sparkSession
    staged_df, headings, n_rows = stage_cells(
        product_rows.select(*_ROW_KEY, *DESCRIPTIVE_COLUMNS, "cells"), "report_year"
    )
    if not n_rows:
        return ConversionResult({}, [])
    publish_parts(
        spark,
        build_wide_tables(staged_df, "report_year", headings),
        f"{output}/csv",
        write_csv,
    )
    conversion = convert_to_parquet(spark, f"{output}/csv", output)
    if (
        n_converted := sum(
            entry["n_rows"] for entry in conversion.report if "~" not in entry["folder"]
        )
    ) != n_rows:
        raise RuntimeError(
            f"{n_rows} rows were exported to {output}, but {n_converted} were converted."
        )
    return conversion


def convert_through_csv(product_rows: DataFrame, output: str) -> DataFrame:
    """Run ``export_and_convert`` and return a summary of each row in the Parquet output."""
    tables_by_year = defaultdict(list)
    for name, table in export_and_convert(product_rows, output).tables.items():
        tables_by_year[name.partition("~")[0]].append(table)
    if not tables_by_year:
        return _summarize_rows(
            [
                product_rows.select(
                    *_ROW_KEY,
                    *DESCRIPTIVE_COLUMNS,
                    to_numeric("cip13").alias("cip13_number"),
                )
            ]
        )
    return union_by_name(map(_summarize_rows, tables_by_year.values()))


def _summarize_rows(column_groups: Sequence[DataFrame]) -> DataFrame:
    key_columns = (
        _SUMMARY_COLUMNS if len(column_groups) == 1 else [ROW_ID, *_SUMMARY_COLUMNS]
    )

    def summarize_group(df: DataFrame) -> DataFrame:
        measures_sql = ", ".join(
            map(quoted, df.columns[df.columns.index("cip13_number") + 1 :])
        )
        values = array_compact(expr(f"array({measures_sql})").cast("array<double>"))
        return df.select(*key_columns, values.alias("values")).select(
            *key_columns,
            size("values").alias("n_values"),
            array_max("values").alias("max_value"),
        )

    summaries = union_by_name(map(summarize_group, column_groups))
    aggregations = [
        F.sum("n_values").cast("int").alias("n_values"),
        F.max("max_value").alias("max_value"),
    ]
    return (
        summaries
        if len(column_groups) == 1
        else summaries.groupBy(*key_columns).agg(*aggregations).drop(ROW_ID)
    )
