"""Run a job, a stream, a query or a SQL statement, and show the start of its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tamis.catalog import all_queries
from tamis.plans.classes import jobs as class_jobs
from tamis.plans.classes.monthly import CLASS
from tamis.plans.exports import jobs as export_jobs
from tamis.plans.exports.audits import AUDITED_CLASS
from tamis.plans.exports.files import EDITIONS
from tamis.plans.products import jobs as product_jobs
from tamis.plans.races import jobs as race_jobs
from tamis.plans.races.finishers import SPEED_THRESHOLD_MINUTES
from tamis.plans.races.pages import HEADER_ROW, LAST_RESULT_ROW, read_pages
from tamis.plans.reimbursement import LEVELS, YEARS
from tamis.plans.vehicles import jobs as vehicle_jobs
from tamis.plans.vehicles.catalogue import CatalogueSource, read_catalogue_files
from tamis.plans.workbooks import jobs as workbook_jobs
from tamis.plans.workbooks.deliveries import BANNER_ROWS, SHEET_TEMPLATE
from tamis.session import build_session
from tamis.sources.csv_files import read_csv_inferred
from tamis.sources.outputs import resolve_latest_path, publish_table, read_published
from tamis.sources.sql import sql_query
from tamis.streaming import classes, exports, races, vehicles, workbooks
from tamis.streaming.runner import read_parquet_stream

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_STREAMING_JOBS = {
    "monthly-table": workbooks.update_monthly_table,
    "half-year-pairs": classes.append_half_year_pairs,
    "class-totals": exports.update_class_totals,
    "energy-report": vehicles.update_energy_report,
    "finish-windows": races.update_finish_windows,
    "leaderboard": races.update_leaderboard,
}


def monthly_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export monthly figures per drug class from a folder of half-year workbooks."""
    selection = args.years, args.levels, args.sheet_template
    return class_jobs.export_monthly(
        spark, args.input, args.output, *selection, args.table
    )


def sheet_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one sheet of a folder of workbooks into one table, with numbers, dates and Booleans typed by their cells."""
    return workbook_jobs.ingest_sheet(
        spark, args.input, args.sheet, args.skip_rows, args.output
    )


def sheet_pair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Lay one sheet of two workbooks side by side, whatever their names and columns, and melt it by month."""
    return class_jobs.melt_sheet_pair(
        spark, args.head, args.tail, args.sheet, args.output, args.ids, args.skip_rows
    )


def product_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export one wide product table per year from a folder of half-year workbooks."""
    return product_jobs.export_yearly(
        spark, args.input, args.output, args.years, args.key
    )


def product_long(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export one long product table for all years from a folder of half-year workbooks."""
    return product_jobs.export_long(
        spark, args.input, args.output, args.years, args.key
    )


def product_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the product sheets in a folder of half-year workbooks into a table of product rows."""
    return product_jobs.load_rows(spark, args.input, args.output, args.years)


def product_rows_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit a Parquet table of product rows sheet by sheet."""
    return product_jobs.audit_sheets(read_published(spark, args.input), args.output)


def product_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit yearly product CSV exports."""
    return product_jobs.audit_export(spark, args.input, args.output)


def product_parquet(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert yearly product CSV exports to Parquet, and show how many cells were no numbers."""
    return product_jobs.convert_to_parquet(spark, args.input, args.output).report_table(
        spark
    )


def product_files_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit product CSV files from elsewhere, each under its own header."""
    return product_jobs.audit_csv_files(
        spark, args.input, args.output, dict(args.encoding)
    )


def export_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit monthly CSV exports."""
    return export_jobs.audit_exports(spark, args.input, args.output, args.class_code)


def level_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit and compare CSV exports with one level per file, and a second edition of them if there is one."""
    files = {
        edition: folder
        for edition, folder in zip(EDITIONS, (args.input, args.second_edition))
        if folder
    }
    return export_jobs.audit_level_files(spark, files, args.output, args.class_code)


def export_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet table of export lines into one current monthly table."""
    return export_jobs.merge_editions(read_published(spark, args.input), args.output)


def _read_catalogues(spark: SparkSession, args: argparse.Namespace) -> CatalogueSource:
    return read_catalogue_files(spark, args.input, dict(args.encoding))


def vehicle_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of catalogue CSV files into one typed table, and account for every file."""
    return vehicle_jobs.ingest_raw_folder(
        spark, args.input, args.output, dict(args.encoding)
    )


def vehicle_profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of catalogue CSV files with all their columns, and profile them."""
    return vehicle_jobs.profile_catalogues(
        spark, _read_catalogues(spark, args), args.output
    )


def vehicle_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the emissions study on a folder of catalogue CSV files."""
    return vehicle_jobs.run_study(spark, _read_catalogues(spark, args), args.output)


def page_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of pages saved in any charset into the table of pages that the race jobs read."""
    return race_jobs.ingest_saved_pages(
        spark, args.input, read_published(spark, args.fetches), args.output
    )


def race_results(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract finishers from a folder of saved HTML pages or a Parquet table of pages."""
    return race_jobs.scrape_results(
        read_pages(spark, args.input), args.output, args.header_row, args.last_row
    )


def race_any_layout(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract finishers from pages whose layout is not known, as saved HTML files or a Parquet table."""
    return race_jobs.scrape_any_layout(read_pages(spark, args.input), args.output)


def race_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the finishing-time study on a folder of saved HTML pages or a Parquet table of pages."""
    return race_jobs.run_study(read_pages(spark, args.input), args.output, args.cut)


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the Parquet files that have landed in a folder since the last run to a stored table."""
    return _STREAMING_JOBS[args.job](
        read_parquet_stream(spark, args.input, files_per_batch=args.files_per_batch),
        args.output,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of tables and publish its result."""
    return publish_table(all_queries()[args.name](spark, args.input), args.output)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over named Parquet or CSV tables."""
    tables = {name: read_published(spark, path) for name, path in args.parquet}
    for name, path in args.csv:
        tables[name] = read_csv_inferred(
            spark, resolve_latest_path(spark, path), encodings=dict(args.encoding)
        )
    return sql_query(spark, args.statement, tables, dict(args.parameter))


def current_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folder that holds the newest version of an output."""
    print(resolve_latest_path(spark, args.output))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tamis", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add(run: CommandHandler, with_folders: bool = True) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if with_folders:
            command.add_argument("--input", required=True, help="folder to read")
            command.add_argument("--output", required=True, help="folder to publish in")
        return command

    monthly = add(monthly_export)
    joins = [add(product_export), add(product_long)]
    for command in (monthly, *joins, add(product_rows)):
        command.add_argument("--years", nargs="+", type=int, default=YEARS)
    monthly.add_argument(
        "--levels", nargs="+", type=str.lower, choices=LEVELS, default=LEVELS
    )
    monthly.add_argument(
        "--sheet-template",
        default=SHEET_TEMPLATE,
        help="sheet name with {year} and {kind}",
    )
    monthly.add_argument(
        "--table", help="table in Spark's catalog that is to show the newest export"
    )
    for command in joins:
        command.add_argument(
            "--key",
            nargs="+",
            default=product_jobs.CLASS_KEY,
            help="headings to join the halves on",
        )
    sheets = add(sheet_pair, with_folders=False)
    for option in ("--head", "--tail", "--sheet", "--output"):
        sheets.add_argument(option, required=True)
    sheets.add_argument(
        "--ids",
        type=int,
        default=len(CLASS),
        help="how many leading columns identify a row",
    )
    sheet = add(sheet_ingest)
    sheet.add_argument("--sheet", required=True)
    for command in (sheets, sheet):
        command.add_argument(
            "--skip-rows", type=int, default=BANNER_ROWS, help="rows above the headings"
        )

    levels = add(level_audit)
    levels.add_argument("--second-edition", help="folder of the later re-export")
    for command in (levels, add(export_audit)):
        command.add_argument(
            "--class-code", default=AUDITED_CLASS, help="class to total in every file"
        )
    for run in (product_parquet, product_audit, product_rows_audit, export_merge):
        add(run)
    csv_readers = [
        add(run)
        for run in (product_files_audit, vehicle_ingest, vehicle_profile, vehicle_study)
    ]
    add(page_ingest).add_argument(
        "--fetches",
        required=True,
        help="Parquet table of page_id, race_id, url, fetched_at",
    )
    add(race_any_layout)
    results = add(race_results)
    results.add_argument(
        "--header-row", type=int, default=HEADER_ROW, help="counted from 0"
    )
    results.add_argument(
        "--last-row", type=int, default=LAST_RESULT_ROW, help="counted from 0"
    )
    add(race_study).add_argument(
        "--cut",
        type=float,
        default=SPEED_THRESHOLD_MINUTES,
        help="minutes from which a runner is slow",
    )
    streams = add(stream)
    streams.add_argument("job", choices=_STREAMING_JOBS)
    streams.add_argument("--files-per-batch", type=int)
    add(query).add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    statements = add(sql, with_folders=False)
    statements.add_argument("statement")
    for option, value in (
        ("--parquet", "PATH"),
        ("--csv", "PATH"),
        ("--parameter", "VALUE"),
    ):
        statements.add_argument(
            option, nargs=2, action="append", default=[], metavar=("NAME", value)
        )
    for command in (*csv_readers, statements):
        command.add_argument(
            "--encoding",
            nargs=2,
            action="append",
            default=[],
            metavar=("PATTERN", "ENCODING"),
            help="encoding of the CSV files whose names match; UTF-8 for all others",
        )
    add(current_folder, with_folders=False).add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """The command line's entry point."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, function in all_queries().items():
            print(f"{name}: {inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tamis").setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    if result is not None:
        result.show()
