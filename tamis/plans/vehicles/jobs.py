"""End-to-end vehicle jobs that read the inputs and publish the output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tamis.operators.columns import drop_columns
from tamis.operators.profiling import column_verdicts, profile_missing_values
from tamis.plans.vehicles import catalogue, cleaning, reports
from tamis.plans.vehicles.catalogue import (
    RECORD_KEY,
    CatalogueSource,
    accepted,
    parse_catalogue,
    read_catalogue_files,
    rejected,
)
from tamis.runtime import materialize
from tamis.sources.csv_index import DEFAULT_ENCODING, CsvIndex, Encodings
from tamis.sources.folders import FolderListing
from tamis.sources.outputs import publish, publish_parts, publish_table, publish_tables


def ingest_catalogues(
    spark: SparkSession, catalogues: str | CatalogueSource, output_path: str
) -> DataFrame:
    """Ingest a folder or table of catalogue files.

    Publishes and returns ``vehicles``. Also publishes the quarantine tables: ``rejected_records`` and, for a folder,
    ``unloaded_files``, both with a reason per row.
    """
    files = read_catalogue_files(spark, catalogues)
    parsed_df = materialize(parse_catalogue(files))
    return publish_tables(
        output_path,
        {"vehicles": accepted(parsed_df), **_build_quarantine_tables(files, parsed_df)},
    )["vehicles"]


def ingest_raw_folder(
    spark: SparkSession,
    folder: str | FolderListing,
    output_path: str,
    encodings: Encodings = DEFAULT_ENCODING,
) -> DataFrame:
    """Ingest a folder whose files may be compressed, arbitrarily named, corrupt or in other encodings.

    Publishes the same tables as ``ingest_catalogues``, plus ``files``, a per-file load report, which is returned.
    A file that fails to load contributes no records.
    """
    files = read_catalogue_files(spark, folder, encodings)
    parsed_df = materialize(parse_catalogue(files))
    tables = {
        "vehicles": accepted(parsed_df),
        "files": catalogue.build_file_report(files, parsed_df),
    }
    return publish_tables(
        output_path, tables | _build_quarantine_tables(files, parsed_df)
    )["files"]


def _build_quarantine_tables(
    files: CatalogueSource, parsed_df: DataFrame
) -> dict[str, DataFrame]:
    unloaded_tables = (
        {"unloaded_files": files.unloaded} if isinstance(files, CsvIndex) else {}
    )
    return {"rejected_records": rejected(parsed_df), **unloaded_tables}


def profile_catalogues(
    spark: SparkSession, catalogues: str | CatalogueSource, output_path: str
) -> DataFrame:
    """Profile the union of all columns in a folder or table of catalogue files.

    Publishes and returns ``column_profile``. Also publishes the full ``catalogue``, cast to the inferred types, and
    the same quarantine tables as ``ingest_catalogues``.
    """
    files = read_catalogue_files(spark, catalogues)
    parsed_df = materialize(catalogue.parse_all_columns(files))
    vehicles = accepted(parsed_df)
    tables = {
        "column_profile": catalogue.profile_columns(files, vehicles),
        **_build_quarantine_tables(files, parsed_df),
    }
    profile_df = publish_tables(output_path, tables)["column_profile"]
    column_types = dict(
        sorted(profile_df.select("column_name", "data_type").toLocalIterator())
    )
    publish_parts(
        spark,
        catalogue.build_typed_tables(vehicles, column_types),
        f"{output_path}/catalogue",
    )
    return profile_df


def run_study(
    spark: SparkSession, catalogues: str | CatalogueSource, output_path: str
) -> DataFrame:
    """Run the full study on a folder or table of catalogue files and return mean emissions by energy type and brand.

    Publishes the result as ``emission_means``, along with ``scored_vehicles``, ``energy_report``, ``brand_report``,
    ``missing_before_cleaning``, ``missing_after_cleaning`` and the same quarantine tables as ``ingest_catalogues``.
    """
    files = read_catalogue_files(spark, catalogues)
    parsed_df = materialize(parse_catalogue(files))
    vehicles = accepted(parsed_df)
    scored_df = publish_table(
        cleaning.clean_catalogue(vehicles, ids=RECORD_KEY),
        f"{output_path}/scored_vehicles",
    )
    tables = {
        "emission_means": reports.energy_and_brand_means(scored_df),
        "energy_report": reports.energy_report(scored_df),
        "brand_report": reports.brand_report(scored_df),
        "missing_before_cleaning": profile_missing_values(vehicles.drop(*RECORD_KEY)),
        "missing_after_cleaning": profile_missing_values(scored_df.drop(*RECORD_KEY)),
        **_build_quarantine_tables(files, parsed_df),
    }
    return publish_tables(output_path, tables)["emission_means"]


def impute_emission_tests(vehicles: DataFrame, output_path: str) -> DataFrame:
    """Return imputed HC and NOx values with their origins, and publish rows still missing NOx as ``missing_nox``."""
    imputed_df = cleaning.label_imputation_origins(vehicles)
    publish(imputed_df.filter(col("essai_nox").isNull()), f"{output_path}/missing_nox")
    return imputed_df


def prune_columns(vehicles: DataFrame, output_path: str) -> DataFrame:
    """Publish the measured ``vehicles`` without sparse or mostly zero columns; publish and return ``column_verdicts``."""
    imputed_df = cleaning.impute_hc_nox(cleaning.measured(vehicles))
    verdicts_df = publish_table(
        column_verdicts(imputed_df.drop("vehicle_id")), f"{output_path}/column_verdicts"
    )
    cols_to_drop = [
        row.column_name
        for row in verdicts_df.filter(col("verdict") != "keep").collect()
    ]
    publish(
        drop_columns(imputed_df, cols_to_drop, strict=True), f"{output_path}/vehicles"
    )
    return verdicts_df
