"""Vehicle queries over a directory of tables. Intermediate job outputs are written to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.operators.aggregates import value_counts
from tamis.operators.cleaning import drop_rare_categories
from tamis.operators.profiling import profile_missing_values
from tamis.plans.vehicles import catalogue, cleaning, jobs, models, profiles, reports
from tamis.runtime import new_scratch_path
from tamis.sources.tables import read_table


def _read_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "vehicles")


def vehicle_catalogue_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest catalogue files with different schemas into one typed table of the study columns."""
    return jobs.ingest_catalogues(
        spark, read_table(spark, tables, "vehicle_files"), new_scratch_path(spark)
    )


def vehicle_emissions_study(spark: SparkSession, tables: str) -> DataFrame:
    """Run the study end to end, from catalogue files to mean warming score and NOx by energy type and brand."""
    return jobs.run_study(
        spark, read_table(spark, tables, "vehicle_files"), new_scratch_path(spark)
    )


def catalogue_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the column names and types of each catalogue file to detect schema drift."""
    return catalogue.infer_schemas(read_table(spark, tables, "vehicle_files"))


def catalogue_files_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Load all columns of the catalogue files and report each column's type and missing-value rate."""
    return jobs.profile_catalogues(
        spark, read_table(spark, tables, "vehicle_files"), new_scratch_path(spark)
    )


def catalogue_rejected_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rejected catalogue records with their source file and rejection reason."""
    return catalogue.rejected(
        catalogue.parse_catalogue(read_table(spark, tables, "vehicle_files"))
    )


def vehicle_duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Find records that duplicate an earlier one under a new ID and are therefore double-counted in every mean."""
    return profiles.find_duplicate_records(_read_vehicles(spark, tables))


def vehicle_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report the type and missing-value rate of each catalogue column."""
    return profile_missing_values(_read_vehicles(spark, tables).drop("vehicle_id"))


def vehicle_segment_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report each column's non-null coverage within the study segments."""
    return profiles.segment_coverage(_read_vehicles(spark, tables))


def vehicle_numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric catalogue column."""
    return profiles.numeric_summary(_read_vehicles(spark, tables))


def vehicle_phase_long(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the consumption and CO2 columns to long format by quantity, speed phase and bound."""
    return profiles.unpivot_phases(_read_vehicles(spark, tables))


def vehicle_hc_nox_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Impute a missing HC or NOx result from the combined HC + NOx total."""
    return jobs.impute_emission_tests(
        _read_vehicles(spark, tables), new_scratch_path(spark)
    )


def vehicle_column_pruning(spark: SparkSession, tables: str) -> DataFrame:
    """Report which catalogue columns have too many nulls or zeros to keep."""
    return jobs.prune_columns(_read_vehicles(spark, tables), new_scratch_path(spark))


def vehicle_rare_energy_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out vehicles whose energy type is too rare to be representative."""
    return drop_rare_categories(
        _read_vehicles(spark, tables).select("vehicle_id", "marque", "energie"),
        "energie",
    )


def vehicle_cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the vehicles removed by each cleaning rule, per brand."""
    return cleaning.cleaning_funnel(_read_vehicles(spark, tables))


def vehicle_null_rule_fixpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the 5% missing-value rule until convergence and report the iteration that drops each vehicle."""
    return cleaning.null_rule_fixpoint(_read_vehicles(spark, tables))


def vehicle_remaining_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Report each study column's missing-value rate after imputation and the 5% rule."""
    return profile_missing_values(
        cleaning.drop_incomplete_vehicles(_read_vehicles(spark, tables))
    )


def energy_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count vehicles per energy type before any types are merged or dropped, to show which are too rare to report."""
    return value_counts(
        cleaning.drop_incomplete_vehicles(_read_vehicles(spark, tables)), "energie"
    )


def vehicle_clean_scored(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned catalogue of combustion and hybrid vehicles with their global-warming scores."""
    return cleaning.clean_catalogue(_read_vehicles(spark, tables))


def energy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compare energy types by vehicle count, mean warming score and NOx."""
    return reports.energy_report(vehicle_clean_scored(spark, tables))


def brand_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rank brands by mean warming score and by vehicle count within the four energy segments."""
    return reports.brand_report(vehicle_clean_scored(spark, tables))


def brand_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the frequency table of brands in the cleaned catalogue."""
    return reports.brand_counts(vehicle_clean_scored(spark, tables))


def brand_segment_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each brand's count and share within the four energy segments."""
    return reports.brand_segment_counts(vehicle_clean_scored(spark, tables))


def brand_score_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 95% bootstrap confidence interval for each brand's mean warming score."""
    return reports.brand_score_intervals(vehicle_clean_scored(spark, tables))


def top_brands_versus_rest(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the emissions of each segment's three most frequent brands with those of its other brands."""
    return reports.top_brands_versus_rest(vehicle_clean_scored(spark, tables))


def vehicle_emission_front(spark: SparkSession, tables: str) -> DataFrame:
    """Return the vehicles on the Pareto front of warming score and NOx for each energy type."""
    return reports.emission_pareto_front(vehicle_clean_scored(spark, tables))


def vehicle_score_order(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all vehicles in the cleaned catalogue by warming score."""
    return reports.rank_by_score(vehicle_clean_scored(spark, tables))


def vehicle_score_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten vehicles with the lowest warming scores and the ten with the highest."""
    return reports.score_extremes(vehicle_clean_scored(spark, tables))


def body_price_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Report vehicle counts and mean scores by body type and price band."""
    return reports.body_price_popularity(vehicle_clean_scored(spark, tables))


def vehicle_co2_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the CO2 test result from vehicle specifications so that untested vehicles can be scored."""
    return models.predict_co2(_read_vehicles(spark, tables))


def vehicle_energy_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the energy type from numeric features to suggest a value where it is missing or misspelt."""
    return models.predict_energy(_read_vehicles(spark, tables))


def vehicle_emission_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Assign vehicles to four clusters by warming score and NOx, alongside their declared energy type."""
    return models.cluster_by_emissions(vehicle_clean_scored(spark, tables))
