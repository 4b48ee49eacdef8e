"""Data profiling queries for the raw vehicle catalogue."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tamis.operators.cleaning import find_duplicate_rows
from tamis.operators.distributions import describe_numeric
from tamis.operators.profiling import profile_segments
from tamis.operators.reshape import melt_with_labels
from tamis.plans.vehicles.cleaning import ELECTRIC, PLUG_IN_PETROL, normalized

# Column name fragment for each speed phase of the test cycle (low, medium, high, very high, combined).
_PHASES = {
    "basse": "basse_vitesse",
    "moyenne": "moyenne_vitesse",
    "haute": "haute_vitesse",
    "t_haute": "t_haute_vitesse",
    "mixte": "vitesse_mixte",
}


def segment_coverage(vehicles: DataFrame) -> DataFrame:
    """Count non-null values per column for the electric, petrol plug-in hybrid and zero-particulate segments."""
    segments = {
        "electric": col("energie") == ELECTRIC,
        "plug_in_petrol": normalized("energie") == PLUG_IN_PETROL,
        "no_particles": col("essai_particules") == 0,
    }
    return profile_segments(vehicles.drop("vehicle_id"), segments)


def find_duplicate_records(vehicles: DataFrame) -> DataFrame:
    """Return records that duplicate a lower-id record on all catalogue columns, with the first id and a copy number."""
    duplicates_df = find_duplicate_rows(
        vehicles,
        vehicles.drop("vehicle_id").columns,
        "vehicle_id",
        first="first_vehicle_id",
    )
    return duplicates_df.select(
        "vehicle_id", "marque", "modele", "first_vehicle_id", "copy_no"
    )


def numeric_summary(vehicles: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric column."""
    rename_map = {
        "count": "n_present",
        "mean": "mean_val",
        "sd": "sd_val",
        "min": "min_val",
        "max": "max_val",
    }
    return describe_numeric(vehicles.drop("vehicle_id")).withColumnsRenamed(rename_map)


def unpivot_phases(vehicles: DataFrame) -> DataFrame:
    """Unpivot the twenty consumption and CO2 columns into rows labelled by ``quantity``, ``phase`` and ``bound``."""
    labels = {
        f"{quantity}_{_PHASES[phase]}_{bound}": {
            "quantity": quantity,
            "phase": phase,
            "bound": bound,
        }
        for quantity, phase, bound in product(("conso", "co2"), _PHASES, ("min", "max"))
    }
    return melt_with_labels(
        vehicles, ["vehicle_id", "marque", "energie"], labels, "valeur"
    )
