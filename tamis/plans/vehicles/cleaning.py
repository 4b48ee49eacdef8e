"""Clean the vehicle catalogue and compute each vehicle's global warming score.

Cleaning runs one aggregation, which computes the null fraction of each column, followed by a filter and a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tamis.functions.text import underscored
from tamis.operators.cleaning import (
    drop_rows_by_null_share,
    exclude_value,
    impute_from_total,
    has_unexpected_null,
    get_null_drop_iteration,
)
from tamis.operators.columns import map_text_columns, with_weighted_sum

# Study columns: brand, model, energy type and body style, then specifications, emission test results and price.
TEXT_COLUMNS = ["marque", "modele", "energie", "carrosserie"]
NUMBER_COLUMNS = [
    "cylindree",
    "puissance_fiscale",
    "poids_a_vide",
    "conso_vitesse_mixte_min",
    "conso_vitesse_mixte_max",
    "co2_vitesse_mixte_min",
    "co2_vitesse_mixte_max",
    "essai_co2_type_1",
    "essai_hc",
    "essai_nox",
    "essai_hcnox",
    "essai_particules",
    "prix_vehicule",
]
STUDY_COLUMNS = [*TEXT_COLUMNS, *NUMBER_COLUMNS]
CONSUMPTION = "conso_vitesse_mixte_min"

# Energy types after normalisation. Electric vehicles have no emission test, natural gas vehicles are too few to be
# representative, and the two diesel hybrid types are merged into one.
ELECTRIC = "ELECTRIC"
NATURAL_GAS = "GAZ_NAT.VEH"
PLUG_IN_PETROL = "ELEC+ESSENC_HR"
MERGED_ENERGIES = {"GAZ+ELEC_HNR": "ELEC+GAZOLE_HR"}
# Global warming potentials: one gram of hydrocarbons is equivalent to 25 grams of CO2.
WARMING_TERMS = {"pgr_co2": ("essai_co2_type_1", 1), "pgr_hc": ("essai_hc", 25)}
SCORE = "pgr_cumul"


def normalized(text: Column | str) -> Column:
    """Replace spaces and hyphens in catalogue text with underscores."""
    return underscored(text, " -")


def measured(vehicles: DataFrame) -> DataFrame:
    """Filter to non-electric vehicles with a non-null fuel consumption."""
    return exclude_value(vehicles, "energie", ELECTRIC).filter(
        col(CONSUMPTION).isNotNull()
    )


def impute_hc_nox(vehicles: DataFrame) -> DataFrame:
    """Impute a missing HC or NOx result from the measured HC + NOx total."""
    return impute_from_total(vehicles, "essai_hc", "essai_nox", "essai_hcnox")


def prepare_vehicles(vehicles: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps: filter to ``measured`` vehicles, impute HC and NOx, and normalise text."""
    return map_text_columns(impute_hc_nox(measured(vehicles)), normalized)


def score_vehicles(
    vehicles: DataFrame, merge_in: Sequence[str] = ("energie",)
) -> DataFrame:
    """Drop natural gas vehicles, merge diesel hybrid types and add the warming score and its terms.

    Expects the output of ``prepare_vehicles``.
    """
    recoded_df = exclude_value(vehicles, "energie", NATURAL_GAS).replace(
        MERGED_ENERGIES, subset=list(merge_in)
    )
    return with_weighted_sum(
        recoded_df.drop("essai_hcnox", "essai_particules"), WARMING_TERMS, SCORE
    )


def drop_incomplete_vehicles(vehicles: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Apply ``prepare_vehicles`` to the study columns and drop rows with a null in any nearly complete column."""
    return drop_rows_by_null_share(
        prepare_vehicles(vehicles.select(*ids, *STUDY_COLUMNS)), STUDY_COLUMNS
    )


def clean_catalogue(
    vehicles: DataFrame, ids: Sequence[str] = ("vehicle_id",)
) -> DataFrame:
    """Run all cleaning steps on the raw catalogue: ``drop_incomplete_vehicles``, then ``score_vehicles``."""
    return score_vehicles(
        drop_incomplete_vehicles(vehicles, ids), merge_in=TEXT_COLUMNS
    )


def label_imputation_origins(vehicles: DataFrame) -> DataFrame:
    """Return each measured vehicle's HC and NOx after imputation, labelled ``measured``, ``derived`` or ``missing``."""
    gases = ("hc", "nox")
    flagged_df = measured(vehicles).withColumns(
        {f"had_{gas}": col(f"essai_{gas}").isNotNull() for gas in gases}
    )

    def label_origin(gas: str) -> Column:
        is_present = col(f"essai_{gas}").isNotNull()
        return (
            when(col(f"had_{gas}"), "measured")
            .when(is_present, "derived")
            .otherwise("missing")
        )

    origin_cols = [label_origin(gas).alias(f"{gas}_origin") for gas in gases]
    return impute_hc_nox(flagged_df).select(
        "vehicle_id", "essai_hc", "essai_nox", *origin_cols
    )


def cleaning_funnel(vehicles: DataFrame) -> DataFrame:
    """Count, per brand, the vehicles dropped by each cleaning rule and the vehicles kept."""
    rules = {
        "n_electric": col("energie") == ELECTRIC,
        "n_unmeasured": col(CONSUMPTION).isNull(),
        "n_incomplete": has_unexpected_null(prepare_vehicles(vehicles), STUDY_COLUMNS),
        "n_natural_gas": normalized("energie") == NATURAL_GAS,
        "n_kept": lit(True),
    }
    first_matching_rule = coalesce(
        *(when(condition, index) for index, condition in enumerate(rules.values()))
    )
    counts = [
        count_if(col("rule") == index).alias(name) for index, name in enumerate(rules)
    ]
    labelled_df = impute_hc_nox(vehicles).select(
        normalized("marque").alias("marque"), first_matching_rule.alias("rule")
    )
    return labelled_df.groupBy("marque").agg(count("*").alias("n_rows"), *counts)


def null_rule_fixpoint(vehicles: DataFrame) -> DataFrame:
    """Return the iteration of the missing-value rule that drops each measured vehicle, or null if none does."""
    imputed_df = impute_hc_nox(measured(vehicles))
    return imputed_df.select(
        "vehicle_id",
        get_null_drop_iteration(imputed_df, STUDY_COLUMNS).alias("dropped_in_round"),
    )
