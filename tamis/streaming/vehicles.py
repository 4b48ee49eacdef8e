"""Incrementally update the emission report as catalogue records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tamis.plans.vehicles.cleaning import SCORE, prepare_vehicles, score_vehicles
from tamis.plans.vehicles.reports import BRAND_KEY, emission_means
from tamis.streaming.runner import upsert_aggregate


def update_energy_report(vehicles: DataFrame, folder: str) -> DataFrame:
    """Update the ``report`` table of mean score and NOx per energy type and brand, and return it.

    A column's null ratio is unknown while records are still arriving, so a record is dropped for nulls only if it
    lacks a value that the report uses.
    """
    valid_vehicles = score_vehicles(prepare_vehicles(vehicles)).dropna(
        subset=[*BRAND_KEY, SCORE, "essai_nox"]
    )
    return upsert_aggregate(
        valid_vehicles.groupBy(*BRAND_KEY).agg(*emission_means()),
        folder,
        "report",
        BRAND_KEY,
    )
