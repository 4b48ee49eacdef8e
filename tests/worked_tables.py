"""Synthetic test tables, small enough to compute each query's expected result by hand."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

AMOUNT = "Montant remboursé"
BASE = "Base de remboursement"
BOXES = "Nombre de boites remboursées"
A = "0340000000001"
B = "3400000000002"
C = "3400000000003"
JANUARY = date(2021, 1, 1)


def at(minute):
    return datetime(2024, 1, 1, 10, minute, tzinfo=UTC)


def cells(month, amount, **extra_measures):
    measures = {AMOUNT: amount} | {
        {"base": BASE, "boxes": BOXES}[name]: value
        for name, value in extra_measures.items()
    }
    return [(f"{measure} {month}", value) for measure, value in measures.items()]


TABLES = {
    "class_rows": (
        "half atc_level row_pos code_atc libelle_atc taux received_at cells",
        (
            "head",
            "atc2",
            0,
            " L01",
            "Onco",
            "65%",
            at(2),
            cells("2021-01", 10.125, base=20) + cells("2021-13", 5),
        ),
        ("head", "atc2", 1, "A10", "Diab", "30%", at(2), cells("2021-01", 3)),
        ("head", "atc2", 2, "Total", None, None, at(2), cells("2021-01", None)),
        ("tail", "atc2", 0, "L01", "Onco", "65%", at(1), cells("2021-07", 7)),
        ("tail", "atc2", 1, "B01", "Sang", "30%", at(1), cells("2021-07", 4)),
        ("head", "atc5", 0, "L01AA01", "Élan", "65%", at(2), cells("2021-01", 30.5)),
    ),
    "product_rows": (
        "report_year half row_pos cip13 produit code_atc2 code_atc5 cells",
        (2021, "head", 0, A, "a", "L01", "L01AA01", cells("2021-01", "10", boxes="2")),
        (
            2021,
            "head",
            1,
            B,
            "b",
            "L01",
            "L01AA01",
            cells("2021-01", " 20 ", boxes="4"),
        ),
        (2021, "head", 2, "Total", "", None, None, cells("2021-01", "30")),
        (
            2021,
            "tail",
            0,
            A,
            None,
            "L01",
            "L01AA01",
            cells("2021-07", "n.d.", boxes=None),
        ),
        (2021, "tail", 1, C, "c", "L01", "L01AA01", cells("2021-07", "5")),
        (2021, "tail", 2, None, "", None, None, []),
        (2022, "head", 0, A, "a", "L01", "L01AA01", cells("2022-01", "24", boxes="3")),
        (2022, "head", 1, C, "c", "L01", "L01AA01", cells("2022-01", "6", boxes="1")),
    ),
    "export_lines": (
        "line_id edition atc_level code_atc libelle_atc taux month_start base montant boites",
        (1, "first", "atc2", "L01", "Onco", "50%", JANUARY, 20, 10, 1),
        (2, "first", "atc2", "L01", "Onco", "50%", JANUARY, 20, 10, 1),
        (3, "first", "atc2", "L", "NA", None, None, 8, 4, None),
        (4, "first", "atc2", "B01", "Sang", "50%", JANUARY, 2, 1, 1),
        (5, "bis", "atc2", "L01", "Onco", "50%", date(2022, 1, 1), 60, 30, 3),
        (6, "bis", "atc2", "L01", "Onco", "50%", JANUARY, 20, 15, 1),
        (7, "bis", "atc2", "A10", "Diab", "50%", JANUARY, 10, 5, 0),
        (8, "bis", "atc5", "L01AA01", "Élan", "50%", JANUARY, 60, 30, 2),
        (9, "bis", "atc5", "L01AA01", " ELAN", "50%", JANUARY, 20, 10, 1),
        (10, "bis", "atc4", "S01EA", "Oeil", "50%", JANUARY, 4, 2, 1),
    ),
    "vehicles": (
        "vehicle_id marque energie conso_vitesse_mixte_min essai_co2_type_1 essai_hc essai_nox essai_hcnox "
        "essai_particules prix_vehicule",
        (1, "A B", "ESSENCE", 5, 100, 0.2, 0.5, None, 0, 15_000),
        (2, "A B", "ESSENCE", 5, 100, 0.2, 0.5, None, 0, 15_000),
        (3, "C", "ESSENCE", 5, 120, None, 0.1, 0.5, 0, 19_000),
        (4, "D", "ESSENCE", 5, 140, 0.4, 0.6, None, 0, 25_000),
        (5, "E", "ESSENCE", 5, 160, 0.4, 0.3, None, 0, 25_000),
        (6, "C", "GAZ+ELEC HNR", 5, 30, 0.005, 0.2, None, 0, 40_000),
        (7, "C", "ELECTRIC", None, None, None, None, None, 0, 30_000),
        (8, "D", "GAZ NAT.VEH", 5, 90, 0.2, 0.2, None, 0, 30_000),
        (9, "E", "GAZOLE", None, 100, 0.2, 0.2, None, 0, 30_000),
    ),
    "finishers": (
        "result_id nom club temps categ dossard finished_at received_at",
        (1, "A", "a", "0:40:59", "SEH", "7", at(0), at(1)),
        (1, "A", "a", "0:40:59", "SEH", "7", at(0), at(1)),
        (2, "B", None, "0:44:00", "8", None, at(3), at(20)),
        (3, "C", "c", "1:00:00", "SEH", "9.0", at(4), at(5)),
        (4, "D", "d", "DNF", "SEH", "x", None, at(6)),
        (5, "A", "a", "1:04:00", "SEH", "7", at(7), at(30)),
    ),
}
OUTLIER_YEAR_TABLES = {
    "export_lines": (
        "line_id edition atc_level month_start montant",
        *(
            (month, "bis", "atc2", date(2021, month, 1), 11 - month % 2)
            for month in range(1, 12)
        ),
        (12, "bis", "atc2", date(2021, 12, 1), 50),
    )
}


def write_tables(tables: dict[str, tuple], schema_dir: str, folder: Path) -> str:
    """Write tables as Parquet using the schemas in ``schema_dir``, filling omitted columns with default values."""

    def get_default_value(field):
        if pa.types.is_timestamp(field.type):
            return at(0)
        return (
            "x"
            if pa.types.is_string(field.type)
            else 2021 if field.name == "report_year" else 1
        )

    for name, (columns, *rows) in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        defaults = {field.name: get_default_value(field) for field in schema}
        records = [
            defaults | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
