"""Hand-computed results for the queries with reference SQL, since a query and its SQL could share the same bug.

Each example specifies a projection of the result, an optional WHERE condition, and the expected rows.
"""

from datetime import date
from numbers import Number
from statistics import NormalDist

import duckdb
import pytest

from tests.support import assert_same_rows
from tests.test_queries_match_sql import SQL_STATEMENTS
from tests.worked_tables import (
    JANUARY,
    TABLES,
    OUTLIER_YEAR_TABLES,
    A,
    B,
    C,
    write_tables,
)

JULY = date(2021, 7, 1)
NEXT_JANUARY = date(2022, 1, 1)
AMOUNT = "Montant_remboursé"
BASE = "Base_de_remboursement"
BOXES = "Nombre_de_boites_remboursées"
PETROL, HYBRID = "ESSENCE", "ELEC+GAZOLE_HR"
KERNEL = NormalDist(0, 8**0.5 * 2**-0.2)

CLASS_EXAMPLES = {
    "reimbursement_monthly": (
        "code_atc, month_start, base, montant",
        [
            ("L01", JANUARY, 20, 10.12),
            ("L01", JULY, None, 7),
            ("A10", JANUARY, None, 3),
            ("A10", JULY, None, 4),
        ],
    ),
    "reimbursement_monthly_by_code": (
        "code_atc, month(month_start), montant",
        [
            ("L01", 1, 10.12),
            ("L01", 7, 7),
            ("A10", 1, 3),
            ("B01", 7, 4),
            ("L01AA01", 1, 30.5),
        ],
    ),
    "half_year_pairing_impact": (
        "code_atc, by_position, by_code, gap",
        [("A10", 7, 3, 4), ("B01", 0, 4, -4), ("L01AA01", 0, 30.5, -30.5)],
    ),
    "reimbursement_calendar_long": (
        "half, cell_no, valeur, cal_year, month_name, month_start WHERE code_atc = ' L01'",
        [
            ("head", 0, 10.12, 2021, "January", JANUARY),
            ("head", 1, 20, 2021, "January", JANUARY),
            ("head", 2, 5, 2021, None, None),
            ("tail", 0, 7, 2021, "July", JULY),
        ],
    ),
    "half_year_alignment_check": (
        "row_pos, problem, head_code, tail_code",
        [
            (1, "code_differs", "A10", "B01"),
            (2, "head_only", "Total", None),
            (0, "head_only", "L01AA01", None),
        ],
    ),
    "class_cell_accounting": (
        "fate, n_cells, total_val",
        [
            ("kept", 5, 44.12),
            ("no_month", 1, 5),
            ("unpaired", 1, 0),
            ("unpaired", 1, 30.5),
        ],
    ),
    "class_sheets_stacked": (
        "column_name, n_rows, n_absent, n_empty, n_present, max_val WHERE atc_level = 'atc2'",
        [
            (f"{AMOUNT}_2021-01", 5, 2, 1, 2, 10.125),
            (f"{AMOUNT}_2021-07", 5, 3, 0, 2, 7),
            (f"{AMOUNT}_2021-13", 5, 4, 0, 1, 5),
            (f"{BASE}_2021-01", 5, 4, 0, 1, 20),
        ],
    ),
    "stream_half_year_pairing": (
        "row_pos, same_code, n_values, tail_first",
        [(0, True, 4, True), (1, False, 2, True)],
    ),
}
PRODUCT_EXAMPLES = {
    "product_export_audit": (
        "report_year, half, footer_suspect, n_rows, n_columns, n_gaps",
        [
            (2021, "head", False, 2, 12, 0),
            (2021, "tail", False, 2, 12, 2),
            (2022, "head", True, 1, 12, 0),
        ],
    ),
    "product_csv_to_parquet": (
        "cip13, cip13_number, n_values, max_value WHERE report_year = 2021 AND row_pos <> 1",
        [
            (A, 340000000001, 2, 10),
            (A, 340000000001, 0, None),
            ("Total", None, 1, 30),
            (None, None, 0, None),
        ],
    ),
    "product_conversion_report": ("*", [("2021", 4, 6, 6, 1), ("2022", 2, 2, 4, 0)]),
    "product_year_wide": (
        "cip13, produit, montant_01, boites_01, montant_07",
        [(A, "a", 10, 2, None)],
    ),
    "product_long": (
        "cell_no, valeur, month_start, measure_name",
        [
            (0, 10, JANUARY, AMOUNT),
            (1, 2, JANUARY, BOXES),
            (0, None, JULY, AMOUNT),
            (1, None, JULY, BOXES),
        ],
    ),
    "product_class_join_inflation": (
        "report_year, code_atc5, n_pairs, true_montant, joined_montant",
        [
            (2021, "L01AA01", 4, 35, 70),
            (2021, None, 1, 30, 30),
            (2022, "L01AA01", 0, 30, 0),
        ],
    ),
    "product_listing_changes": (
        "cip13, listing, montant",
        [(B, "withdrawn", 20), (C, "launched", 5)],
    ),
    "product_non_numeric_codes": (
        "half, row_pos, cip13",
        [("head", 2, "Total"), ("tail", 2, "")],
    ),
    "product_rows_with_gaps": (
        "half, row_pos, null_columns, n_empty_cells",
        [("tail", 0, "produit", 1)],
    ),
    "product_missing_value_profile": (
        "column_name, n_cells, n_null, n_not_numeric WHERE n_null > 0 OR n_not_numeric > 0",
        [
            ("cip13", 6, 1, None),
            ("produit", 6, 1, None),
            ("code_atc2", 6, 2, None),
            ("code_atc5", 6, 2, None),
        ]
        + [(f"{AMOUNT}_2021-07", 2, 0, 1), (f"{BOXES}_2021-07", 1, 1, 0)],
    ),
    "product_class_reconciliation": (
        "product_montant, class_montant, gap, agrees",
        [(30, 30.5, -0.5, True)],
    ),
    "top_products_per_class": (
        "cost_rank, cip13, montant, class_share WHERE report_year = 2021",
        [(1, B, 20, 4 / 7), (2, A, 10, 2 / 7), (3, C, 5, 1 / 7)],
    ),
    "product_cost_drivers": ("*", [("L01", 2022, 6, 20, 1, 10, 24, 1.5, 1.6)]),
}
EXPORT_EXAMPLES = {
    "reimbursement_export_audit": (
        "* EXCLUDE (office_id)",
        [
            ("first", "atc2", 4, 1, 25, 3, "Onco", 20, 1, 1),
            ("bis", "atc2", 3, 0, 50, 2, "Onco", 45, 0, 0),
            ("bis", "atc4", 1, 0, 2, 1, "Oeil", None, 0, 0),
            ("bis", "atc5", 2, 0, 40, 2, "Élan", 40, 0, 0),
        ],
    ),
    "level_export_files_audit": (
        "atc_level, n_lines, n_s01e, l01_gap, line_change",
        [
            ("atc2", 4, 0, 0, None),
            ("atc2", 3, 0, 0, -1),
            ("atc4", 1, 1, None, 1),
            ("atc5", 2, 0, -5, 2),
        ],
    ),
    "export_csv_round_trip": (
        "libelle_atc, month_start WHERE line_id IN (3, 9)",
        [(None, None), (" ELAN", JANUARY)],
    ),
    "current_export_table": (
        "line_id, montant WHERE atc_level = 'atc2'",
        [(5, 30), (6, 15), (7, 5)],
    ),
    "export_sql_class_totals": (
        "like_pattern, n_lines, total_montant WHERE atc_level = 'atc5'",
        [("L01", 0, None), ("L01%", 2, 40), ("S01E%", 0, None)],
    ),
    "export_duplicate_lines": ("line_id, first_line_id, copy_no", [(2, 1, 2)]),
    "export_head_and_tail": (
        "row_pos, in_head, in_tail WHERE line_id IN (7, 8)",
        [(2, True, True), (0, True, True)],
    ),
    "class_labels_first_seen": (
        "libelle_atc, first_line_id, seen_order WHERE edition = 'first'",
        [("Onco", 1, 1), ("NA", 3, 2), ("Sang", 4, 3)],
    ),
    "class_label_variants": (
        "* WHERE n_spellings > 1",
        [("L01AA01", "elan", 2, 2, " ELAN")],
    ),
    "class_family_lines": ("line_id", [(10,)]),
    "short_code_lines": ("line_id, code_atc", [(3, "L")]),
    "invalid_code_counts": ("*", [("first", "atc2", "L", "NA", 1, 1)]),
    "level_reconciliation": (
        "family_code, atc2_montant, atc5_montant, atc5_gap",
        [
            ("L01", 20, None, None),
            ("B01", 1, None, None),
            ("L01", 45, 40, -5),
            ("A10", 5, None, None),
        ],
    ),
    "amount_rate_check": (
        "line_id, gap, problem",
        [(3, None, "bad_rate"), (6, 5, "mismatch")],
    ),
    "edition_comparison": (
        "atc_level, line_change, montant_change",
        [("atc2", -1, 25), ("atc4", 1, 2), ("atc5", 2, 40)],
    ),
    "edition_changes": (
        "code_atc, change_kind, first_montant, bis_montant",
        [
            ("L01", "revised", 20, 15),
            ("L01", "added", None, 30),
            ("A10", "added", None, 5),
        ]
        + [("L", "removed", 4, None), ("B01", "removed", 1, None)],
    ),
    "monthly_table_upsert": ("line_id", [(4,), (5,), (6,), (7,), (9,), (10,)]),
    "class_cost_ranking": ("*", [("Onco", 45, 1, 0.9), ("Diab", 5, 2, 1)]),
    "class_running_amount": (
        "* WHERE line_id IN (2, 5, 6)",
        [(2, 10, 20, 20), (5, 30, 30, 45), (6, 15, 45, 15)],
    ),
    "class_hierarchy_rollup": (
        "code_prefix, n_lines, montant, parent_share",
        [
            ("", 2, 40, None),
            ("L01", 2, 40, 1),
            ("L01A", 2, 40, 1),
            ("L01AA", 2, 40, 1),
            ("L01AA01", 2, 40, 1),
        ],
    ),
    "class_yearly_growth": (
        "code_atc, cal_year, cost_per_box, montant_growth, boites_growth",
        [
            ("L01", 2021, 15, None, None),
            ("L01", 2022, 10, 1, 2),
            ("A10", 2021, None, None, None),
        ],
    ),
    "class_month_pivot": (
        "cal_year, m01, m02 WHERE code_atc = 'L01'",
        [(2021, 15, None), (2022, 30, None)],
    ),
    "class_month_gaps": (
        "code_atc, gap_start, gap_end, n_months",
        [("L01", date(2021, 2, 1), date(2021, 12, 1), 11)],
    ),
    "class_monthly_outliers": (
        "month(month_start), montant, median_montant, median_deviation",
        [(12, 50, 10.5, 0.5)],
    ),
    "stream_class_monthly_totals": (
        "code_atc, month_start, n_figures, montant WHERE code_atc LIKE 'L%'",
        [
            ("L01", JANUARY, 1, 15),
            ("L01", NEXT_JANUARY, 1, 30),
            ("L01AA01", JANUARY, 1, 10),
        ],
    ),
}
VEHICLE_EXAMPLES = {
    "vehicle_duplicate_records": ("vehicle_id, first_vehicle_id, copy_no", [(2, 1, 2)]),
    "vehicle_column_profile": (
        "column_name, pct_null, null_rank WHERE n_null > 1",
        [
            ("conso_vitesse_mixte_min", 200 / 9, 49),
            ("essai_hc", 200 / 9, 50),
            ("essai_hcnox", 800 / 9, 51),
        ],
    ),
    "vehicle_segment_coverage": (
        "segment, n_rows, n_present WHERE column_name = 'essai_nox'",
        [("electric", 1, 0), ("plug_in_petrol", 0, 0), ("no_particles", 9, 8)],
    ),
    "vehicle_numeric_summary": (
        "n_present, mean_val, min_val, q1, q2, q3, max_val WHERE column_name = 'essai_co2_type_1'",
        [(8, 105, 30, 97.5, 100, 125, 160)],
    ),
    "vehicle_phase_long": (
        "quantity, bound, valeur WHERE vehicle_id = 9 AND phase = 'mixte'",
        [
            ("conso", "min", None),
            ("conso", "max", 1),
            ("co2", "min", 1),
            ("co2", "max", 1),
        ],
    ),
    "vehicle_hc_nox_imputation": (
        "* WHERE vehicle_id IN (3, 7, 8, 9)",
        [(3, 0.4, 0.1, "derived", "measured"), (8, 0.2, 0.2, "measured", "measured")],
    ),
    "vehicle_column_pruning": (
        "* WHERE verdict <> 'keep'",
        [
            ("essai_hcnox", 7, 6, 0, "sparse"),
            ("essai_particules", 7, 0, 7, "mostly_zero"),
        ],
    ),
    "vehicle_rare_energy_filter": (
        "vehicle_id, n_in_category",
        [(1, 5), (2, 5), (3, 5), (4, 5), (5, 5)],
    ),
    "vehicle_cleaning_funnel": (
        "*",
        [
            ("A_B", 2, 0, 0, 0, 0, 2),
            ("C", 3, 1, 0, 0, 0, 2),
            ("D", 2, 0, 0, 0, 1, 1),
            ("E", 2, 0, 1, 0, 0, 1),
        ],
    ),
    "vehicle_remaining_gaps": (
        "column_name, n_rows, n_null WHERE n_null > 0",
        [("essai_hcnox", 7, 6)],
    ),
    "energy_counts": (
        "energie, n_rows, count_rank",
        [(PETROL, 5, 1), ("GAZ+ELEC_HNR", 1, 2), ("GAZ_NAT.VEH", 1, 3)],
    ),
    "vehicle_clean_scored": (
        "energie, pgr_hc, pgr_cumul WHERE marque = 'C'",
        [(PETROL, 10, 130), (HYBRID, 0.125, 30.125)],
    ),
    "energy_report": (
        "*",
        [(PETROL, 5, 132, 0.4, 0.1, 0.6), (HYBRID, 1, 30.125, 0.2, 0.2, 0.2)],
    ),
    "brand_report": (
        "marque, mean_score, count_rank, score_rank, top3 WHERE energie = 'ESSENCE'",
        [
            ("A_B", 105, 1, 1, True),
            ("C", 130, 2, 2, True),
            ("D", 150, 3, 3, True),
            ("E", 170, 4, 4, False),
        ],
    ),
    "brand_counts": (
        "*",
        [
            ("A_B", 2, 1 / 3, 1),
            ("C", 2, 1 / 3, 2),
            ("D", 1, 1 / 6, 3),
            ("E", 1, 1 / 6, 4),
        ],
    ),
    "brand_segment_counts": (
        "energie, row_share, count_rank WHERE marque = 'C'",
        [(PETROL, 0.2, 2), (HYBRID, 1, 1)],
    ),
    "top_brands_versus_rest": (
        "energie, brand_group, n_brands, n_rows, mean_score",
        [
            (PETROL, "top3", 3, 4, 122.5),
            (PETROL, "rest", 1, 1, 170),
            (HYBRID, "top3", 1, 1, 30.125),
        ],
    ),
    "vehicle_emission_front": ("vehicle_id", [(1,), (2,), (3,), (6,)]),
    "vehicle_score_order": (
        "vehicle_id, row_pos, score_label WHERE row_pos < 4",
        [(6, 0, "30.12"), (1, 1, "105.00"), (2, 2, "105.00"), (3, 3, "130.00")],
    ),
    "vehicle_score_extremes": (
        "pgr_cumul, extreme WHERE vehicle_id > 5",
        [(30.125, "lowest"), (30.125, "highest")],
    ),
    "body_price_popularity": (
        "price_from, body_share, median_price",
        [(10_000, 1 / 2, 15_000), (20_000, 1 / 3, 25_000), (40_000, 1 / 6, 40_000)],
    ),
    "stream_energy_report": (
        "* WHERE marque < 'D'",
        [
            (PETROL, "A_B", 2, 105, 0.5),
            (PETROL, "C", 1, 130, 0.1),
            (HYBRID, "C", 1, 30.125, 0.2),
        ],
    ),
}
RACE_EXAMPLES = {
    "finisher_repair": (
        "nom_prenom, dossard, bib_recovered, temps_min, groupe WHERE result_id < 5",
        [
            ("A a", 7, False, 40, "Rapide"),
            ("B ", 8, True, 44, "Rapide"),
            ("C c", 9, False, 60, "Lent"),
        ],
    ),
    "race_result_corrections": (
        "dossard, first_result_id, latest_result_id, change_seconds",
        [(7, 1, 5, 1381)],
    ),
    "race_category_ranking": (
        "result_id, race_rank, category, category_rank, seconds_behind",
        [
            (1, 1, "SEH", 1, 0),
            (2, 2, None, None, None),
            (3, 3, "SEH", 2, 1141),
            (5, 4, "SEH", 3, 1381),
        ],
    ),
    "race_time_summary": ("*", [(1, 4, 52, (416 / 3) ** 0.5, 40, 43, 52, 61, 64, 18)]),
    "race_group_report": (
        "*",
        [(1, "Rapide", 2, 42, 41, 42, 43), (1, "Lent", 2, 62, 61, 62, 63)],
    ),
    "race_time_histogram": (
        "bin_from, n_finishers",
        [(40, 1), (44, 1), (48, 0), (52, 0), (56, 0), (60, 2)],
    ),
    "race_group_histogram": (
        "bin_from, n_finishers WHERE groupe = 'Lent'",
        [(40, 0), (48, 0), (56, 2)],
    ),
    "race_time_density": (
        "at_minutes, bandwidth, density WHERE groupe = 'Rapide' AND point_no = 199",
        [(44, KERNEL.stdev, (KERNEL.pdf(0) + KERNEL.pdf(4)) / 2)],
    ),
    "race_shape_statistics": (
        "groupe, skew_coefficient, kurtosis_coefficient, bimodality",
        [
            ("Rapide", 0, 1, 1),
            ("Lent", 0, 1, 1),
            ("Tous", 0, 12416 / 104**2, 104**2 / 12416),
        ],
    ),
    "stream_finish_line_windows": (
        "minute(window_start), n_finishers, n_late",
        [(0, 2, 1), (4, 2, 1)],
    ),
    "stream_race_leaderboard": (
        "race_rank, dossard, result_id",
        [(1, 8, 2), (2, 9, 3), (3, 7, 5)],
    ),
}
EXAMPLES = (
    CLASS_EXAMPLES
    | PRODUCT_EXAMPLES
    | EXPORT_EXAMPLES
    | VEHICLE_EXAMPLES
    | RACE_EXAMPLES
)


@pytest.fixture(scope="module")
def worked_tables(sample_tables, tmp_path_factory):
    return write_tables(TABLES, sample_tables, tmp_path_factory.mktemp("worked"))


@pytest.fixture(scope="module")
def spike_tables(sample_tables, tmp_path_factory):
    return write_tables(
        OUTLIER_YEAR_TABLES, sample_tables, tmp_path_factory.mktemp("spike")
    )


def normalize_numbers(rows):
    return [
        [
            round(float(value), 9) if isinstance(value, Number) else value
            for value in row
        ]
        for row in rows
    ]


@pytest.mark.parametrize(
    ("name", "kind"),
    [(name, "spike" if "outliers" in name else "worked") for name in EXAMPLES],
)
def test_query_matches_hand_computed_result(result, name):
    selection, expected = EXAMPLES[name]
    columns, _, condition = selection.partition(" WHERE ")

    rows = (
        duckdb.from_arrow(result)
        .filter(condition or "true")
        .project(columns)
        .fetchall()
    )

    assert_same_rows(normalize_numbers(rows), normalize_numbers(expected))


def test_every_query_with_sql_has_an_example():
    assert EXAMPLES.keys() == SQL_STATEMENTS.keys()
