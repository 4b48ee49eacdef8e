"""Brute-force reference implementations of the workbook jobs in plain Python, sharing no code with the library."""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import product
from xml.dom import minidom

YEARS = range(2021, 2025)
ATC_CODE_LENGTHS = {"atc2": 3, "atc3": 4, "atc4": 5, "atc5": 7}
MEASURES = [
    "Base_de_remboursement",
    "Montant_remboursé",
    "Nombre_de_boites_remboursées",
]


def _extract_text(node, tag="t"):
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def decode(content):
    """Parse XLSX bytes into ``{sheet: {(row number, column index): value}}``, or return None if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        _extract_text(item)
        for part in parts.values()
        if "Strings" in part
        for item in read_elements(part, "si")
    ]
    sheets = {}
    for sheet_element in read_elements("workbook.xml", "sheet"):
        cells = sheets[sheet_element.getAttribute("name")] = {}
        for cell in read_elements(parts[sheet_element.getAttribute("r:id")], "c"):
            letters, row = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
            column = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(letters))
                )
                - 1
            )
            cell_type = cell.getAttribute("t")
            raw_value = _extract_text(cell, "v")
            value = (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else _extract_text(cell) if cell_type else float(raw_value)
            )
            if value != "":
                cells[int(row), column] = value
    return sheets


def _get_last_row_number(sheet):
    return max([6, *(row for row, _ in sheet)])


def get_latest_workbooks(workbooks):
    sorted_workbooks = sorted(
        workbooks, key=lambda wb: (wb["received_at"], wb["workbook_id"])
    )
    return list(
        {(wb["office_id"], wb["file_name"]): wb for wb in sorted_workbooks}.values()
    )


def _get_sheet_pairs(workbooks, kinds):
    """Yield the head and tail sheets per office, year and kind, with a status string for any unavailable sheet."""
    files = {
        (wb["office_id"], wb["file_name"]): decode(wb["xlsx"])
        for wb in get_latest_workbooks(workbooks)
    }

    def get_sheet_or_status(office, year, kind, half):
        if (office, f"{year}_{half}.xlsx") not in files:
            return "no_file"
        sheets = files[office, f"{year}_{half}.xlsx"]
        return (
            "unreadable"
            if sheets is None
            else sheets.get(f"{year}_{kind}_100_non_100", "no_sheet")
        )

    for key in product({office for office, _ in files}, YEARS, kinds):
        yield *key, get_sheet_or_status(*key, "head"), get_sheet_or_status(*key, "tail")


def _get_valid_sheet_pairs(workbooks, kinds):
    return [
        pair
        for pair in _get_sheet_pairs(workbooks, kinds)
        if all(isinstance(side, dict) for side in pair[3:])
    ]


def cells(workbooks):
    for wb in workbooks:
        for sheet_name, sheet in (decode(wb["xlsx"]) or {}).items():
            for (row, column), value in sheet.items():
                if row > 6:
                    values = (value, None) if isinstance(value, str) else (None, value)
                    yield wb["workbook_id"], sheet_name, row - 7, column, sheet.get(
                        (6, column)
                    ), *values


def redelivery_changes(workbooks):
    latest = {
        (wb["office_id"], wb["file_name"]): wb for wb in get_latest_workbooks(workbooks)
    }
    for previous in get_latest_workbooks(
        [wb for wb in workbooks if wb not in latest.values()]
    ):
        file_key = previous["office_id"], previous["file_name"]
        old, new = (
            {cell[1:4]: cell[4:] for cell in cells([wb])}
            for wb in (previous, latest[file_key])
        )
        for cell_key in old.keys() | new.keys():
            if old.get(cell_key) != new.get(cell_key):
                yield *file_key, *cell_key, *old.get(cell_key, [None] * 3), *new.get(
                    cell_key, [None] * 3
                )


def statuses(workbooks):
    for *key, head, tail in _get_sheet_pairs(workbooks, [*ATC_CODE_LENGTHS, "cip13"]):
        sheet_statuses = [
            side if isinstance(side, str) else "ok" for side in (head, tail)
        ]
        row_counts = [
            None if isinstance(side, str) else _get_last_row_number(side) - 6
            for side in (head, tail)
        ]
        yield *key, *sheet_statuses, *row_counts, sheet_statuses == ["ok", "ok"]


def monthly(workbooks):
    totals_by_key = defaultdict(dict)
    for office, _, level, head, tail in _get_valid_sheet_pairs(
        workbooks, ATC_CODE_LENGTHS
    ):
        for sheet in (head, tail):
            for (row, column), value in sheet.items():
                code = head.get((row, 0), "").strip()
                label = head.get((row, 1))
                rate = head.get((row, 2))
                header = (
                    sheet.get((6, column), "").replace(" ", "_").removesuffix("_ATC2")
                )
                match = re.fullmatch(
                    rf"({'|'.join(MEASURES)}).*(20\d\d)-(0[1-9]|1[0-2])",
                    header,
                    re.DOTALL,
                )
                is_class_row = (
                    6
                    < row
                    <= min(_get_last_row_number(head), _get_last_row_number(tail))
                    and len(code) == ATC_CODE_LENGTHS[level]
                )
                if (
                    is_class_row
                    and label
                    and rate
                    and match
                    and isinstance(value, float)
                ):
                    totals = totals_by_key[
                        office,
                        level,
                        code,
                        label,
                        rate,
                        date(int(match[2]), int(match[3]), 1),
                    ]
                    totals[match[1]] = totals.get(match[1], 0) + Decimal(
                        round(value * 100)
                    ).scaleb(-2)
    return [(*key, *map(totals.get, MEASURES)) for key, totals in totals_by_key.items()]


def _parse_number(value):
    if not isinstance(value, str):
        return value
    is_decimal = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    )
    return float(value) if is_decimal and math.isfinite(float(value)) else None


def _get_cell_texts(sheet, row, columns):
    values = [sheet.get((row, column)) for column in columns]
    return [f"{value:.0f}" if isinstance(value, float) else value for value in values]


def product_pairs(workbooks, key_columns=(5,)):
    for office, year, _, head, tail in _get_valid_sheet_pairs(workbooks, ["cip13"]):
        rows = [sorted({row for row, _ in sheet if row > 6}) for sheet in (head, tail)]
        pairs = [
            (h, t)
            for h, t in product(*rows)
            if _get_cell_texts(head, h, key_columns)
            == _get_cell_texts(tail, t, key_columns)
        ]
        for head_row, tail_row in pairs[:-1]:
            measures = [
                (
                    sheet[6, column].replace(" ", "_"),
                    _parse_number(sheet.get((row, column))),
                )
                for sheet, row in ((head, head_row), (tail, tail_row))
                for column in sorted(
                    column
                    for row_number, column in sheet
                    if row_number == 6 and column >= 10
                )
            ]
            texts = _get_cell_texts(head, head_row, (0, 1, 2, 3, 4, 5, 6, 9))
            yield office, year, head_row, tail_row, *texts, *map(list, zip(*measures))


def product_rows(workbooks):
    for wb in get_latest_workbooks(workbooks):
        match = re.fullmatch(r"(202[1-4])_(head|tail)\.xlsx", wb["file_name"])
        sheet = (
            (decode(wb["xlsx"]) or {}).get(f"{match[1]}_cip13_100_non_100", {})
            if match
            else {}
        )
        columns = sorted(
            column for row_number, column in sheet if row_number == 6 and column >= 10
        )
        for row in {row for row, _ in sheet if row > 6}:
            values = [sheet.get((row, column)) for column in columns]
            values_by_type = [
                [value if isinstance(value, dtype) else None for value in values]
                for dtype in (float, str)
            ]
            row_key = (wb["office_id"], int(match[1]), match[2], row - 7)
            headers = [sheet[6, column] for column in columns]
            yield *row_key, *_get_cell_texts(
                sheet, row, range(10)
            ), headers, *values_by_type, wb["received_at"]


def product_values(workbooks):
    for *pair, headers, values in product_pairs(workbooks):
        for position, (header, value) in enumerate(zip(headers, values)):
            month_match = re.search(r"(20\d\d)-(0[1-9]|1[0-2])\Z", header)
            month_start = month_match and date(
                int(month_match[1]), int(month_match[2]), 1
            )
            measure = next(filter(header.startswith, MEASURES), None)
            yield *pair[:4], position, *pair[4:], month_start, header, value, measure


def product_audit(workbooks):
    descriptive_cols = "cip13 nom_court produit code_atc2 libelle_atc2 code_atc5 libelle_atc5 taux".split()
    null_tokens = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}
    rows_by_office_year = defaultdict(list)
    for office, year, _, _, *texts, headers, values in product_pairs(workbooks):
        row = {
            ("descriptive", name): None if text in null_tokens else text
            for name, text in zip(descriptive_cols, texts)
        }
        rows_by_office_year[office, year].append(
            row | {("measure", name): values[headers.index(name)] for name in headers}
        )
    for key, rows in rows_by_office_year.items():
        n_rows_with_nulls = sum(None in row.values() for row in rows)
        n_invalid_codes = sum(
            not (row["descriptive", "cip13"] or "").isnumeric() for row in rows
        )
        for column in rows[0]:
            yield *key, *column, sum(row[column] is None for row in rows), len(
                rows
            ), len(rows[0]), n_rows_with_nulls, n_invalid_codes
