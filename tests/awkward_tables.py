"""Generate small tables of edge cases: nulls, whitespace padding, look-alike text, duplicate keys and corrupt files.

All names, figures and corrupted contents are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.workbook_builder import BANNER_ROWS, workbook

START = datetime(2024, 3, 31, tzinfo=UTC)
CODES = {"atc2": "L01", "atc3": "L01A", "atc4": "S01EA", "atc5": "L01AA71"}
EDGE_CASE_CODES = [
    None,
    "",
    "L",
    "L01",
    "l01",
    "L_1",
    "L0%",
    "S01E",
    "Total",
    "nan",
    "\U0001d40b01",
    "L01AA71X",
]
LABELS = [
    "Cœur",
    "COEUR ",
    "Été",
    "E\u0301te\u0301",
    "\u00a0ete",
    None,
    "",
    "NA",
    'a, "b"\\',
    "x\r\ny\rz\n",
    "ﬁ",
    "😀",
]
RATES = ["65%", "65%", "65%", "100%", None, "65 %", "65%\n", "1000%"]
HEADINGS = [
    "Base de remboursement 2021-01",
    "Base_de_remboursement\n2022-12",
    "Montant remboursé 2021-01",
    "Montant_remboursé_2021-01",
    "montant remboursé 2021-01",
    "Montant remboursé (a.`b`) 2021-07",
    "Montant remboursé 2022-07 ATC2",
    "Montant remboursé 2021-13",
    "Montant remboursé 2021-02\n",
    "Montant remboursé 1999-02",
    'Montant remboursé, "semestre"',
    "Nombre de boites remboursées 2020 2021-11",
    "Nombre de patients 2021-01",
    "cip13",
    None,
]
NUMBERS = [
    None,
    0.0,
    -0.0,
    0.125,
    1.015,
    0.545,
    -0.004,
    2.5,
    100.0,
    -7.775,
    123456789012.345,
]
INVALID_NUMBER_TEXTS = [None, "", "1e999", "NaN", "12d", "1,5", "7\n"]
NUMBER_TEXTS = [
    "12",
    "0.125",
    " 7.5 ",
    "+1.015",
    ".5",
    "5.",
    "1e3",
    "-2E-2",
    *INVALID_NUMBER_TEXTS,
]
PRODUCT_CODES = [
    "3400930000001",
    "3400930000002",
    "0000930000003",
    "3400930000004",
    None,
    "",
    "NA",
    "１２",
    "1.0",
    " 12",
]
TIMES = [
    None,
    "DNF",
    "59:59",
    "00:59:59",
    "01:00:00",
    "0:5:7",
    "00:52:10.4",
    "00:45:00\n",
    "０0:45:00",
    "009:999:999",
]
BIBS = [None, "", "12b", "12.9", "-3", "+4", " 5", "1234567890123456", "Diplôme"]
PRODUCT_HEADINGS = (
    "CIP13|NOM COURT|PRODUIT|Code ATC2|Libellé ATC2|Code ATC5|Libellé ATC5|Code EphMRA|Classe EphMRA|"
    "Taux de remboursement"
).split("|")
PAGE_HEADINGS = ["Pos", "Class.", "Nom", "Club", "Temps", "Categ.", "Dossard", "Extra"]


class _RowGenerator(random.Random):
    """Generate random rows for each table, using the method named after that table."""

    def moment(self):
        return START + timedelta(hours=self.randrange(3))

    def code(self, level):
        valid_code = CODES[level]
        return self.choice(
            [
                valid_code,
                valid_code,
                valid_code[:-1] + "2",
                f"\u2003{valid_code}\t",
                self.choice(EDGE_CASE_CODES),
            ]
        )

    def cells(self, values):
        headings = self.choices([*HEADINGS, ""], k=self.randrange(9))
        return [
            (
                None
                if self.random() < 0.02
                else {"heading": heading, "val": self.choice(values)}
            )
            for heading in headings
        ]

    def description(self):
        labels = [self.choice(LABELS) for _ in range(6)]
        cip13 = self.choice(PRODUCT_CODES)
        code_atc2 = self.choice(["L01", "l01", None])
        code_atc5 = self.code("atc5")
        return [
            cip13,
            *labels[:2],
            code_atc2,
            labels[2],
            code_atc5,
            *labels[3:],
            self.choice(RATES[2:5]),
        ]

    def positions(self):
        return self.sample(range(30), self.choice([0, 1, 20, 25, 25]))

    def class_rows(self, schema):
        for office, year, half, level in product(
            (1, 2, 3), (2021, 2022), ("head", "tail"), CODES
        ):
            for position in self.positions():
                text_fields = (
                    self.code(level),
                    self.choice(LABELS[4:8]),
                    self.choice(RATES[:5]),
                )
                yield office, year, half, level, position, *text_fields, self.cells(
                    NUMBERS
                ), self.moment()

    def product_rows(self, schema):
        for sheet_key in product((2, 3, 4, 5), (2021, 2022), ("head", "tail")):
            for position in self.positions():
                yield *sheet_key, position, *self.description(), self.cells(
                    NUMBER_TEXTS
                ), self.moment()
        # Add one office with enough sales for year-over-year comparisons, and with one year missing.
        for year, position in product((2021, 2022, 2024), range(60)):
            measures = (
                f"Montant remboursé {year}-01",
                f"Nombre de boites remboursées {year}-01",
            )
            cells = [
                {"heading": heading, "val": self.choice(NUMBER_TEXTS)}
                for heading in measures
            ]
            yield 6, year, "head", position, *self.description(), cells, self.moment()

    def export_lines(self, schema):
        ids = iter(self.sample(range(-(2**61), 2**61), 20_000))
        amounts = [
            None,
            *map(
                Decimal,
                ["0", "10", "10.01", "6.5", "7.5", "7.51", "-10", "99999999999.99"],
            ),
        ]
        months = [
            None,
            *(
                date(year, month, 1)
                for year in (2020, 2021, 2023)
                for month in range(1, 13)
            ),
        ]
        for office, edition, level in product((1, 2, 3), ("first", "bis"), CODES):
            for _ in range(300 if office == 1 else self.choice([0, 1, 7, 30])):
                text_fields = self.code(level), self.choice(LABELS), self.choice(RATES)
                data = *text_fields, self.choice(months), *self.choices(amounts, k=3)
                for _ in range(self.choice([1, 1, 1, 3])):
                    yield next(ids), office, edition, level, *data, self.moment()

    def energy(self):
        common_types = [
            "ESSENCE",
            "ELEC+ESSENC HR",
            "ELEC+ESSENC-HR",
            "GAZ+ELEC HNR",
            "ELEC+GAZOLE HR",
            "ELECTRIC",
        ]
        return self.choice(
            [*common_types, "GAZ NAT.VEH", None, f"ESSENCE {self.randrange(25)}"]
        )

    def vehicles(self, schema):
        null_ratios = {
            "essai_co2_type_1": 0.1,
            "essai_hc": 0.3,
            "essai_nox": 0.3,
            "essai_hcnox": 0.6,
        }
        null_ratios |= {
            "prix_vehicule": 0.1,
            "cylindree": 0.04,
            "poids_a_vide": 0.02,
            "masse_om_max": 1.0,
        }
        null_ratios |= {
            "conso_vitesse_mixte_min": 0.05,
            "conso_elec_min": 0.5,
            "puissance_fiscale": 0.055,
        }
        string_values = [
            "A B",
            "A-B",
            "a b",
            "B.M.",
            "Ë",
            "Z",
            "",
            "GAZ+ELEC HNR",
            None,
        ]
        for vehicle_id in range(-20, 480):
            row = {
                field.name: self.choice(
                    string_values
                    if field.type == pa.string()
                    else [0.0, 0.125, 0.1, 0.3, -0.004, 2.0]
                )
                for field in schema
            }
            row |= {
                "vehicle_id": vehicle_id,
                "energie": self.energy(),
                "masse_om_min": 0.0,
                "nombre_rapports": 0.1,
            }
            row["prix_vehicule"] = self.choice(
                [-1.0, 0.0, 9999.99, 10000.0, 15000.0, 19000.5]
            )
            record = [
                None if self.random() < null_ratios.get(name, 0) else value
                for name, value in row.items()
            ]
            for copy_index in range(3 if vehicle_id % 100 == 0 else 1):
                yield vehicle_id + 1001 * copy_index, *record[1:]

    def vehicle_files(self, schema):
        column_names = [
            "Marque",
            "MARQUE",
            "Mode\u0300le",
            '"Poids à-vide"',
            "Essai HC",
            "Essai Nox",
            "Œuvre; ß",
            "",
        ]
        quoted_fields = ['"7,5"', '"a;b"', '"c\r\n""d"""', '17" e']
        fields = [
            "1,5",
            "-2",
            "0,25",
            "+3",
            "4",
            "1.5",
            "5,",
            " 6",
            "",
            "NA",
            *quoted_fields,
        ]
        for file_id, text in enumerate([None, "", "\ufeff\r\n", "Marque"]):
            yield file_id, "empty.csv", START, text
        for file_id in range(4, 16):
            header = [
                f'"{name}"' if ";" in name else name
                for name in self.sample(column_names, self.randrange(3, 9))
            ]
            lines = [
                ";".join(
                    ["Energie", "Conso vitesse mixte Min", "Essai CO2 type 1", *header]
                )
            ]
            for _ in range(self.randrange(1, 30)):
                n_fields = len(header) + self.choice([-3, 0, 0, 0, 0, 1])
                values = (
                    self.choices(fields, k=n_fields)
                    if file_id % 3
                    else ["1234567890123456789"] * n_fields
                )
                lines.append(
                    ";".join(
                        [self.energy() or "", *self.choices(fields[:6], k=2), *values]
                    )
                )
                lines.extend(self.choice([[], [], [], [""], [" "], ['""']]))
            line_ending = self.choice(["\n", "\r\n"])
            text = (
                self.choice(["", "\ufeff", line_ending])
                + line_ending.join(lines)
                + self.choice(["", line_ending])
            )
            yield file_id, "catalogue.csv", START, text

    def time(self, min_minutes=35, max_minutes=85):
        minutes = self.randint(min_minutes, max_minutes)
        valid_time = (
            f"{minutes // 60:02d}:{minutes % 60:02d}:{self.choice(['00', '59'])}"
        )
        return (
            self.choice(TIMES)
            if self.random() < 0.15 and min_minutes < max_minutes
            else valid_time
        )

    def bib(self):
        return self.choice(BIBS) if self.random() < 0.3 else str(self.randrange(1, 25))

    def finishers(self, schema):
        ids = count(1)
        race_specs = [
            (200, 35, 85),
            (1, 50, 50),
            (8, 61, 61),
            (27, 20, 40),
            (16, 70, 200),
            (2, 59, 60),
            (64, 58, 62),
        ]
        for race_id, (n_finishers, min_minutes, max_minutes) in enumerate(race_specs):
            for _ in range(n_finishers):
                finished_at = START + timedelta(
                    seconds=self.choice([0, 239.999999, 240, 3600])
                )
                received_at = finished_at + timedelta(
                    seconds=self.choice([0, 600, 600.000001, 300_000])
                )
                names = self.choices([None, "", "Zoé"], k=3)
                category = self.choice(["SEH", "SEH", "seh", "ÉSP", self.bib()])
                result = (
                    self.time(min_minutes, max_minutes),
                    category,
                    self.bib(),
                    self.choice([finished_at] * 9 + [None]),
                    received_at,
                )
                yield from [(next(ids), race_id, *names, *result)] * self.choice(
                    [1, 1, 1, 3]
                )

    def span(self, text):
        templates = ["<span>{}</span>"] * 12 + [
            "<SPAN class=x>&nbsp;{}\n</SPAN>",
            "<span><b>{}</b><br></span>",
        ]
        return f"<td>{self.choice([*templates, '<span>{}<!-- <span>no</span> -->']).format(text or '')}</td>"

    def race_pages(self, schema):
        yield from (
            (page_id, 1, f"u{page_id}", START, html)
            for page_id, html in enumerate([None, "", "<h1>Error</h1>"])
        )
        for page_id in range(3, 24):
            header = self.choice(
                [PAGE_HEADINGS] * 5 + [PAGE_HEADINGS[:5], ["Nom", *PAGE_HEADINGS[1:]]]
            )
            rows = [["Banner"], [], *[["x", ""]] * self.choice([3, 3, 3, 3, 4]), header]
            for rank in map(str, range(1, self.choice([1, 2, 30, 95]))):
                names = self.choices(
                    [
                        "D&#x27;Arc",
                        "Zo&eacute;",
                        "A &amp; B",
                        "<span>Nested</span>",
                        "",
                    ],
                    k=2,
                )
                rows.append(
                    [
                        rank,
                        rank,
                        *names,
                        self.time(),
                        self.choice(["SEH", "SEH", ""]),
                        self.bib(),
                        "pdf",
                    ]
                )
            body = "".join(
                f"<tr>{''.join(map(self.span, row))}</TR>"
                for row in [*rows, ["Page", "1"]]
            )
            html = f"<script>'<tr><span>no</span></tr>'</script><table>{body}</table>"
            truncated_html = html[: html.rindex(">", 0, len(html) * 3 // 4) + 1]
            yield page_id, page_id % 4, f"u{self.randrange(14)}", self.moment(), self.choice(
                [html, html, truncated_html]
            )

    def sheet(self, kind):
        fixed_headings = (
            PRODUCT_HEADINGS if kind == "cip13" else ["Code", "Libellé", "Taux"]
        )
        headings = self.choices(HEADINGS[:-1], k=self.randrange(1, 8))
        rows = []
        for _ in range(self.choice([0, 3, 9, 12])):
            if kind == "cip13":
                fixed_values = [
                    self.choice([3400930000001, *PRODUCT_CODES]),
                    *self.description()[1:],
                ]
            else:
                fixed_values = [
                    self.code(kind),
                    self.choice(LABELS[3:9]),
                    self.choice(RATES[:5]),
                ]
            values = self.choices(
                [*NUMBERS, *NUMBERS, *NUMBER_TEXTS], k=self.randrange(len(headings) + 1)
            )
            rows.append([] if self.random() < 0.15 else [*fixed_values, *values])
        return [*BANNER_ROWS, [*fixed_headings, *headings], *rows]

    def workbooks(self, schema):
        ids = iter(self.sample(range(1000), 1000))
        yield next(ids), 9, "Copy of 2021_head.xlsx", START, workbook(
            {"Notes": self.sheet("atc2")}
        )
        for office, year, half in product(
            (1, 2, 3, 4), (2020, 2021, 2022), ("head", "tail")
        ):
            for _ in range(self.choice([0, 1, 1, 1, 1, 2, 3, 3])):
                kinds = self.sample([*CODES, "cip13"], self.choice([4, 5, 5]))
                content = workbook(
                    {f"{year}_{kind}_100_non_100": self.sheet(kind) for kind in kinds}
                )
                content = self.choice(
                    [content] * 20 + [None, b"", content[:300], b"<html>"]
                )
                yield next(ids), office, f"{year}_{half}.xlsx", self.moment(), content


TABLES = "workbooks class_rows product_rows export_lines vehicle_files vehicles race_pages finishers".split()


def write_edge_case_tables(schema_folder: str, folder: Path, seed: int = 1) -> str:
    for name in TABLES:
        schema, generator = pq.read_schema(
            f"{schema_folder}/{name}.parquet"
        ), _RowGenerator(seed)
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in getattr(generator, name)(schema)
        ]
        generator.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(schema_folder: str, folder: Path) -> str:
    for name in (*TABLES, "race_layout_pages"):
        pq.write_table(
            pq.read_schema(f"{schema_folder}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)
