"""Test the HTML scraping jobs against a reference DOM parser written in plain Python."""

import html
import re
import statistics
from collections import defaultdict
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from tamis.plans.races import jobs, queries
from tamis.runtime import new_scratch_path
from tamis.sources.outputs import read_published
from tamis.sources.tables import read_table
from tests.support import assert_same_rows, create_df, read_table_rows, to_tuples

HEADERS = ["Class.", "Nom", "Club", "Temps", "Categ.", "Dossard"]


def extract_span_texts(page):
    markup = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page["html"] or "")
    stack = [Element("page")]
    for closing, tag, text in re.findall(r"<(/?)([!\w]+)[^>]*>|([^<]+)", markup):
        if text:
            SubElement(stack[-1], "text").text = html.unescape(text)
        elif not closing:
            stack.append(SubElement(stack[-1], tag.lower()))
        elif depths := [
            depth for depth, element in enumerate(stack) if element.tag == tag.lower()
        ]:
            del stack[depths[-1] :]
    return [
        ["".join(span.itertext()).strip() for span in row.iter("span")]
        for row in stack[0].iter("tr")
    ]


def results(page):
    rows = [list(filter(None, spans)) for spans in extract_span_texts(page)]
    if len(rows) < 6 or not set(HEADERS) <= set(rows[5]):
        return
    for position, cells in list(enumerate(rows))[6:91]:
        rank, name, club, time, category, bib = (
            dict(enumerate(cells)).get(rows[5].index(h)) for h in HEADERS
        )
        bibs = [
            value
            for value in (bib, category)
            if re.fullmatch(r"[+-]?[0-9]{1,15}(\.[0-9]+)?", value or "")
        ]
        time_match = re.fullmatch("([0-9]{1,3}):([0-9]{1,3}):[0-9]{1,3}", time or "")
        if bibs:
            minutes = time_match and 60 * int(time_match[1]) + int(time_match[2])
            runner = (
                rank,
                f"{name or ''} {club or ''}",
                time,
                int(bibs[0].split(".")[0]),
                minutes,
            )
            yield page["page_id"], position, page["race_id"], *runner


def test_table_rows_match_reference_parser(spark, tables):
    expected = [
        (page["page_id"], position, len(spans), list(filter(None, spans)))
        for page in read_table_rows(tables, "race_pages")
        for position, spans in enumerate(extract_span_texts(page))
    ]

    assert_same_rows(queries.html_table_rows(spark, tables), expected)


def test_results_match_reference_parser(spark, tables):
    expected = [
        result
        for page in read_table_rows(tables, "race_pages")
        for result in results(page)
    ]

    assert expected
    assert_same_rows(queries.race_pages_to_results(spark, tables), expected)


def test_study_matches_numpy_and_publishes_consistent_tables(spark, tables, tmp_path):
    sorted_pages = sorted(
        read_table_rows(tables, "race_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    groups = defaultdict(list)
    pages_without_results = []
    for page in {page["url"]: page for page in sorted_pages}.values():
        times = [result[-1] for result in results(page) if result[-1] is not None]
        pages_without_results += [] if times else [(page["page_id"],)]
        for minutes in times:
            for group in ("Tous", "Rapide" if minutes < 60 else "Lent"):
                groups[page["race_id"], group].append(minutes)
    expected = [
        (
            *key,
            len(x),
            statistics.fmean(x),
            statistics.stdev(x) if x[1:] else None,
            min(x),
        )
        + (*np.quantile(x, [0.25, 0.5, 0.75]), max(x))
        for key, x in groups.items()
    ]

    assert_same_rows(queries.race_time_study(spark, tables), expected)

    jobs.run_study(read_table(spark, tables, "race_pages"), str(tmp_path), cut=50)
    finishers_df = read_published(spark, f"{tmp_path}/finishers")
    assert finishers_df.filter("(temps_min < 50) <> (groupe = 'Rapide')").isEmpty()
    assert to_tuples(
        read_published(spark, f"{tmp_path}/histogram").groupBy().sum("n_finishers")
    ) == [(finishers_df.count(),)]
    assert read_published(spark, f"{tmp_path}/density").count() % 200 == 0
    assert_same_rows(
        read_published(spark, f"{tmp_path}/pages_without_results").select("page_id"),
        pages_without_results,
    )


def create_pages_df(spark, *page_tables):
    """Create a DataFrame with one HTML page per table of cells. The runners are synthetic test data."""
    markup = [
        "".join(
            "<tr>" + "".join(f"<td><span>{cell}</span></td>" for cell in row) + "</tr>"
            for row in rows
        )
        for rows in page_tables
    ]
    rows = [(page_id, 1, f"page{page_id}", page) for page_id, page in enumerate(markup)]
    return create_df(
        spark, "page_id bigint, race_id bigint, url string, html string", rows
    )


def test_scraping_respects_row_bounds_and_quarantines_invalid_pages_and_rows(
    spark, tmp_path
):
    runners = [
        ["1", "A", "a", "0:40:00", "", "7"],
        ["2", "B", "b", "0:41:00", "SEH", ""],
        ["3", "C", "c", "", "", "9"],
    ]
    pages_df = create_pages_df(
        spark, [["Banner"], HEADERS, *runners], [["Banner"], HEADERS[:-1], *runners]
    )

    results_df = jobs.scrape_results(pages_df, str(tmp_path), header_row=1, last_row=3)

    assert to_tuples(results_df) == [(0, 2, 1, "1", "A a", "0:40:00", 7, 40)]
    assert to_tuples(
        read_published(spark, f"{tmp_path}/rejected_rows").select("page_id", "row_pos")
    ) == [(0, 3)]
    assert to_tuples(read_published(spark, f"{tmp_path}/pages_without_header")) == [
        (1, 1, "page1", ["Dossard"])
    ]


def run_scrape_any_layout(pages_df):
    return jobs.scrape_any_layout(pages_df, new_scratch_path(pages_df.sparkSession))


def test_any_layout_matches_header_variants_and_reports_pages_without_header(
    spark, tmp_path
):
    pages_df = create_pages_df(
        spark,
        [
            ["CLASS. GÉNÉRAL", "Nom/Prénom", "Club", "Temps."],
            ["1", "DUPONT Jean", "AC Lille", "0:40:00"],
        ],
        [
            ["# Dossard", "Temps réel", "Temps officiel", "Nom de famille"],
            ["7", "0:40:50", "0:41:00", "MARTIN"],
        ],
        [["Temps couvert", "12 °C"], ["N°", "Qui", "Durée"], ["1", "PETIT", "0:42:00"]],
    )

    results_df = jobs.scrape_any_layout(pages_df, str(tmp_path)).select(
        "classement", "nom_prenom", "dossard", "temps_min"
    )

    assert_same_rows(
        results_df, [("1", "DUPONT Jean", None, 40), (None, "MARTIN", 7, 41)]
    )
    assert to_tuples(
        read_published(spark, f"{tmp_path}/pages_without_header").select("n_rows")
    ) == [(3,)]


def test_any_layout_aligns_rows_with_missing_or_extra_cells(spark):
    rows = [
        ["Class.", "Nom", "Club", "Categ.", "Temps", "Dossard"],
        ["1", "A", "SEH", "0:40:00", "7"],
        ["2", "MARTIN", "Zoé", "M1F", "0:41:00", "Record", "8"],
        ["PETIT", "Luc", "SEH", "0:42:00", "Record", "9"],
        ["4", "DURAND", "Eva", "SEF", "10"],
        ["Temps limite", "2:30:00"],
        ["Page", "1", "Suivante"],
    ]

    results_df = run_scrape_any_layout(create_pages_df(spark, rows))

    assert_same_rows(
        results_df.select("classement", "nom_prenom", "categ", "temps_min", "dossard"),
        [
            ("1", "A", "SEH", 40, 7),
            ("2", "MARTIN Zoé", "M1F", 41, 8),
            (None, "PETIT Luc", "SEH", 42, 9),
            ("4", "DURAND Eva", "SEF", None, 10),
        ],
    )


def test_any_layout_detects_multiple_headers_and_skips_banners_and_footers(spark):
    men = [
        ["Rang", "DOSSARD", "Nom", "Prénom", "Club", "Chrono"],
        ["1", "12", "A", "a", "Team", "0:40:00"],
    ]
    women = [
        ["Time", "Name", "Bib"],
        ["1:01:00", "B b", ""],
        ["", "C c", "14"],
        ["DNF", "D d", "15"],
    ]
    pages_df = create_pages_df(
        spark,
        [["Banner"], ["10 km", "0:35:00"], *men, ["Women"], *women, ["Page", "1"]],
        [["Error"]],
    )

    columns = [
        "row_pos",
        "header_row",
        "classement",
        "nom_prenom",
        "dossard",
        "temps_min",
    ]
    results_df = run_scrape_any_layout(pages_df).select(columns)

    assert_same_rows(
        results_df,
        [
            (3, 2, "1", "A a", 12, 40),
            (6, 5, None, "B b", None, 61),
            (7, 5, None, "C c", 14, None),
        ]
        + [(8, 5, None, "D d", 15, None)],
    )


def test_any_layout_parses_nested_table_without_end_tags(spark):
    inner_table = "<table><tr><th>Bib<th>Name<th>Time<tr><td>7<td>A a<td>0:40:00<TR><TD>8</TD><TD>B b<TD>1:02:00</table>"
    page = f"<table><tr><td>Menu</td><td>{inner_table}</td></tr></table>"

    results_df = run_scrape_any_layout(
        create_df(spark, "page_id int, race_id int, html string", [(1, 1, page)])
    )

    assert_same_rows(
        results_df.select("dossard", "nom_prenom", "temps_min"),
        [(7, "A a", 40), (8, "B b", 62)],
    )


def test_any_layout_realigns_shifted_cells(spark):
    rows = [
        [*HEADERS, "Extra"],
        ["1", "A", "", "0:40:00", "", "7", "Diplôme"],
        ["2", "B", "0:41:00", "SEH", "8", "Diplôme"],
        ["3", "C", "c", "0:42:00", "9", "Diplôme"],
        ["4", "D", "0:43:00", "M1F", "Diplôme"],
        ["5", "E", "DNF", "SEH", "11", "Diplôme"],
    ]

    results_df = run_scrape_any_layout(create_pages_df(spark, rows)).select(
        "nom_prenom", "temps", "categ", "dossard", "realigned"
    )

    assert_same_rows(
        results_df,
        [
            ("A", "0:40:00", None, 7, False),
            ("B", "0:41:00", "SEH", 8, True),
            ("C c", "0:42:00", None, 9, True),
            ("D", "0:43:00", "M1F", None, True),
            ("E", "DNF", "SEH", 11, True),
        ],
    )


def test_any_layout_is_superset_of_fixed_layout_and_recovers_all_timed_rows(
    spark, sample_tables
):
    columns = ["page_id", "row_pos", "dossard", "temps_min"]
    fixed_layout_rows = set(
        to_tuples(
            queries.race_pages_to_results(spark, sample_tables).select(columns).dropna()
        )
    )
    results_df = queries.race_pages_any_layout(spark, sample_tables).dropna(
        subset="temps_min"
    )
    assert results_df.filter("page_table = 'race_layout_pages'").count() > 1000
    any_layout_rows = set(
        to_tuples(results_df.filter("page_table = 'race_pages'").select(columns))
    )
    timed_rows = {
        (page["page_id"], position)
        for page in read_table_rows(sample_tables, "race_pages")
        for position, spans in enumerate(extract_span_texts(page))
        if any(re.fullmatch(r"\d+:\d+:\d+", text) for text in spans)
    }

    assert fixed_layout_rows < any_layout_rows
    assert {row[:2] for row in any_layout_rows} == timed_rows
