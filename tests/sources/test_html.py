"""Tests for extracting table rows from HTML."""

from tamis.sources.html import with_table_rows
from tests.support import create_df, to_tuples

# Synthetic markup, much of it deliberately malformed.
PAGE_CASES = {
    None: [],
    "no markup": [],
    "<span>outside</span><tr></tr>": [[]],
    "<TR><Span class='a>b' id=\"c>\">x &amp; y&nbsp;&#233;</SPAN></tr>": [
        ["x & y\u00a0é"]
    ],
    "<tr><span>a<span>b</span>c</span></tr>": [["abc", "b"]],
    "<tr><span>a</span><tr><span>b</span></tr><span>c</span></tr>": [
        ["a", "b", "c"],
        ["b"],
    ],
    "<table><tr><td><span>a</td>b</table><span>c</span>": [["a"]],
    "<tr><span>a</b></br>b<br>c<img src=/x/y></span></tr>": [["abc"]],
    "<tr><span/>a<span />b</tr>": [["", ""]],
    "<!DOCTYPE x><!-- > <tr> --><STYLE><tr></style><tr><span>a<script>'<tr>'</script><![odd]>b": [
        ["ab"]
    ],
    "<tr><span>1 < 2 <3</span><track><spanner>no</spanner><scripted><span>yes": [
        ["1 < 2 <3", "yes"]
    ],
    "<tr><span>57</sp": [["57"]],
    "<tr><span>5<tr class='": [["5"]],
    "<tr><span>5<!-- <tr>": [["5"]],
}


def test_extracts_rows_and_cells_from_valid_and_malformed_html(spark):
    pages_df = create_df(
        spark, "page string, html string", [(page, page) for page in PAGE_CASES]
    )

    assert dict(to_tuples(with_table_rows(pages_df, "html"))) == PAGE_CASES


def test_supports_custom_row_and_cell_tags(spark):
    pages_df = create_df(
        spark, "page int, html string", [(1, "<ul><li><a>x</a><b>y</b></li></ul>")]
    )

    assert to_tuples(
        with_table_rows(pages_df, "html", row_tag="li", cell_tags=("a", "b"))
    ) == [(1, [["x", "y"]])]


def test_scales_to_deep_nesting_and_unmatched_end_tags(spark):
    page = "<div>" * 100_000 + "<tr><span>a" + "</p>" * 100_000 + "<a " * 100_000

    assert to_tuples(
        with_table_rows(create_df(spark, "page int, html string", [(1, page)]), "html")
    ) == [(1, [["a"]])]
