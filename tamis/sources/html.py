"""Decode saved HTML pages and extract their table rows on the executors."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tamis.runtime import rebalance, register_pickle_by_value
from tamis.sources.charsets import page_charset, decode_page
from tamis.sources.folders import FolderListing, UnusableFileError

register_pickle_by_value(__name__)

# Tokenizing with this regex is several times faster than html.parser and consistent across Python versions.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style)[\s/>] .*? (?:</\1\s*>|\Z)                                  # code, with all it holds
      | (/?) ([a-z][^\s/>]*+) (?:=\s*+"[^"]*+"|=\s*+'[^']*+'|/(?!>)|[^/>])*+ (/?)>  # a tag
      | !-- .*? (?:-->|\Z)                                                        # a comment
      | [a-z/!?] [^>]*+ >?                                                        # a declaration or a cut-off tag
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGES_PER_BATCH = 64


def _parse_table_rows(
    page: str | None, row_tag: str, cell_tags: Collection[str]
) -> list[list[str]]:
    """Return the cell text for each row. An unclosed element ends with its parent or at the end of the page."""
    rows = []
    open_rows = []
    open_cells = []
    open_tags = []
    open_counts = defaultdict(int)
    tokens = iter(_MARKUP_PATTERN.split(page or "")[1:])
    for _, is_end_tag, tag, is_self_closing, text_after in zip(
        *[tokens] * (_MARKUP_PATTERN.groups + 1)
    ):
        tag = tag and tag.lower()
        if tag and not is_end_tag and tag not in _VOID_TAGS:
            open_tags.append(tag)
            open_counts[tag] += 1
            if tag == row_tag:
                rows.append([])
                open_rows.append(rows[-1])
            elif tag in cell_tags:
                open_cells.append([])
                for row in open_rows:
                    row.append(open_cells[-1])
        closed_tag = None
        while (
            (is_end_tag or is_self_closing) and closed_tag != tag and open_counts[tag]
        ):
            closed_tag = open_tags.pop()
            open_counts[closed_tag] -= 1
            if closed_tag == row_tag:
                open_rows.pop()
            elif closed_tag in cell_tags:
                open_cells.pop()
        if text_after:
            for cell in open_cells:
                cell.append(unescape(text_after))
    return [["".join(cell) for cell in row] for row in rows]


def with_saved_html(df: DataFrame, folder: FolderListing) -> DataFrame:
    """Add the decoded ``html`` and declared ``charset`` of the saved page at each ``path`` in ``folder``.

    If decoding fails, ``html`` is null and ``problem`` holds the error. All three are null when ``path`` is null.
    """

    def decode_content(
        content: bytes | None,
    ) -> tuple[str | None, str | None, str | None]:
        if content is None:
            return None, None, None
        charset = page_charset(content)
        try:
            return decode_page(content, charset), charset, None
        except UnusableFileError as error:
            return None, charset, str(error)

    return folder.read_each(
        df, decode_content, "html string, charset string, problem string"
    )


def with_table_rows(
    pages: DataFrame,
    html_col: str,
    row_tag: str = "tr",
    cell_tags: Collection[str] = ("span",),
) -> DataFrame:
    """Replace ``html_col`` with a ``rows`` column holding the cell text of every row element in the page.

    Nested rows and cells are included, in start tag order. HTML entities are decoded and whitespace is not trimmed.
    Each page remains a single record, so its header can be looked up without a join.
    """
    schema = StructType(
        [*pages.drop(html_col).schema, *StructType.fromDDL("rows array<array<string>>")]
    )
    rows_type = pa.list_(pa.list_(pa.string()))

    def extract_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                rows = [
                    _parse_table_rows(page, row_tag, cell_tags)
                    for page in chunk[html_col].to_pylist()
                ]
                yield chunk.drop_columns([html_col]).append_column(
                    "rows", pa.array(rows, rows_type)
                )

    return rebalance(pages).mapInArrow(extract_rows, schema)
