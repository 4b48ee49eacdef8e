"""Locate regex matches in text and redact the resulting spans, using only Spark SQL functions.

Spans are zero-based, end-exclusive code point offsets. Runtime is linear in the length of the text, regardless of the
number of matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    format_string,
    lead,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tamis.functions.names import columns
from tamis.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    select_keyed_texts,
    materialize,
    join_results_as_struct,
)

CONTEXT_CHARACTERS = 32
_PAGE_CHARACTERS = 512


def select_by_rule(values: Sequence[Column | str | int | bool]) -> Column:
    """Select the value indexed by the row's ``rule`` column, without evaluating the other values."""
    case_expr = when(lit(False), None)
    for rule_index, value in enumerate(values):
        case_expr = case_expr.when(col("rule") == rule_index, value)
    return case_expr


def find_matches(
    texts: DataFrame, patterns: Sequence[str], conditions: Sequence[Column]
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each pattern in the rows that satisfy its condition.

    ``texts`` is the output of ``select_keyed_texts``. Returns the key columns, ``rule`` (the pattern index), ``start``,
    ``end``, ``match``, and the context ``before`` and ``after`` it, truncated at ``CONTEXT_CHARACTERS`` or at the
    pattern's adjacent match. Patterns must not match the empty string. Spark does not report match offsets, so they are
    computed as the cumulative length of the matches and the gaps between them.
    """
    match_arrays = [
        when(condition, regexp_extract_all("text", lit(pattern), 0))
        for pattern, condition in zip(patterns, conditions)
    ]
    gap = col("piece.gaps")
    match = col("piece.matches")
    segments = (
        texts.select(
            *DOC_KEY, "text", posexplode(array(*match_arrays)).alias("rule", "matches")
        )
        .filter(size("matches") > 0)
        .withColumn(
            "gaps", select_by_rule([split("text", pattern) for pattern in patterns])
        )
        .select(
            *DOC_KEY,
            "rule",
            posexplode(arrays_zip("gaps", "matches")).alias("ordinal", "piece"),
        )
        .select(
            *DOC_KEY,
            "rule",
            "ordinal",
            match.alias("match"),
            (F.length(gap) + F.length(match)).alias("advance"),
            right(gap, lit(CONTEXT_CHARACTERS)).alias("before"),
            left(gap, lit(CONTEXT_CHARACTERS)).alias("after_previous"),
        )
        .distinct()
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("rule", "ordinal")
    end = F.sum("advance").over(Window.partitionBy(*DOC_KEY, "rule").orderBy("ordinal"))
    return (
        segments.withColumn("after", lead("after_previous").over(doc_window))
        .filter(col("match").isNotNull())
        .withColumn("end", end)
        .select(
            *DOC_KEY,
            "rule",
            (col("end") - F.length("match")).alias("start"),
            "end",
            "match",
            "before",
            "after",
        )
    )


def collect_spans_by_document(
    docs: DataFrame, spans: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``, as an array of structs sorted by ``sort_cols``."""
    fields = [
        *sort_cols,
        *(name for name in spans.columns if name not in (*DOC_KEY, *sort_cols)),
    ]
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(struct(*fields))).alias("spans")
    )
    return join_on_doc_key(select_keyed_texts(docs), spans_by_doc).select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``docs`` with a ``[KIND]`` placeholder and update the ``n_chars`` column if present.

    ``spans`` has the key columns, ``kind``, ``start`` and ``end``. Overlapping spans are merged and use the first
    span's placeholder. Rows without spans are returned unchanged.
    """
    span_window = Window.partitionBy(*DOC_KEY).orderBy("start", desc("end"), "kind")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    redaction = when(col("start") >= col("resume"), struct("start", "resume", "kind"))
    redaction_plans = (
        spans.withColumn(
            "resume", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(redaction)).alias("cuts"),
            F.max("end").alias("resume"),
        )
    )
    joined_df, plan = join_results_as_struct(docs, materialize(redaction_plans))

    def build_redacted_text(pages: Column) -> Column:
        def render_segment(span: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return concat(
                _paged_substring(pages, span["resume"], span["start"]), placeholder
            )

        tail = _paged_substring(pages, plan["resume"], F.length("text"))
        return concat(array_join(transform(plan["cuts"], render_segment), ""), tail)

    # Wrap the pages in a single-element array so the text is split once rather than once per span.
    wrapped_pages = array(
        regexp_extract_all("text", lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}"), 0)
    )
    result = joined_df.withColumn(
        "text",
        when(plan.isNull(), col("text")).otherwise(
            transform(wrapped_pages, build_redacted_text)[0]
        ),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", when(plan.isNull(), col("n_chars")).otherwise(length)
        )
    return result.select(*columns(docs.columns))


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-size pages. ``substring`` on the full text would scan it from the beginning."""
    first_page, last_page = (
        floor(position / _PAGE_CHARACTERS).cast("int") for position in (start, end)
    )
    page_text = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substring(
        page_text, (start % _PAGE_CHARACTERS + 1).cast("int"), (end - start).cast("int")
    )
