"""Data quality checks for the monthly exports: row counts, duplicates, malformed codes and reconciliation of totals."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    struct,
    substring,
    when,
)

from tamis.functions.accents import spelling_key
from tamis.functions.numbers import MONEY_TYPE, money_sum, sum_money, or_zero
from tamis.functions.text import regex_extract
from tamis.operators.aggregates import distinct_values
from tamis.operators.cleaning import find_duplicate_rows
from tamis.operators.columns import with_column_no_pushdown
from tamis.operators.ordering import get_head_and_tail
from tamis.plans.exports.files import DATA_COLUMNS, EDITIONS, FILE_KEY, LINE_COLUMNS
from tamis.plans.reimbursement import CODE_LENGTHS, LEVELS, code_length
from tamis.sources.sql import sql_query

# Antineoplastic agents, the costliest therapeutic class, whose total the audits compare across levels.
AUDITED_CLASS = "L01"
# Antiglaucoma preparations, the family whose lines the audits list.
AUDITED_FAMILY = "S01E"

_PATTERN_TOTAL_SQL = """struct(
    :{name} AS like_pattern,
    count_if(code_atc LIKE :{name}) AS n_lines,
    CAST(sum(montant) FILTER (WHERE code_atc LIKE :{name}) AS DECIMAL(20, 2)) AS total_montant
)"""


def _is_short_code() -> Column:
    return length("code_atc") < code_length()


def _is_malformed_code() -> Column:
    return length("code_atc") != code_length()


def file_summary(
    lines: DataFrame, class_code: str = AUDITED_CLASS, by: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Summarize each file: lines, duplicates, total, labels, costliest label, ``class_code`` total and malformed codes.

    A single scan is aggregated by distinct line, then label, then file, so each stage shuffles less than the previous.
    """
    code = col("code_atc")
    copies = col("copies")
    label = col("libelle_atc")
    in_class = when(code_length() == len(class_code), code == class_code).otherwise(
        code.startswith(class_code)
    )
    distinct_lines = lines.groupBy(*by, *DATA_COLUMNS).agg(count("*").alias("copies"))
    amount = col("montant") * copies
    label_stats_df = distinct_lines.groupBy(*by, label).agg(
        F.sum(copies).alias("n_lines"),
        F.sum(copies - 1).alias("n_duplicates"),
        sum_money(amount).alias("total"),
        money_sum(when(in_class, amount)).alias("class_total"),
        F.sum(when(_is_short_code(), copies).otherwise(0)).alias("n_short_codes"),
        F.sum(when(_is_malformed_code(), copies).otherwise(0)).alias("n_bad_codes"),
    )
    return label_stats_df.groupBy(*by).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_duplicates").alias("n_duplicates"),
        sum_money("total").alias("total_montant"),
        count("*").alias("n_labels"),
        F.min(when(label.isNotNull(), struct(-col("total"), label)))[
            "libelle_atc"
        ].alias("top_label"),
        money_sum("class_total").alias(f"{class_code.lower()}_montant"),
        F.sum("n_short_codes").alias("n_short_codes"),
        F.sum("n_bad_codes").alias("n_bad_codes"),
    )


def level_summary(
    lines: DataFrame, class_code: str = AUDITED_CLASS, family: str = AUDITED_FAMILY
) -> DataFrame:
    """Compute ``file_summary`` per edition and level, adding the line count of ``family`` and two comparisons.

    The gap column is the class total minus its total at the top level, and ``line_change`` is the change in line
    count from the first edition to the second.
    """
    by, (first_edition, second_edition) = ["edition", "atc_level"], EDITIONS
    family_counts_df = lines.groupBy(*by).agg(
        count_if(col("code_atc").startswith(family)).alias(f"n_{family.lower()}")
    )
    total = col(f"{class_code.lower()}_montant")
    n_lines = col("n_lines")
    edition = col("edition")
    top_level_total = F.max(when(col("atc_level") == LEVELS[0], total)).over(
        Window.partitionBy("edition")
    )
    first_edition_count = F.max(when(edition == first_edition, n_lines)).over(
        Window.partitionBy("atc_level")
    )
    comparisons = {
        f"{class_code.lower()}_gap": (total - top_level_total).cast(MONEY_TYPE),
        "line_change": when(
            edition == second_edition, n_lines - or_zero(first_edition_count)
        ),
    }
    return (
        file_summary(lines, class_code, by)
        .join(family_counts_df, by)
        .withColumns(comparisons)
    )


def class_totals(
    lines: DataFrame,
    patterns: Sequence[str] = (
        AUDITED_CLASS,
        f"{AUDITED_CLASS}%",
        f"{AUDITED_FAMILY}%",
    ),
) -> DataFrame:
    """Count the matching lines and sum their amount per file and ``LIKE`` pattern. The sum is null if none match."""
    parameters = {f"pattern_{index}": pattern for index, pattern in enumerate(patterns)}
    totals_sql = ", ".join(_PATTERN_TOTAL_SQL.format(name=name) for name in parameters)
    statement = f"SELECT {', '.join(FILE_KEY)}, inline(array({totals_sql})) FROM exports GROUP BY {', '.join(FILE_KEY)}"
    return sql_query(lines.sparkSession, statement, {"exports": lines}, parameters)


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that duplicate an earlier line in their file, with the first line's ID and the copy number."""
    duplicates_df = find_duplicate_rows(
        lines.select(*LINE_COLUMNS),
        [*FILE_KEY, *DATA_COLUMNS],
        "line_id",
        first="first_line_id",
    )
    return duplicates_df.select("line_id", *FILE_KEY, "first_line_id", "copy_no")


def rank_labels_by_first_occurrence(lines: DataFrame) -> DataFrame:
    """Return each file's distinct labels, numbered in order of first occurrence."""
    return distinct_values(
        lines, "libelle_atc", "line_id", by=FILE_KEY
    ).withColumnRenamed("first", "first_line_id")


def preview_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` lines of each file, with their positions."""
    preview_columns = ["code_atc", "month_start", "montant"]
    preview_df = get_head_and_tail(
        lines.select("line_id", *FILE_KEY, *preview_columns), FILE_KEY, "line_id", n
    )
    return preview_df.select(
        "line_id", *FILE_KEY, "row_pos", "in_head", "in_tail", *preview_columns
    )


def filter_by_family(
    lines: DataFrame, family: str = AUDITED_FAMILY, level: str = "atc4"
) -> DataFrame:
    """Return the lines at ``level`` whose code starts with ``family``."""
    family_lines = lines.filter(
        (col("atc_level") == level) & col("code_atc").startswith(family)
    )
    return family_lines.select("line_id", "office_id", "edition", "code_atc")


def short_code_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose code is too short for their level. These are subtotals that leaked into the data."""
    return lines.filter(_is_short_code()).select(*LINE_COLUMNS)


def malformed_code_lines(
    lines: DataFrame, output_columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Return the lines whose code is too short or too long for their level."""
    return lines.filter(_is_malformed_code()).select(*output_columns)


def invalid_code_counts(lines: DataFrame) -> DataFrame:
    """Count the lines and distinct offices for each malformed code and label."""
    grouped = malformed_code_lines(lines).groupBy(
        "edition", "atc_level", "code_atc", "libelle_atc"
    )
    return grouped.agg(
        count("*").alias("nb_lignes"), count_distinct("office_id").alias("n_offices")
    )


def reconcile_levels(lines: DataFrame) -> DataFrame:
    """Return each top-level class's amount at all four levels, and each lower level's gap, which should be 0.

    Every code is prefixed with its top-level class code, so grouping by that prefix avoids three joins.
    """
    top_level, *lower_levels = LEVELS
    is_top_level = col("atc_level") == top_level
    level_totals = [
        money_sum(when(col("atc_level") == level, col("montant"))).alias(
            f"{level}_montant"
        )
        for level in LEVELS
    ]
    family_totals_df = (
        lines.filter(~is_top_level | ~_is_malformed_code())
        .groupBy(
            "office_id",
            "edition",
            substring("code_atc", 1, CODE_LENGTHS[top_level]).alias("family_code"),
        )
        .agg(bool_or(is_top_level).alias("is_family"), *level_totals)
    )
    gaps = {
        f"{level}_gap": (col(f"{level}_montant") - col(f"{top_level}_montant")).cast(
            MONEY_TYPE
        )
        for level in lower_levels
    }
    return family_totals_df.filter("is_family").drop("is_family").withColumns(gaps)


def find_rate_mismatches(lines: DataFrame, tolerance: int = 1) -> DataFrame:
    """Return the lines with an unparseable rate, or an amount that differs from base * rate by over ``tolerance``."""
    percent = regex_extract("taux", r"\A([0-9]{1,3})%\z").cast("smallint")
    parsed_df = with_column_no_pushdown(
        lines.dropna(subset=["base", "montant"]), "percent", percent
    )
    expected_amount = col("base") * col("percent") * lit(Decimal("0.01"))
    gap = col("montant") - expected_amount
    return parsed_df.filter(col("percent").isNull() | (F.abs(gap) > tolerance)).select(
        "line_id",
        "taux",
        "base",
        "montant",
        expected_amount.cast("decimal(24,4)").alias("expected_montant"),
        gap.cast("decimal(24,4)").alias("gap"),
        when(col("percent").isNull(), "bad_rate")
        .otherwise("mismatch")
        .alias("problem"),
    )


def find_label_variants(lines: DataFrame) -> DataFrame:
    """Group each code's labels that differ only in case, accents or padding, and report the most frequent spelling."""
    spelling_counts_df = (
        lines.dropna(subset=["code_atc", "libelle_atc"])
        .groupBy("code_atc", "libelle_atc")
        .count()
    )
    normalized_df = spelling_counts_df.withColumn(
        "folded_label", spelling_key("libelle_atc")
    )
    return normalized_df.groupBy("code_atc", "folded_label").agg(
        F.sum("count").alias("n_lines"),
        count("*").alias("n_spellings"),
        F.min(struct(-col("count"), "libelle_atc"))["libelle_atc"].alias("usual_label"),
    )
