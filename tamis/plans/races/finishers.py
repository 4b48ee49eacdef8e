"""Clean, cast and rank scraped result rows.

The scraped columns are strings: ``classement`` (published rank), ``nom`` (surname), ``club`` (actually the given
name), ``temps`` (H:M:S), ``categ`` (category) and ``dossard`` (bib). Scraping drops empty cells, so an empty cell
before the bib shifts the bib into ``categ``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tamis.functions.conditions import threshold_label
from tamis.functions.dates import duration_minutes, duration_seconds
from tamis.functions.names import ColumnOrName
from tamis.functions.numbers import to_integer
from tamis.functions.text import concat_columns
from tamis.operators.columns import with_column_no_pushdown
from tamis.operators.windows import (
    WindowAggregation,
    accumulate,
    row_number,
    running_min,
)
from tamis.runtime import materialize

SPEED_THRESHOLD_MINUTES = 60
# Group labels for fast runners, slow runners and all runners.
FAST, SLOW, EVERYONE = "Rapide", "Lent", "Tous"


def speed_group(
    minutes: ColumnOrName, threshold: float = SPEED_THRESHOLD_MINUTES
) -> Column:
    """Return ``FAST`` for times below ``threshold`` minutes, otherwise ``SLOW``."""
    return threshold_label(minutes, threshold, FAST, SLOW)


def bib() -> Column:
    """Parse the bib number from ``dossard``, falling back to ``categ`` if ``dossard`` is not an integer."""
    return coalesce(to_integer("dossard"), to_integer("categ"))


def clean_finishers(rows: DataFrame) -> DataFrame:
    """Keep the scraped rows that have a bib, and derive ``nom_prenom``, a numeric ``dossard`` and ``temps_min``."""
    with_bib = with_column_no_pushdown(rows, "bib", bib()).filter(
        col("bib").isNotNull()
    )
    cleaned_columns = {
        "nom_prenom": concat_columns(["nom", "club"]),
        "bib_recovered": to_integer("dossard").isNull(),
        "dossard": col("bib"),
        "temps_min": duration_minutes("temps"),
    }
    return with_bib.withColumns(cleaned_columns).drop("bib", "nom", "club", "categ")


def filter_missing_bib(rows: DataFrame) -> DataFrame:
    """Return, unchanged, the scraped rows that ``clean_finishers`` drops for having no bib."""
    return rows.filter(bib().isNull())


def get_timed_results(finishers: DataFrame) -> DataFrame:
    """Return ``race_id`` and ``temps_min`` for each result with a valid time, deduplicating repeated deliveries."""
    timed_results = with_column_no_pushdown(
        finishers, "temps_min", duration_minutes("temps")
    )
    return (
        timed_results.select("result_id", "race_id", "temps_min")
        .dropna(subset="temps_min")
        .distinct()
    )


def rank_by_category(finishers: DataFrame) -> DataFrame:
    """Rank each timed result within its race and category, and compute its time gap to the category winner."""
    category = when(col("categ").rlike(r"\A[A-Za-z]"), col("categ")).alias("category")
    timed_results = with_column_no_pushdown(
        finishers, "total_seconds", duration_seconds("temps")
    ).dropna(subset="total_seconds")
    results = materialize(
        timed_results.select(
            "result_id", "race_id", "total_seconds", category
        ).distinct()
    )
    order_by = ["total_seconds", "result_id"]
    race_window = WindowAggregation(["race_id"], order_by, {"race_rank": row_number()})
    category_window = WindowAggregation(
        ["race_id", "category"],
        order_by,
        {"place": row_number(), "best": running_min("total_seconds")},
    )
    has_category = col("category").isNotNull()
    return accumulate(results, race_window, category_window).select(
        "result_id",
        "race_id",
        "total_seconds",
        "race_rank",
        "category",
        when(has_category, col("place")).alias("category_rank"),
        when(has_category, col("total_seconds") - col("best")).alias("seconds_behind"),
    )


def find_corrections(finishers: DataFrame) -> DataFrame:
    """Return runners with multiple results in a race, with their first and latest times and the change in seconds."""
    rows = with_column_no_pushdown(finishers, "dossard", bib()).dropna(subset="dossard")
    result = struct("received_at", "result_id", "temps")
    runners = rows.groupBy("race_id", "dossard").agg(
        F.min(result).alias("first"), F.max(result).alias("latest")
    )
    change_seconds = duration_seconds(col("latest.temps")) - duration_seconds(
        col("first.temps")
    )
    return runners.filter(col("first.result_id") != col("latest.result_id")).select(
        "race_id",
        "dossard",
        *(
            col(version)[name].alias(f"{version}_{name}")
            for version in ("first", "latest")
            for name in ("result_id", "temps")
        ),
        change_seconds.alias("change_seconds"),
    )
