"""Join each year's two half-year product sheets and reshape the result to wide or long format.

The set of products differs between the halves, so rows are joined by key rather than by position. A key that is
duplicated on both sides produces the Cartesian product of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    transform,
    when,
    year,
    zip_with,
)

from tamis.functions.conditions import all_of, null_safe_not_equal
from tamis.functions.numbers import to_numeric
from tamis.functions.text import underscored
from tamis.operators.columns import move_column, select_columns_by_position
from tamis.operators.joins import join_null_safe, join_on_key
from tamis.operators.ordering import get_latest_per_key
from tamis.operators.reshape import cell, has_distinct_elements
from tamis.plans.products.sheets import (
    DESCRIPTIVE_COLUMNS,
    EXPORTED_COLUMNS,
    OFFICE_YEAR_KEY,
    PRODUCT_KEY_COLUMNS,
    drop_footers,
)
from tamis.plans.reimbursement import (
    HALVES,
    MEASURES,
    parse_heading_measure,
    parse_heading_month,
    paired_cells,
    split_halves,
)
from tamis.plans.workbooks.deliveries import HEADER_ROW
from tamis.runtime import materialize
from tamis.sources.xlsx import MAX_COLUMNS, cell_text

PAIR_KEY = [*OFFICE_YEAR_KEY, "head_pos", "tail_pos"]
SHEET_PAIR_KEY = [*OFFICE_YEAR_KEY, "head_row", "tail_row"]
_MONTH_COLUMNS = [
    f"{measure}_{month:02d}" for measure in MEASURES for month in range(1, 13)
]


def join_product_halves(product_rows: DataFrame) -> DataFrame:
    """Join the halves on product code and rate, excluding footers. Descriptive columns come from the head sheet."""
    head, tail = split_halves(drop_footers(product_rows))
    return join_on_key(
        head.select(
            *OFFICE_YEAR_KEY,
            *EXPORTED_COLUMNS,
            col("row_pos").alias("head_pos"),
            "cells",
        ),
        tail.select(
            *OFFICE_YEAR_KEY,
            *PRODUCT_KEY_COLUMNS,
            col("row_pos").alias("tail_pos"),
            col("cells").alias("cells_tail"),
        ),
        [*OFFICE_YEAR_KEY, *PRODUCT_KEY_COLUMNS],
    )


def build_long_table(product_rows: DataFrame) -> DataFrame:
    """Return one row per joined product and cell (even if empty), with its numeric value, month and measure."""
    return paired_cells(join_product_halves(product_rows)).select(
        *PAIR_KEY,
        "half",
        "cell_no",
        *EXPORTED_COLUMNS,
        underscored("heading").alias("nom_colonne"),
        to_numeric("val").alias("valeur"),
        parse_heading_month("heading").alias("month_start"),
        parse_heading_measure("heading").alias("measure_name"),
    )


def build_wide_table(product_rows: DataFrame) -> DataFrame:
    """Return one row per joined product, with a column per measure and month of its year, such as ``base_01``.

    Cells are pivoted within each row, which avoids a shuffle after the join.
    """

    def parse_cell(raw_cell: Column) -> Column:
        measure = array_position(
            lit(list(MEASURES.values())), parse_heading_measure(raw_cell["heading"])
        )
        return struct(
            measure.alias("measure"),
            parse_heading_month(raw_cell["heading"]).alias("month"),
            to_numeric(raw_cell["val"]).alias("val"),
        )

    def is_valid(entry: Column) -> Column:
        return (
            entry["measure"].isNotNull()
            & (year(entry["month"]) == col("report_year"))
            & entry["val"].isNotNull()
        )

    def column_index(entry: Column) -> Column:
        return (12 * (entry["measure"] - 1) + F.month(entry["month"]) - 1).cast("int")

    pairs = (
        join_product_halves(product_rows)
        .withColumn(
            "figures",
            F.filter(transform(concat("cells", "cells_tail"), parse_cell), is_valid),
        )
        .withColumns(
            {
                "indexes": transform("figures", column_index),
                "values": col("figures.val"),
            }
        )
        .withColumn("sums", _sum_by_key(col("indexes"), col("values")))
    )
    month_columns = [
        col("sums")[index].alias(name) for index, name in enumerate(_MONTH_COLUMNS)
    ]
    return pairs.select(*PAIR_KEY, *EXPORTED_COLUMNS, *month_columns)


def _sum_by_key(keys: Column, values: Column) -> Column:
    """Map each distinct key to the sum of its ``values``, with a fast path for the common case of unique ``keys``."""

    def sum_for_key(target_key: Column) -> Column:
        terms = zip_with(
            keys,
            values,
            lambda key, value: when(key == target_key, value).otherwise(0.0),
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    distinct_keys = array_distinct(keys)
    sums = when(size(distinct_keys) == size(keys), values).otherwise(
        transform(distinct_keys, sum_for_key)
    )
    return map_from_arrays(distinct_keys, sums)


def has_headings(headings: Sequence[str]) -> Column:
    """Return whether a decoded row is non-blank and its sheet contains all of ``headings``."""
    return coalesce(
        all_of(array_contains("headings", heading) for heading in headings), lit(False)
    )


def join_sheets(sheets: DataFrame, key_headings: Sequence[str]) -> DataFrame:
    """Join the head and tail rows of decoded product sheets on the ``key_headings`` columns.

    Each pair has the head row's descriptive columns, plus the ``headings`` and numeric ``vals`` of both rows'
    measure columns. Each year's last pair is dropped: it is the two footer rows, which match on their empty keys.

    Both join inputs are materialized. The much larger join result is recomputed each time it is read.
    """
    headings_by_key = {
        f"key_{index}": heading for index, heading in enumerate(key_headings)
    }
    join_keys = [*OFFICE_YEAR_KEY, *headings_by_key]
    head, tail = split_halves(
        materialize(
            _extract_keyed_rows(sheets, headings_by_key), partition_by=["report_year"]
        )
    )
    flagged_head = _with_last_tail_match(head, tail, join_keys)
    pairs = join_on_key(
        flagged_head,
        tail.select(*join_keys, "row_no", "headings", "vals"),
        join_keys,
        suffixes=("", "_tail"),
    )
    return pairs.filter(null_safe_not_equal("row_no_tail", "last_partner")).select(
        *OFFICE_YEAR_KEY,
        col("row_no").alias("head_row"),
        col("row_no_tail").alias("tail_row"),
        *EXPORTED_COLUMNS,
        concat("headings", "headings_tail").alias("headings"),
        concat("vals", "vals_tail").alias("vals"),
    )


def get_pair_headings(sheets: DataFrame, key_headings: Sequence[str]) -> DataFrame:
    """Return the ``headings`` that ``join_sheets`` produces per office and year, using only the two header rows."""
    headers = sheets.filter((col("row_no") == HEADER_ROW) & has_headings(key_headings))
    half_headings = [
        F.max(when(col("half") == half, _measure_names())) for half in HALVES
    ]
    return (
        headers.groupBy(*OFFICE_YEAR_KEY)
        .agg(concat(*half_headings).alias("headings"))
        .dropna()
    )


def melt_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot ``join_sheets`` output to one row per value (even if null), with the month after the descriptive columns."""
    n_id_columns = len(SHEET_PAIR_KEY) + len(EXPORTED_COLUMNS)
    id_df = select_columns_by_position(pairs, stop=n_id_columns)
    values_df = select_columns_by_position(pairs, start=n_id_columns)
    cells = pairs.select(
        *id_df.columns,
        posexplode(zip_with(*values_df.columns, cell)).alias("cell_no", "cell"),
    )
    heading = col("cell.heading")
    long_df = cells.withColumns(
        {
            "nom_colonne": heading,
            "valeur": col("cell.val"),
            "month_start": parse_heading_month(heading),
            "measure_name": parse_heading_measure(heading),
        }
    )
    return move_column(
        move_column(long_df.drop("cell"), "cell_no", len(SHEET_PAIR_KEY)),
        "month_start",
        n_id_columns + 1,
    )


def _measure_headings() -> Column:
    return F.slice("headings", len(DESCRIPTIVE_COLUMNS) + 1, MAX_COLUMNS)


def _measure_names() -> Column:
    return transform(_measure_headings(), lambda heading: underscored(heading))


def _extract_keyed_rows(
    sheets: DataFrame, headings_by_key: Mapping[str, str]
) -> DataFrame:
    """Select the join keys, descriptive columns and measures from the data rows of sheets with the key headings."""

    def get_cell_text(heading: str) -> Column:
        return cell_text(array_position("headings", heading).cast("int") - 1)

    def get_measure_value(_: Column, offset: Column) -> Column:
        index = offset + len(DESCRIPTIVE_COLUMNS)
        return coalesce(get("numbers", index), to_numeric(get("texts", index)))

    return sheets.filter(
        (col("row_no") > HEADER_ROW) & has_headings(list(headings_by_key.values()))
    ).select(
        *OFFICE_YEAR_KEY,
        "half",
        "row_no",
        *(
            get_cell_text(heading).alias(name)
            for name, heading in headings_by_key.items()
        ),
        *(
            cell_text(DESCRIPTIVE_COLUMNS.index(name)).alias(name)
            for name in EXPORTED_COLUMNS
        ),
        _measure_names().alias("headings"),
        transform(_measure_headings(), get_measure_value).alias("vals"),
    )


def _with_last_tail_match(
    head: DataFrame, tail: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``last_partner``, the matching tail row number, to the head row of each year's last pair.

    Only the last row per key is needed to find that pair, which avoids shuffling the much larger join result.
    """
    last_heads = head.groupBy(*join_keys).agg(F.max("row_no").alias("row_no"))
    last_tails = tail.groupBy(*join_keys).agg(F.max("row_no").alias("last_partner"))
    candidates = join_null_safe(last_heads, last_tails, join_keys).select(
        *OFFICE_YEAR_KEY, "row_no", "last_partner"
    )
    last_pairs = materialize(
        get_latest_per_key(candidates, OFFICE_YEAR_KEY, ["row_no", "last_partner"])
    )
    return head.join(last_pairs, [*OFFICE_YEAR_KEY, "row_no"], "left")


def column_names() -> Column:
    """Return a pair's ``headings`` as unique column names, suffixing duplicates with ``~2``, ``~3`` and so on."""

    def suffix_duplicate(heading: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice("headings", 1, index + 1), lambda other: other == heading)
        )
        is_first = array_position("headings", heading) == index + 1
        return when(is_first, heading).otherwise(concat(heading, lit("~"), occurrence))

    return when(has_distinct_elements(col("headings")), col("headings")).otherwise(
        transform("headings", suffix_duplicate)
    )


def pairs_to_cells(pairs: DataFrame) -> DataFrame:
    """Replace ``headings`` and ``vals`` in ``join_sheets`` output with ``cells`` labelled by ``column_names``."""
    return pairs.withColumn("cells", zip_with(column_names(), "vals", cell)).drop(
        "headings", "vals"
    )
