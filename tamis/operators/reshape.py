"""Reshape between wide and long formats.

Tables whose columns vary between files are represented as *cells*: an array of ``(heading, val)`` structs per row.
This allows a single schema and query plan for any number of layouts. Cells are pivoted to columns only when writing
a wide file.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    to_variant_object,
    when,
)
from pyspark.sql.types import StructField, StructType

from tamis.functions.conditions import any_null
from tamis.functions.names import ColumnOrName, column, columns, quoted
from tamis.operators.columns import make_unique_names
from tamis.runtime import materialize, observe_metrics

# Leaves room for the ID columns within the spreadsheet column limit.
COLUMNS_PER_TABLE = 16_000
# Join key added as the first column of each table when a wide table is split into column groups.
ROW_ID = "row_id"


class StagedCells(NamedTuple):
    """Materialized ``rows`` with a cells column, the sorted ``headings`` of each partition, and the row count."""

    rows: DataFrame
    headings: dict[object, list[str]]
    n_rows: int


def cell(heading: Column, value: Column) -> Column:
    """Build a ``(heading, val)`` struct for a cells array."""
    return struct(heading.alias("heading"), value.alias("val"))


def has_distinct_elements(values: Column) -> Column:
    """Check whether an array's elements are distinct and non-null. This is the common case and allows a fast path."""
    return size(array_compact(array_distinct(values))) == size(values)


def deduplicate_cells_by_heading(cells: ColumnOrName) -> Column:
    """Keep the first cell for each heading in a row, and drop cells with a null heading."""
    cells = column(cells)
    deduplicated = F.filter(
        cells,
        lambda x, index: array_position(cells["heading"], x["heading"]) == index + 1,
    )
    return when(has_distinct_elements(cells["heading"]), cells).otherwise(deduplicated)


def expand_array_to_columns(
    df: DataFrame, values: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Expand the variable-length array column ``values`` into columns, padding with nulls.

    ``names`` defaults to ``0``, ``1``, ... for as many columns as the longest array has elements.
    """
    if names is None:
        names = [
            str(index)
            for index in range(df.agg(F.max(size(column(values)))).first()[0] or 0)
        ]
    ids = df.drop(values).columns
    # SQL strings need a single JVM call for thousands of columns, instead of several calls per column.
    element_exprs = [
        f"get({quoted(values)}, {index}) AS {quoted(name)}"
        for index, name in enumerate(make_unique_names(names, ids))
    ]
    return df.selectExpr(*map(quoted, ids), *element_exprs)


def promote_header(
    df: DataFrame, values: str, position: str, header_row: int
) -> DataFrame:
    """Return the rows after ``header_row``, with ``values`` expanded into columns named from that row.

    ``df`` may contain multiple sheets or pages, as long as they have the same header.
    """
    headers = (
        df.filter(column(position) == header_row)
        .select(column(values))
        .distinct()
        .take(2)
    )
    if len(headers) != 1:
        raise ValueError(
            f"Expected one header in row {header_row}, found {[header[0] for header in headers]}."
        )
    names = [name or f"unnamed_{index}" for index, name in enumerate(headers[0][0])]
    return expand_array_to_columns(
        df.filter(column(position) > header_row), values, names
    )


def melt_with_labels(
    df: DataFrame,
    ids: Sequence[str],
    labels: Mapping[str, Mapping[str, object]],
    value: str = "value",
) -> DataFrame:
    """Unpivot the columns in ``labels``, keeping nulls and adding each column's labels as literal columns."""
    labeled_structs = [
        struct(
            *(
                lit(label_value).alias(label)
                for label, label_value in column_labels.items()
            ),
            column(name).alias(value),
        )
        for name, column_labels in labels.items()
    ]
    return df.select(*columns(ids), inline(array(*labeled_structs)))


def melt(
    df: DataFrame,
    ids: Sequence[str],
    variable: str = "variable",
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot all columns except ``ids``. Unlike Spark's ``unpivot``, this accepts columns of mixed types."""
    value_cols = [name for name in df.columns if name not in ids]
    cast_df = df.select(
        *columns(ids),
        *(column(name).try_cast(value_type).alias(name) for name in value_cols),
    )
    return cast_df.unpivot(columns(ids), columns(value_cols), variable, value)


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value: str,
    output_names: Mapping[object, str],
    total: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Pivot on ``pivot_col`` and sum ``value`` per key. ``output_names`` maps pivot values to column names.

    Rows with a null key, a null value or an unmapped pivot value are dropped, and combinations without rows are null.
    Conditional aggregation needs one shuffle, whereas Spark's ``pivot`` needs two.
    """
    sums = [
        total(when(column(pivot_col) == pivot_value, column(value))).alias(name)
        for pivot_value, name in output_names.items()
    ]
    return (
        df.filter(~any_null([*keys, value]) & column(pivot_col).isin(*output_names))
        .groupBy(*columns(keys))
        .agg(*sums)
    )


def listed(spark: SparkSession, **values: Sequence[object]) -> DataFrame:
    """Build the Cartesian product of small lists of literals, for report rows that must exist even without data."""
    df = spark.range(1, numPartitions=1).drop("id")
    for name, literals in values.items():
        df = df.withColumn(name, explode(lit(list(literals))))
    return df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_headings_by_partition(
    headings: DataFrame, by: str
) -> dict[object, list[str]]:
    """Collect the sorted distinct ``heading`` values per value of ``by``. The driver needs them to build a schema."""
    return _sort_headings_by_partition(
        headings.select(column(by), "heading").distinct().toLocalIterator()
    )


def _sort_headings_by_partition(
    pairs: Iterable[tuple[object, str | None]],
) -> dict[object, list[str]]:
    headings_by_partition = defaultdict(list)
    for partition, heading in pairs:
        headings_by_partition[partition] += [] if heading is None else [heading]
    return {
        partition: sorted(names) for partition, names in headings_by_partition.items()
    }


def stage_cells(rows: DataFrame, by: str) -> StagedCells:
    """Materialize ``rows`` partitioned by ``by``, collecting the headings and row count in the same pass.

    Each row is followed by a lightweight marker row per heading. The markers feed the observed metrics and are
    filtered out before the write.
    """
    exploded_df = rows.select(
        struct(*columns(rows.columns)).alias("row"),
        posexplode(concat(lit([None]), coalesce("cells.heading", array()))).alias(
            "place", "heading"
        ),
    )
    row = col("row")
    marked_df = exploded_df.select(
        struct(row[by], "heading").alias("seen"),
        when(col("place") == 0, row).alias("row"),
    )
    observed_df, get_metrics = observe_metrics(
        marked_df, headings=collect_set("seen"), n_rows=count("row")
    )
    staged_df = materialize(observed_df.filter(row.isNotNull()).select("row.*"), [by])
    metrics = get_metrics()
    return StagedCells(
        staged_df, _sort_headings_by_partition(metrics["headings"]), metrics["n_rows"]
    )


def build_wide_tables(
    rows: DataFrame, by: str, headings: Mapping[object, Sequence[str]] | None = None
) -> dict[object, DataFrame]:
    """Apply ``pivot_to_column_groups`` to the rows for each value of ``by``. Headings are inferred by default.

    Each output table filters ``rows``, so when passing ``headings``, materialize ``rows`` partitioned by ``by`` first.
    """
    if headings is None:
        rows, headings, _ = stage_cells(rows, by)
    tables = {}
    for partition, names in headings.items():
        tables |= pivot_to_column_groups(
            rows.filter(column(by).eqNullSafe(partition)), names, partition
        )
    return tables


def pivot_to_column_groups(
    rows: DataFrame, headings: Sequence[str], name: object
) -> dict[object, DataFrame]:
    """Pivot ``cells`` into one column per heading and return the resulting table under the key ``name``.

    Headings beyond ``COLUMNS_PER_TABLE`` overflow into the tables ``name~2``, ``name~3``, etc. Each table then has all
    rows, their ID columns and a ``ROW_ID`` that is unique even for duplicate rows. If a row has duplicate headings,
    the first cell is kept. Headings that differ only in case are disambiguated by ``make_unique_names``.
    """
    offsets = range(0, max(len(headings), 1), COLUMNS_PER_TABLE)
    if len(offsets) > 1:
        rows = materialize(
            rows.select(monotonically_increasing_id().alias(ROW_ID), "*")
        )
    return {
        f"{name}~{table_number}" if offset else name: _pivot_cells(
            rows, headings[offset : offset + COLUMNS_PER_TABLE]
        )
        for table_number, offset in enumerate(offsets, 1)
    }


def _pivot_cells(rows: DataFrame, headings: Sequence[str]) -> DataFrame:
    ids = [name for name in rows.columns if name != "cells"]
    if not headings:
        return rows.select(*columns(ids))
    value_type = rows.schema["cells"].dataType.elementType["val"].dataType
    # Rows are sparse. Casting a variant to a struct resolves each cell's column with a hash lookup, whereas a map
    # lookup per column would scan the row's cells once for every column.
    cells_variant = to_variant_object(
        map_from_entries(deduplicate_cells_by_heading("cells"))
    )
    record = cells_variant.cast(
        StructType([StructField(heading, value_type) for heading in headings])
    )
    return rows.select(
        *columns(ids),
        inline(array(record)).alias(*make_unique_names(headings, taken=ids)),
    )
