"""Column profiling in a single scan and aggregation, regardless of the number of columns and segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tamis.functions.names import column, columns
from tamis.functions.numbers import or_zero, safe_divide
from tamis.operators.columns import get_column_names_by_type
from tamis.operators.reshape import listed

DEFAULT_MAX_NULL_FRACTION = 0.05


def fraction_of_count(count: Column, fraction: float) -> Column:
    """Return ``fraction`` of a row count as an exact decimal, so that a count at the threshold compares as equal."""
    return count * lit(Decimal(str(fraction)))


def column_profile(
    df: DataFrame, by: Sequence[str] = (), count_zeros: bool = False
) -> DataFrame:
    """Profile each non-grouping column per group: ``column_name, col_pos, data_type, n_rows, n_present, n_null``.

    ``count_zeros`` adds ``n_zero``, which is 0 for non-numeric columns.
    """
    numeric_cols = get_column_names_by_type(df, NumericType)
    profile_structs = []
    for position, field in enumerate(df.drop(*by).schema):
        metrics = {
            "column_name": lit(field.name),
            "col_pos": lit(position),
            "data_type": lit(field.dataType.simpleString()),
            "n_rows": F.count("*"),
            "n_present": F.count(column(field.name)),
        }
        if count_zeros:
            metrics["n_zero"] = (
                count_if(column(field.name) == 0)
                if field.name in numeric_cols
                else lit(0)
            )
        profile_structs.append(
            struct(*(metric.alias(name) for name, metric in metrics.items()))
        )
    profile_df = df.groupBy(*columns(by)).agg(array(*profile_structs).alias("entries"))
    return profile_df.select(*columns(by), inline("entries")).withColumn(
        "n_null", col("n_rows") - col("n_present")
    )


def profile_missing_values(
    df: DataFrame, max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION
) -> DataFrame:
    """Extend ``column_profile`` with ``pct_null``, ``nearly_complete`` and a 1-based ``null_rank`` by null count.

    A column is ``nearly_complete`` if at most ``max_null_fraction`` of its values are null.
    """
    profile_df = column_profile(df)
    sorted_profiles = sort_array(
        collect_list(struct("n_null", "col_pos", struct("*").alias("entry")))
    )
    ranked_df = profile_df.agg(sorted_profiles["entry"].alias("entries")).select(
        posexplode("entries").alias("index", "entry")
    )
    return ranked_df.select(
        "entry.*",
        safe_divide(100 * col("entry.n_null"), col("entry.n_rows")).alias("pct_null"),
        (
            col("entry.n_null")
            <= fraction_of_count(col("entry.n_rows"), max_null_fraction)
        ).alias("nearly_complete"),
        (col("index") + 1).alias("null_rank"),
    )


def profile_segments(df: DataFrame, segments: Mapping[str, Column]) -> DataFrame:
    """Compute ``n_rows`` and ``n_present`` per column for each named filter. Segments may overlap or be empty."""
    segment_labels = array(
        *(when(condition, name) for name, condition in segments.items())
    )
    profile_df = column_profile(
        df.withColumn("segment", explode(segment_labels)).dropna(subset="segment"),
        ["segment"],
    )
    expected_df = listed(
        df.sparkSession, segment=list(segments), column_name=df.columns
    )
    return expected_df.join(profile_df, ["segment", "column_name"], "left").select(
        "segment",
        "column_name",
        or_zero("n_rows").alias("n_rows"),
        or_zero("n_present").alias("n_present"),
    )


def column_verdicts(
    df: DataFrame, null_threshold: float = 0.5, zero_threshold: float = 0.95
) -> DataFrame:
    """Classify each column as ``sparse``, ``mostly_zero`` or ``keep``.

    A column is ``sparse`` if its null fraction exceeds ``null_threshold``. Otherwise, it is ``mostly_zero`` if at
    least ``zero_threshold`` of its non-null values are zero.
    """
    non_null_count = col("n_present")
    classification = (
        when(col("n_null") > fraction_of_count(col("n_rows"), null_threshold), "sparse")
        .when(
            (non_null_count > 0)
            & (col("n_zero") >= fraction_of_count(non_null_count, zero_threshold)),
            "mostly_zero",
        )
        .otherwise("keep")
    )
    profile_df = column_profile(df, count_zeros=True)
    return profile_df.select(
        "column_name", "n_rows", "n_null", "n_zero", classification.alias("verdict")
    )
