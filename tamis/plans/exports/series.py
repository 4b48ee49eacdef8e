"""Gap detection, outlier detection and forecasting for monthly time series.

Lines are first aggregated to one value per series and month. Series length is then bounded by the number of months,
regardless of the input row count, so each series is processed as an array in a single row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    make_date,
    map_from_entries,
    months_between,
    pandas_udf,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tamis.functions.conditions import any_null
from tamis.functions.numbers import median_of_sorted, money_sum
from tamis.plans.exports.files import FILE_KEY, filter_by_edition
from tamis.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The annual growth factor is clipped to these limits, then damped so only part of the trend is extrapolated.
_GROWTH_DAMPING = 0.5
_GROWTH_LIMITS = (0.5, 2.0)


def find_month_gaps(lines: DataFrame) -> DataFrame:
    """Find each range of missing months between two observed months, per file, class and rate."""
    series_key = [*FILE_KEY, "code_atc", "taux"]
    observed_months = (
        lines.where(~any_null(["code_atc", "taux", "month_start"]))
        .groupBy(*series_key)
        .agg(sort_array(collect_set("month_start")).alias("months"))
        .withColumn("next_months", F.slice("months", 2, size("months")))
    )
    month_pairs = observed_months.select(
        *series_key,
        inline(arrays_zip("months", "next_months")).alias("before", "after"),
    )
    gaps = month_pairs.select(
        *series_key,
        add_months("before", 1).alias("gap_start"),
        add_months("after", -1).alias("gap_end"),
        (months_between("after", "before").cast("int") - 1).alias("n_months"),
    )
    return gaps.where(col("gap_start") <= col("gap_end"))


def _aggregate_monthly_amounts(lines: DataFrame, series_key: list[str]) -> DataFrame:
    """Return one row per series, with a sorted ``months`` array of ``(month_start, montant)`` structs."""
    return (
        lines.where(~any_null(["code_atc", "month_start", "montant"]))
        .groupBy(*series_key, "month_start")
        .agg(money_sum("montant").alias("montant"))
        .groupBy(*series_key)
        .agg(sort_array(collect_list(struct("month_start", "montant"))).alias("months"))
    )


def find_monthly_outliers(
    lines: DataFrame, edition: str = "bis", min_months: int = 12, threshold: int = 6
) -> DataFrame:
    """Find months more than ``threshold`` median absolute deviations (MAD) from their office and class median."""
    series_key = ["office_id", "atc_level", "code_atc"]
    median = col("median_montant")
    mad = col("median_deviation")

    def abs_deviation(amount: Column) -> Column:
        return F.abs(amount - median)

    monthly_stats = (
        _aggregate_monthly_amounts(filter_by_edition(lines, edition), series_key)
        .where(size("months") >= min_months)
        .withColumn("median_montant", median_of_sorted(sort_array("months.montant")))
        .withColumn("distances", sort_array(transform("months.montant", abs_deviation)))
        .withColumn("median_deviation", median_of_sorted("distances"))
        .select(*series_key, inline("months"), median, mad)
    )
    outliers = monthly_stats.where(
        abs_deviation(col("montant")) > when(mad > 0, threshold * mad)
    )
    return outliers.select(
        *series_key, "month_start", "montant", median.cast("double"), mad.cast("double")
    )


def _forecast_next_year(history: np.ndarray) -> np.ndarray:
    """Forecast twelve months for a batch of series, given an array of shape ``(series, years, months)``.

    Each series is modeled as a level times a seasonal profile. Both use medians to be robust to single-month spikes.
    """
    with np.errstate(all="ignore"):
        seasonality = np.median(
            history / np.median(history, axis=2, keepdims=True), axis=1
        )
        levels = np.median(history / seasonality[:, None, :], axis=2)
        growth = np.clip(
            (levels[:, -1] / levels[:, 0]) ** (1 / max(history.shape[1] - 1, 1)),
            *_GROWTH_LIMITS,
        )
        smoothed_seasonality = np.median(
            [np.roll(seasonality, shift, axis=1) for shift in (-1, 0, 1)], axis=0
        )
        forecast = (
            smoothed_seasonality * (levels[:, -1] * growth**_GROWTH_DAMPING)[:, None]
        )
    # The multiplicative model breaks down for series near zero, so fall back to the median of each calendar month.
    is_valid = np.isfinite(forecast).all(axis=1) & (levels > 0).all(axis=1)
    return np.where(is_valid[:, None], forecast, np.median(history, axis=1))


def forecast_amounts(
    lines: DataFrame,
    year: int,
    history_years: int = 3,
    edition: str = "bis",
    level: str = "atc2",
) -> DataFrame:
    """Forecast ``year`` for each office and class with a complete history, alongside the ``actual`` amounts."""

    @pandas_udf("array<double>")
    def forecast_udf(histories: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _forecast_next_year(np.stack(histories).reshape(-1, history_years, 12))
            )
        )

    series_key = ["office_id", "code_atc"]
    history_months = F.filter(
        "months",
        lambda entry: F.year(entry["month_start"]).between(
            year - history_years, year - 1
        ),
    )
    forecasts = (
        _aggregate_monthly_amounts(filter_by_edition(lines, edition, level), series_key)
        .withColumn("history", history_months["montant"].cast("array<double>"))
        .where(size("history") == 12 * history_years)
        .select(
            *series_key,
            map_from_entries("months").alias("amounts"),
            forecast_udf("history").alias("forecasts"),
        )
        .select(
            *series_key,
            "amounts",
            posexplode_outer("forecasts").alias("index", "forecast"),
        )
    )
    month = make_date(lit(year), col("index") + 1, lit(1))
    return forecasts.select(
        *series_key,
        month.alias("month_start"),
        col("amounts")[month].alias("actual"),
        "forecast",
    )
