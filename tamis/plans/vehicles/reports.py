"""Reports by energy type, brand and body type. Each report takes the output of ``clean_catalogue``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, grouping, lit, when

from tamis.functions.conditions import any_null
from tamis.functions.numbers import format_fixed, safe_divide
from tamis.operators.aggregates import value_counts
from tamis.operators.bootstrap import bootstrap_group_mean_ci
from tamis.operators.distributions import describe, build_frequency_table
from tamis.operators.ordering import (
    head_rows,
    find_pareto_front,
    tail_rows,
    top_k_per_group,
    with_row_number,
)
from tamis.operators.reshape import union_by_name
from tamis.operators.windows import (
    WindowAggregation,
    accumulate,
    nulls_last,
    row_number,
)
from tamis.plans.vehicles.cleaning import PLUG_IN_PETROL, SCORE
from tamis.runtime import materialize

# Energy types within which brands are compared: plug-in and non-plug-in petrol hybrids, petrol, and diesel hybrids.
SEGMENTS = (PLUG_IN_PETROL, "ESS+ELEC_HNR", "ESSENCE", "ELEC+GAZOLE_HR")
BRAND_KEY = ["energie", "marque"]
_TOP_BRANDS = 3


def _round_for_comparison(col_name: str) -> Column:
    """Round a column so that floating-point error does not break ties between equal values."""
    return F.round(col_name, 6)


def _filter_segments(vehicles: DataFrame, segments: Sequence[str]) -> DataFrame:
    return vehicles.filter(col("energie").isin(*segments) & col("marque").isNotNull())


def emission_means() -> list[Column]:
    """Return aggregate expressions for vehicle count, mean score and mean NOx."""
    return [
        count("*").alias("n_rows"),
        avg(SCORE).alias("mean_score"),
        avg("essai_nox").alias("mean_nox"),
    ]


def energy_report(vehicles: DataFrame) -> DataFrame:
    """Compute the vehicle count, mean score and mean, min and max NOx per energy type."""
    by_energy = vehicles.filter(col("energie").isNotNull()).groupBy("energie")
    return by_energy.agg(
        *emission_means(),
        F.min("essai_nox").alias("min_nox"),
        F.max("essai_nox").alias("max_nox"),
    )


def energy_and_brand_means(vehicles: DataFrame) -> DataFrame:
    """Compute ``emission_means`` by energy type and brand, plus a subtotal row with a null brand per energy type."""
    grouped = vehicles.filter(col("energie").isNotNull()).groupingSets(
        [["energie"], BRAND_KEY], *BRAND_KEY
    )
    means = grouped.agg(*emission_means(), grouping("marque").alias("all_brands"))
    return means.filter((col("all_brands") == 1) | col("marque").isNotNull()).drop(
        "all_brands"
    )


def brand_report(vehicles: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Rank each segment's brands by vehicle count and by mean score, and flag the three most frequent."""
    brand_stats = (
        _filter_segments(vehicles, segments)
        .groupBy(*BRAND_KEY)
        .agg(*emission_means())
        .drop("mean_nox")
    )
    sort_keys = {
        "count_rank": [-col("n_rows")],
        "score_rank": nulls_last(_round_for_comparison("mean_score")),
    }
    window_aggs = [
        WindowAggregation(["energie"], [*order_by, "marque"], {name: row_number()})
        for name, order_by in sort_keys.items()
    ]
    ranked = accumulate(materialize(brand_stats), *window_aggs)
    rank_cols = [col(name).cast("int") for name in sort_keys]
    return ranked.select(
        *brand_stats.columns,
        *rank_cols,
        (col("count_rank") <= _TOP_BRANDS).alias("top3"),
    )


def brand_segment_counts(
    vehicles: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Return the frequency table of brands within each segment."""
    return brand_counts(_filter_segments(vehicles, segments), by=["energie"])


def brand_counts(vehicles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the frequency table of brands, optionally grouped by the ``by`` columns."""
    return value_counts(vehicles, "marque", by).withColumn(
        "count_rank", col("count_rank").cast("int")
    )


def top_brands_versus_rest(
    vehicles: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compare mean score and NOx between each segment's three most frequent brands and its other brands."""
    metrics = {"score": SCORE, "nox": "essai_nox"}
    brand_stats = materialize(
        _filter_segments(vehicles, segments)
        .groupBy(*BRAND_KEY)
        .agg(
            count("*").alias("n_rows"),
            *(
                F.sum(source_col).alias(f"sum_{name}")
                for name, source_col in metrics.items()
            ),
            *(
                count(source_col).alias(f"n_{name}")
                for name, source_col in metrics.items()
            ),
        )
    )
    top_brands = top_k_per_group(
        brand_stats, ["energie"], [desc("n_rows"), "marque"], _TOP_BRANDS
    ).select(*BRAND_KEY, "rank")
    brand_group = (
        when(col("rank").isNotNull(), "top3").otherwise("rest").alias("brand_group")
    )
    means = [
        safe_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"mean_{name}")
        for name in metrics
    ]
    grouped = brand_stats.join(top_brands, BRAND_KEY, "left").groupBy(
        "energie", brand_group
    )
    return grouped.agg(
        count("*").alias("n_brands"), F.sum("n_rows").alias("n_rows"), *means
    )


def brand_score_intervals(
    vehicles: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute the 95% bootstrap confidence interval for the mean score per segment and brand."""
    intervals = bootstrap_group_mean_ci(
        _filter_segments(vehicles, segments), BRAND_KEY, SCORE
    )
    return intervals.withColumnsRenamed({"count": "n_scores", "mean": "mean_score"})


def emission_pareto_front(vehicles: DataFrame) -> DataFrame:
    """Return the vehicles that are Pareto-optimal on score and NOx within their energy type."""
    emissions = vehicles.filter(col("energie").isNotNull()).select(
        "vehicle_id",
        "energie",
        "marque",
        _round_for_comparison(SCORE).alias("score"),
        _round_for_comparison("essai_nox").alias("nox"),
    )
    return find_pareto_front(emissions, ["energie"], "score", "nox")


def rank_by_score(vehicles: DataFrame) -> DataFrame:
    """Assign each vehicle a zero-based global row number ordered by score, and add a formatted score label."""
    scores = vehicles.select(
        "vehicle_id",
        col(SCORE).alias("score"),
        _round_for_comparison(SCORE).alias("sort_score"),
    )
    ranked = with_row_number(
        materialize(scores), [*nulls_last("sort_score"), "vehicle_id"]
    )
    return ranked.select(
        "vehicle_id", "row_pos", "score", format_fixed("score").alias("score_label")
    )


def score_extremes(vehicles: DataFrame, n: int = 10) -> DataFrame:
    """Return the bottom ``n`` and top ``n`` vehicles by score, labelled ``lowest`` and ``highest``."""
    scores = vehicles.dropna(subset=SCORE).select(
        "vehicle_id", "marque", "modele", "energie", SCORE, "essai_nox"
    )
    order_by = [_round_for_comparison(SCORE), "vehicle_id"]
    extremes = {
        "lowest": head_rows(scores, order_by, n),
        "highest": tail_rows(scores, order_by, n),
    }
    return union_by_name(
        df.withColumn("extreme", lit(label)) for label, df in extremes.items()
    )


def body_price_popularity(vehicles: DataFrame, band_width: int = 10_000) -> DataFrame:
    """Compute the vehicle count, share of body type, median price and mean score per body type and price band."""
    group_cols = ["carrosserie", "price_from"]
    binned = vehicles.filter(~any_null(["carrosserie", "prix_vehicule"])).withColumn(
        "price_from", floor(col("prix_vehicule") / band_width) * band_width
    )
    price_stats = describe(
        build_frequency_table(binned, group_cols, "prix_vehicule"),
        {"median_price": 0.5},
    )
    mean_scores = binned.groupBy(*group_cols).agg(avg(SCORE).alias("mean_score"))
    # Window partitions stay small: after aggregation, each body type has only one row per price band.
    body_share = safe_divide(
        "count", F.sum("count").over(Window.partitionBy("carrosserie"))
    )
    return price_stats.join(mean_scores, group_cols).select(
        *group_cols,
        col("count").alias("n_rows"),
        body_share.alias("body_share"),
        "median_price",
        "mean_score",
    )
