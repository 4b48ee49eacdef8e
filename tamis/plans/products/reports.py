"""Product reports aggregated across all offices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from tamis.functions.numbers import money_sum, sum_money, safe_divide
from tamis.operators.joins import join_lookup, join_null_safe
from tamis.operators.ordering import top_k_per_group
from tamis.plans.products.sheets import (
    OFFICE_YEAR_KEY,
    explode_amount_cells,
    is_classified_product,
)
from tamis.runtime import materialize

_CLASS_YEAR_KEY = ["report_year", "code_atc2"]
# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def get_top_products_by_cost(product_rows: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by reimbursed amount per class and year, with their share of the class total."""
    product_totals = (
        explode_amount_cells(product_rows.filter(is_classified_product()))
        .groupBy(*_CLASS_YEAR_KEY, "cip13", "office_id")
        .agg(F.sum("amount").alias("amount"))
        .dropna(subset="amount")
        .groupBy(*_CLASS_YEAR_KEY, "cip13")
        .agg(money_sum("amount").alias("montant"), count("*").alias("n_offices"))
    )
    top_products = top_k_per_group(
        product_totals, _CLASS_YEAR_KEY, [desc("montant"), "cip13"], k, "cost_rank"
    )
    class_totals = product_totals.groupBy(*_CLASS_YEAR_KEY).agg(
        F.sum("montant").alias("class_montant")
    )
    return join_null_safe(top_products, class_totals, _CLASS_YEAR_KEY).select(
        *_CLASS_YEAR_KEY,
        "cost_rank",
        "cip13",
        "montant",
        "n_offices",
        safe_divide("montant", "class_montant").alias("class_share"),
    )


def compute_cost_drivers(product_rows: DataFrame) -> DataFrame:
    """Decompose each class's year-over-year change in amount into launches, withdrawals, volume and cost per box.

    A product counts as sold by an office in a year if its amount and box count are both positive. Only offices with
    sales in both years are compared. For products sold in both years, ``volume_index`` is the change at the prior
    year's cost per box and ``cost_index`` is the remaining change, so their product is the ratio of new to old amount.
    """
    product_key = ["office_id", "code_atc2", "cip13"]
    year = col("report_year")
    sales = materialize(
        explode_amount_cells(product_rows.filter(is_classified_product()))
        .groupBy(*product_key, year)
        .agg(F.sum("amount").alias("amount"), F.sum("boxes").alias("boxes"))
        .filter((col("amount") > 0) & (col("boxes") > 0))
    )
    active_office_years = sales.select(*OFFICE_YEAR_KEY).distinct()
    comparable_office_years = active_office_years.intersect(
        active_office_years.withColumn("report_year", year + 1)
    )

    def get_measures_at_lag(lag: int) -> Column:
        return struct(
            *(
                F.max(when(col("age") == lag, col(name))).alias(name)
                for name in ("amount", "boxes")
            )
        )

    # Emit each sale twice, for its own year and as the next year's baseline, to avoid a full outer join.
    lagged_sales = sales.withColumn("age", explode(lit([0, 1]))).withColumn(
        "report_year", year + col("age")
    )
    grouped_sales = join_lookup(
        lagged_sales, comparable_office_years, OFFICE_YEAR_KEY, "left_semi"
    ).groupBy(*product_key, year)
    old_amount = col("old.amount")
    new_amount = col("new.amount")
    is_continued = old_amount.isNotNull() & new_amount.isNotNull()
    old_total, new_total = (
        sum_money(when(is_continued, amount)) for amount in (old_amount, new_amount)
    )
    total_at_old_cost = F.sum(
        col("new.boxes") * safe_divide(old_amount, col("old.boxes"))
    )
    return (
        grouped_sales.agg(
            get_measures_at_lag(1).alias("old"), get_measures_at_lag(0).alias("new")
        )
        .groupBy("code_atc2", year)
        .agg(
            sum_money(when(old_amount.isNull(), new_amount)).alias("launched_montant"),
            sum_money(when(new_amount.isNull(), old_amount)).alias("withdrawn_montant"),
            count_if(is_continued).alias("n_continued"),
            old_total.alias("old_montant"),
            new_total.alias("new_montant"),
            safe_divide(total_at_old_cost, old_total).alias("volume_index"),
            safe_divide(new_total, total_at_old_cost).alias("cost_index"),
        )
    )


def estimate_distinct_products(product_rows: DataFrame) -> DataFrame:
    """Estimate the distinct product count per class and year. A null class or year marks the total over that dimension.

    Totals merge the per-group HyperLogLog sketches, so each row is hashed once rather than once per grouping set.
    """
    sketches = (
        product_rows.filter(is_classified_product())
        .groupBy(*_CLASS_YEAR_KEY)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("cip13", _SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches.cube(*_CLASS_YEAR_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_products"),
    )
