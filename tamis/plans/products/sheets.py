"""The schema of *product rows*: a sheet key, ``row_pos``, ten descriptive columns and string-valued ``cells``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StringType

from tamis.functions.numbers import to_money, to_numeric
from tamis.operators.ordering import drop_last_row
from tamis.operators.reshape import cell, expand_array_to_columns
from tamis.plans.reimbursement import is_monthly_heading
from tamis.plans.workbooks.deliveries import HEADER_ROW
from tamis.sources.xlsx import cell_text

OFFICE_YEAR_KEY = ["office_id", "report_year"]
SHEET_KEY = [*OFFICE_YEAR_KEY, "half"]
# The leading descriptive columns of a product sheet, in sheet order.
DESCRIPTIVE_COLUMNS = [
    "cip13",
    "nom_court",
    "produit",
    "code_atc2",
    "libelle_atc2",
    "code_atc5",
    "libelle_atc5",
    "code_ephmra",
    "classe_ephmra",
    "taux",
]
# Exports omit the EphMRA classification.
EXPORTED_COLUMNS = [
    name for name in DESCRIPTIVE_COLUMNS if not name.endswith("_ephmra")
]
# A product has one row per reimbursement rate.
PRODUCT_KEY_COLUMNS = ["cip13", "taux"]


def extract_decoded_rows(sheets: DataFrame) -> DataFrame:
    """Extract the non-empty data rows of decoded product sheets. Each heading's value is a number, a string or null."""
    measure_positions = transform(
        "headings",
        lambda heading, pos: when(
            (pos >= len(DESCRIPTIVE_COLUMNS)) & heading.isNotNull(), pos
        ),
    )
    data_rows = sheets.filter(col("row_no") > HEADER_ROW).withColumns(
        {
            "description": array(*map(cell_text, range(len(DESCRIPTIVE_COLUMNS)))),
            "places": array_compact(measure_positions),
        }
    )

    def select_measures(array_column: str) -> Column:
        return transform("places", lambda pos: get(array_column, pos))

    return expand_array_to_columns(
        data_rows, "description", DESCRIPTIVE_COLUMNS
    ).select(
        *SHEET_KEY,
        (col("row_no") - HEADER_ROW - 1).alias("row_pos"),
        *DESCRIPTIVE_COLUMNS,
        select_measures("headings").alias("headings"),
        select_measures("numbers").alias("number_values"),
        select_measures("texts").alias("text_values"),
        "received_at",
    )


def to_product_rows(decoded_rows: DataFrame) -> DataFrame:
    """Convert the output of ``extract_decoded_rows`` to product rows, casting numbers to strings losslessly."""
    values = zip_with(
        "text_values",
        "number_values",
        lambda text, number: coalesce(text, number.cast("string")),
    )
    cells = zip_with("headings", values, cell).alias("cells")
    return decoded_rows.select(
        *SHEET_KEY, "row_pos", *DESCRIPTIVE_COLUMNS, cells, "received_at"
    )


def drop_footers(product_rows: DataFrame) -> DataFrame:
    """Drop each sheet's last row, which usually holds its totals."""
    return drop_last_row(product_rows, SHEET_KEY, ["row_pos"])


def is_classified_product() -> Column:
    """Check whether a row has a well-formed 13-digit product code and a therapeutic class."""
    return col("cip13").rlike(r"\A[0-9]{13}\z") & col("code_atc2").isNotNull()


def explode_amount_cells(df: DataFrame) -> DataFrame:
    """Explode to one row per cell, with a rounded ``amount`` or ``boxes`` for numeric monthly values of that measure.

    ``starts_row`` is true for exactly one output row per input row, even if it has no cells, so a single aggregation
    can both count rows and sum amounts.
    """
    exploded_df = df.select("*", posexplode_outer("cells").alias("cell_no", "cell"))
    is_string = isinstance(
        exploded_df.schema["cell"].dataType["val"].dataType, StringType
    )
    numeric_value = to_numeric(col("cell.val")) if is_string else col("cell.val")
    return exploded_df.select(
        *df.drop("cells").columns,
        (coalesce("cell_no", lit(0)) == 0).alias("starts_row"),
        when(
            is_monthly_heading(col("cell.heading"), "montant"), to_money(numeric_value)
        ).alias("amount"),
        when(
            is_monthly_heading(col("cell.heading"), "boites"), to_money(numeric_value)
        ).alias("boxes"),
    )
