"""Load semicolon-delimited catalogue CSV files with decimal commas and headers that vary between files.

The source is either a DataFrame of ``file_id, file_name, csv_text`` or an indexed folder. Each file's header is
resolved once, before its records are read, so files with different schemas load in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tamis.functions.accents import fold_accents
from tamis.functions.names import column
from tamis.functions.numbers import (
    BIGINT_PATTERN,
    COMMA_DECIMAL_PATTERN,
    comma_to_numeric,
    or_zero,
    safe_divide,
)
from tamis.functions.text import MISSING_TOKENS, ascii_lower, null_if_missing
from tamis.operators.reshape import cell, pivot_to_column_groups
from tamis.plans.vehicles.cleaning import NUMBER_COLUMNS, TEXT_COLUMNS, normalized
from tamis.sources.csv_files import explode_records, with_fields, with_header
from tamis.sources.csv_index import DEFAULT_ENCODING, CsvIndex, Encodings, index_csv
from tamis.sources.folders import FolderListing, list_folder

SEPARATOR = ";"
RECORD_KEY = ["file_id", "record_no"]
# Ordered from narrowest to widest: each type can hold the values of those before it.
_TYPES = ["empty", "bigint", "double", "string"]

CatalogueSource = DataFrame | CsvIndex


def read_catalogue_files(
    spark: SparkSession,
    source: str | FolderListing | CatalogueSource,
    encodings: Encodings = DEFAULT_ENCODING,
) -> CatalogueSource:
    """Index all files under a folder, regardless of name or compression. Return a DataFrame or index unchanged."""
    return (
        source
        if isinstance(source, CatalogueSource)
        else index_csv(list_folder(spark, source), SEPARATOR, encodings)
    )


def _file_id() -> Column:
    return xxhash64("path").alias("file_id")


def _files_with_header(files: CatalogueSource) -> DataFrame:
    """Return the files that have a ``header``, with their ``file_id`` and ``file_name``."""
    if isinstance(files, DataFrame):
        return with_header(files, SEPARATOR)
    return files.loaded.select(
        "path", _file_id(), col("path").alias("file_name"), "header"
    )


def _read_records(files: CatalogueSource, layouts_df: DataFrame) -> DataFrame:
    """Read the records of the files in ``layouts_df`` (from ``_files_with_header``) and split them into ``fields``."""
    records_df = (
        explode_records(layouts_df, SEPARATOR)
        if isinstance(files, DataFrame)
        else files.records(layouts_df)
    )
    return with_fields(records_df, SEPARATOR)


def _normalize_column_name(raw_name: Column) -> Column:
    return fold_accents(normalized(raw_name))


def _infer_type_index(value: Column) -> Column:
    """Return the index in ``_TYPES`` of the narrowest type that can hold ``value``."""
    return (
        when(value.rlike(BIGINT_PATTERN), 1)
        .when(value.rlike(COMMA_DECIMAL_PATTERN), 2)
        .when(value.isNotNull(), 3)
    )


def _validate_records(files: CatalogueSource, **per_file_cols: Column) -> DataFrame:
    """Return all records with ``rejection`` and the ``per_file_cols``, derived from each file's column ``names``."""
    layouts_df = (
        _with_column_names(files)
        .withColumns({"width": size("names"), **per_file_cols})
        .drop("names", "header")
    )
    reason = format_string(
        "%d fields under a header of %d", size("fields"), "width"
    ).alias("reason")
    rejection = when(
        size("fields") > col("width"), struct("file_name", reason, "record")
    )
    return _read_records(files, layouts_df).withColumn("rejection", rejection)


def _with_column_names(files: CatalogueSource) -> DataFrame:
    def to_column_name(heading: Column) -> Column:
        name = ascii_lower(_normalize_column_name(heading))
        return when(length(name) == octet_length(name), name).otherwise(lower(name))

    return _files_with_header(files).withColumn(
        "names", transform("header", to_column_name)
    )


def parse_catalogue(files: CatalogueSource) -> DataFrame:
    """Parse each record into typed study columns and a ``rejection``; split them with ``accepted`` and ``rejected``.

    A record with more fields than its header is rejected, since its values cannot be mapped to columns. A record with
    fewer fields is padded with nulls.
    """

    def get_field_positions(names: Sequence[str]) -> Column:
        return transform(
            lit(names), lambda name: array_position("names", name).cast("int") - 1
        )

    records_df = _validate_records(
        files,
        text_positions=get_field_positions(TEXT_COLUMNS),
        number_positions=get_field_positions(NUMBER_COLUMNS),
    )
    # Convert values as arrays to keep the generated code small enough for the JVM to compile.
    value_arrays = {
        "texts": transform(
            "text_positions", lambda position: null_if_missing(get("fields", position))
        ),
        "numbers": transform(
            "number_positions",
            lambda position: comma_to_numeric(get("fields", position)),
        ),
    }
    return records_df.withColumns(value_arrays).select(
        *RECORD_KEY,
        *(get("texts", index).alias(name) for index, name in enumerate(TEXT_COLUMNS)),
        *(
            get("numbers", index).alias(name)
            for index, name in enumerate(NUMBER_COLUMNS)
        ),
        "rejection",
    )


def parse_all_columns(files: CatalogueSource) -> DataFrame:
    """Parse records like ``parse_catalogue``, but keep the non-null values of all columns as string ``cells``."""
    names = col("names")
    first_occurrences = transform(
        names,
        lambda name, index: when(
            (name != "") & (array_position(names, name) == index + 1), name
        ),
    )
    cells = zip_with(
        "headings",
        "fields",
        lambda heading, field: cell(heading, null_if_missing(field)),
    )
    non_null_cells = F.filter(
        cells, lambda c: c["heading"].isNotNull() & c["val"].isNotNull()
    )
    return _validate_records(files, headings=first_occurrences).select(
        *RECORD_KEY, non_null_cells.alias("cells"), "rejection"
    )


def profile_columns(files: CatalogueSource, vehicles: DataFrame) -> DataFrame:
    """Infer the type and count the nulls of every header column, over the accepted rows of ``parse_all_columns``."""
    header_cols_df = _with_column_names(files).select(
        "file_id", explode(array_remove("names", "")).alias("column_name")
    )
    stats_df = (
        vehicles.select(inline("cells"))
        .select(
            col("heading").alias("column_name"),
            _infer_type_index(col("val")).alias("type_no"),
        )
        .groupBy("column_name")
        .agg(
            F.max("type_no").alias("type_no"),
            F.count("*").alias("n_present"),
            count_if(col("type_no") == _TYPES.index("string")).alias("n_not_numeric"),
        )
    )
    n_rows = lit(vehicles.count()).cast("bigint")
    n_present = or_zero("n_present")
    file_counts_df = header_cols_df.groupBy("column_name").agg(
        count_distinct("file_id").alias("n_files")
    )
    return file_counts_df.join(stats_df, "column_name", "left").select(
        "column_name",
        get(lit(_TYPES), or_zero("type_no")).alias("data_type"),
        "n_files",
        n_rows.alias("n_rows"),
        n_present.alias("n_present"),
        (n_rows - n_present).alias("n_null"),
        safe_divide(100 * (n_rows - n_present), n_rows).alias("pct_null"),
        or_zero("n_not_numeric").alias("n_not_numeric"),
    )


def build_typed_tables(
    vehicles: DataFrame, column_types: Mapping[str, str]
) -> dict[object, DataFrame]:
    """Pivot the accepted rows of ``parse_all_columns`` into column groups and cast each column to its type."""
    converters = {
        "bigint": lambda text: text.cast("bigint"),
        "double": comma_to_numeric,
    }
    tables = {}
    type_iter = iter(column_types.values())
    for group_name, group_df in pivot_to_column_groups(
        vehicles, list(column_types), "columns"
    ).items():
        group_types = dict(
            zip(
                group_df.columns[group_df.columns.index(RECORD_KEY[-1]) + 1 :],
                type_iter,
            )
        )
        typed_cols = {
            name: converters[dtype](column(name))
            for name, dtype in group_types.items()
            if dtype in converters
        }
        tables[group_name] = group_df.withColumns(typed_cols)
    return tables


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid vehicle records from the output of ``parse_catalogue``."""
    return parsed.filter(col("rejection.reason").isNull()).drop("rejection")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their ``file_name``, rejection ``reason`` and raw text."""
    return parsed.filter(col("rejection.reason").isNotNull()).select(
        *RECORD_KEY, "rejection.*"
    )


def build_file_report(index: CsvIndex, parsed: DataFrame) -> DataFrame:
    """Report the load status and ``parse_catalogue`` statistics of every file in a folder.

    ``n_records`` and ``n_rejected`` count accepted and rejected records. For accepted records, ``n_values`` counts the
    non-null study values and ``marques`` lists the brands. A file that was not loaded has a ``reason`` and zero counts.
    """
    is_accepted = col("rejection.reason").isNull()
    n_non_null = sum(
        col(name).isNotNull().cast("int") for name in (*TEXT_COLUMNS, *NUMBER_COLUMNS)
    )
    counts = {
        "n_records": count_if(is_accepted),
        "n_rejected": count_if(~is_accepted),
        "n_values": F.sum(when(is_accepted, n_non_null)),
    }
    totals_df = parsed.groupBy("file_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        sort_array(collect_set(when(is_accepted, col("marque")))).alias("marques"),
    )
    files_df = index.files.select(
        _file_id(), "file_name", "encoding", "compression", "status", "reason"
    )
    coalesced_cols = {name: or_zero(name) for name in counts} | {
        "marques": coalesce("marques", array())
    }
    return files_df.join(totals_df, "file_id", "left").withColumns(coalesced_cols)


def infer_schemas(files: CatalogueSource) -> DataFrame:
    """Infer each file's schema: the raw name, normalised name, narrowest type and non-null count of every column."""
    headers_df = _files_with_header(files)
    field = col("field")
    stats_df = (
        _read_records(
            files, headers_df.withColumn("width", size("header")).drop("header")
        )
        .filter(size("fields") <= col("width"))
        .select("file_id", posexplode_outer("fields").alias("col_pos", "field"))
        .filter(~field.isin(*MISSING_TOKENS))
        .groupBy("file_id", "col_pos")
        .agg(
            F.max(_infer_type_index(field)).alias("type_no"),
            F.count("*").alias("n_present"),
        )
    )
    header_cols_df = headers_df.select(
        "file_id", posexplode_outer("header").alias("col_pos", "raw_name")
    ).distinct()
    return header_cols_df.join(stats_df, ["file_id", "col_pos"], "left").select(
        "file_id",
        "col_pos",
        "raw_name",
        _normalize_column_name(col("raw_name")).alias("clean_name"),
        get(lit(_TYPES), or_zero("type_no")).alias("inferred_type"),
        or_zero("n_present").alias("n_present"),
    )
