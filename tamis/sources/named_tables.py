"""Expose the latest version of an output under a stable table name in the Spark catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tamis.filesystem import qualify_path
from tamis.functions.names import quoted

_LAYOUT_PROPERTY = "tamis.layout"


def register_external_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> None:
    """Register ``name`` as an external table over the files in ``folder``. No files are copied, moved or deleted.

    If the table already has this layout, only its location is updated, so queries switch versions atomically.
    Otherwise it is dropped and recreated. Other sessions that have read it see the change after ``REFRESH TABLE``.
    """
    table = _quote_table_name(name)
    location = _sql_literal(qualify_path(spark, folder))
    options_sql = ", ".join(
        f"{_sql_literal(key)} = {_sql_literal(value)}"
        for key, value in (options or {}).items()
    )
    layout = f"({schema.toNullable().toDDL()}) USING {file_format}"
    layout += f" OPTIONS ({options_sql})" if options_sql else ""
    layout += f" PARTITIONED BY ({', '.join(map(quoted, by))})" if by else ""
    digest = hashlib.sha256(layout.encode()).hexdigest()
    if get_layout_digest(spark, name) == digest:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    else:
        # Catalog-managed partitions would keep their old locations, so create the table with file-based partition
        # discovery instead. A separate session avoids changing the caller's config.
        session = spark.newSession()
        session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
        session.sql(f"DROP TABLE IF EXISTS {table}")
        properties_sql = f"TBLPROPERTIES ({_LAYOUT_PROPERTY} = '{digest}')"
        session.sql(
            f"CREATE TABLE {table} {layout} LOCATION {location} {properties_sql}"
        )
    spark.catalog.refreshTable(table)


def get_layout_digest(spark: SparkSession, name: str) -> str | None:
    """Return the layout digest stored by ``register_external_table``, or None if the table does not exist.

    Raise ``ValueError`` if any other table has this name, since dropping it could delete its data.
    """
    if not spark.catalog.tableExists(_quote_table_name(name)):
        return None
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {_quote_table_name(name)}").collect()
    )
    if (
        _LAYOUT_PROPERTY not in properties
        or spark.catalog.getTable(_quote_table_name(name)).tableType != "EXTERNAL"
    ):
        raise ValueError(f"The table {name} exists and is not a published output.")
    return properties[_LAYOUT_PROPERTY]


def _quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
