"""Run user-supplied SQL queries over DataFrames."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tamis.functions.names import quoted

# Match string literals, quoted identifiers and comments first, so that the words inside them are not rewritten.
_TOKEN_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?P<bare>\w+)""",
    re.DOTALL,
)


def _quote_if_accented(match: re.Match[str]) -> str:
    return quoted(match[0]) if match["bare"] and not match[0].isascii() else match[0]


def sql_query(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a ``SELECT`` over named DataFrames, binding ``:name`` parameters.

    Non-ASCII identifiers such as ``Montant_remboursé`` may be left unquoted, which Spark itself rejects. The
    table names are scoped to this statement and do not affect the session's views.
    """
    query = _TOKEN_PATTERN.sub(_quote_if_accented, statement).rstrip().removesuffix(";")
    if tables:
        ctes = ", ".join(
            f"{quoted(name)} AS (TABLE {{table_{index}}})"
            for index, name in enumerate(tables)
        )
        query = f"WITH {ctes} (\n{query.replace('{', '{{').replace('}', '}}')}\n)"
    table_args = {f"table_{index}": df for index, df in enumerate(tables.values())}
    return spark.sql(query, args=dict(parameters or {}), **table_args)
