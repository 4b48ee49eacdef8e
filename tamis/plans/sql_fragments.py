"""DuckDB expressions shared by the ``expected_sql`` modules.

Those modules state what each query returns in the plainest SQL, with no regard for scale. The tests run them in
DuckDB and compare; the jobs never do.
"""

from __future__ import annotations

CODE_LENGTH_SQL = "(CASE atc_level WHEN 'atc2' THEN 3 WHEN 'atc3' THEN 4 WHEN 'atc4' THEN 5 ELSE 7 END)"


def trim_sql(text: str) -> str:
    """``text`` without surrounding Unicode white space."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def round_sql(number: str) -> str:
    """``number`` times 100, rounded half to even, over 100."""
    cents = f"({number} * 100)"
    return f"(if(abs({cents} - trunc({cents})) = 0.5, 2 * round({cents} / 2), round({cents})) / 100)"


def to_money_sql(number: str) -> str:
    """``rounded`` as an exact decimal."""
    return f"{round_sql(number)}::DECIMAL(20, 2)"


def to_double_sql(text: str) -> str:
    """``text`` as a double if it is a finite ASCII decimal."""
    is_decimal = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"if({is_decimal} AND isfinite(try_cast({text} AS DOUBLE)), try_cast({text} AS DOUBLE), NULL)"


def null_if_missing_sql(text: str) -> str:
    """``text``, or null if it spells a missing value."""
    return (
        f"if({text} IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, {text})"
    )


def heading_month_sql(heading: str) -> str:
    """The first day of the month that ends ``heading``."""
    return rf"try_cast(nullif(regexp_extract({heading}, '20\d\d-(0[1-9]|1[0-2])$'), '') || '-01' AS DATE)"


def heading_measure_sql(heading: str) -> str:
    """The measure that starts ``heading``."""
    measures = "^(Base_de_remboursement|Montant_remboursé|Nombre_de_boites_remboursées)"
    return f"nullif(regexp_extract(replace({heading}, ' ', '_'), '{measures}'), '')"


def to_bigint_sql(text: str) -> str:
    """``text`` truncated to a bigint if it is a number."""
    return (
        rf"try_cast(regexp_extract({text}, '^([+-]?\d{{1,15}})(\.\d+)?$', 1) AS BIGINT)"
    )


def time_part_sql(index: int) -> str:
    """The hours (1), minutes (2) or seconds (3) of a valid ``temps``."""
    return rf"try_cast(regexp_extract(temps, '^(\d{{1,3}}):(\d{{1,3}}):(\d{{1,3}})$', {index}) AS BIGINT)"


BIB_SQL = f"coalesce({to_bigint_sql('dossard')}, {to_bigint_sql('categ')})"
MINUTES_SQL = f"(60 * {time_part_sql(1)} + {time_part_sql(2)})"
SECONDS_SQL = f"(60 * {MINUTES_SQL} + {time_part_sql(3)})"
