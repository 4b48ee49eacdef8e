"""Expected results of the product queries, expressed in DuckDB SQL."""

from tamis.plans.products.sheets import DESCRIPTIVE_COLUMNS
from tamis.plans.reimbursement import MEASURES
from tamis.plans.sql_fragments import (
    heading_measure_sql,
    to_money_sql,
    heading_month_sql,
    to_double_sql,
    trim_sql,
    null_if_missing_sql,
)


def _row_amount(value_sql: str, measure_prefix: str = "Montant remboursé") -> str:
    is_amount = f"starts_with(c.heading, '{measure_prefix}') AND {heading_month_sql('c.heading')} IS NOT NULL"
    return f"list_sum([{to_money_sql('v')} FOR v IN [{value_sql} FOR c IN cells IF {is_amount}]])"


_ROWS_CTE = rf"""
product AS (
    SELECT *, {_row_amount(to_double_sql("c.val"))} AS amount,
           row_pos = max(row_pos) OVER (PARTITION BY office_id, report_year, half) AS is_footer,
           coalesce(regexp_full_match(cip13, '\pN+'), false) AS is_numeric,
           len([1 FOR c IN cells IF c.val IS NULL]) AS n_empty_cells,
           [n FOR n IN [{", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in DESCRIPTIVE_COLUMNS)}]
              IF n IS NOT NULL] AS null_columns
    FROM product_rows
)
"""

_PAIRS_CTE = f"""
{_ROWS_CTE},
pairs AS (
    SELECT h.office_id, h.report_year, h.row_pos AS head_pos, t.row_pos AS tail_pos, h.cip13, h.nom_court,
           h.produit, h.code_atc2, h.libelle_atc2, h.code_atc5, h.libelle_atc5, h.taux
    FROM product h JOIN product t
      ON h.office_id = t.office_id AND h.report_year = t.report_year
     AND h.cip13 IS NOT DISTINCT FROM t.cip13 AND h.taux IS NOT DISTINCT FROM t.taux
    WHERE h.half = 'head' AND t.half = 'tail' AND NOT h.is_footer AND NOT t.is_footer
),
cells AS (
    SELECT *, replace(heading, ' ', '_') AS nom_colonne, {to_double_sql("val")} AS valeur
    FROM (
        SELECT office_id, report_year, half, row_pos, generate_subscripts(cells, 1) - 1 AS cell_no,
               unnest(cells, recursive := true)
        FROM product_rows)
),
paired_cells AS (
    SELECT * FROM pairs JOIN cells USING (office_id, report_year) WHERE half = 'head' AND row_pos = head_pos
    UNION ALL
    SELECT * FROM pairs JOIN cells USING (office_id, report_year) WHERE half = 'tail' AND row_pos = tail_pos
)
"""

_MONTH_SUMS = ", ".join(
    f"sum(valeur) FILTER (starts_with(nom_colonne, '{prefix}')"
    f" AND ends_with(nom_colonne, report_year || '-{month:02d}')) AS {name}_{month:02d}"
    for name, prefix in MEASURES.items()
    for month in range(1, 13)
)

PRODUCT_YEAR_WIDE = f"""
WITH {_PAIRS_CTE},
sums AS (SELECT office_id, report_year, head_pos, tail_pos, {_MONTH_SUMS} FROM paired_cells GROUP BY 1, 2, 3, 4)
SELECT * FROM pairs LEFT JOIN sums USING (office_id, report_year, head_pos, tail_pos)
"""

PRODUCT_LONG = f"""
WITH {_PAIRS_CTE}
SELECT office_id, report_year, head_pos, tail_pos, half, cell_no::INT AS cell_no, cip13, nom_court, produit,
       code_atc2, libelle_atc2, code_atc5, libelle_atc5, taux, nom_colonne, valeur,
       {heading_month_sql("heading")} AS month_start, {heading_measure_sql("heading")} AS measure_name
FROM paired_cells
"""

PRODUCT_EXPORT_AUDIT = f"""
WITH {_ROWS_CTE}
SELECT office_id, report_year, half, max(row_pos) AS footer_pos,
       bool_or(is_footer AND is_numeric) AS footer_suspect,
       count(*) FILTER (NOT is_footer) AS n_rows,
       (10 + max(len(cells)))::INT AS n_columns,
       count(*) FILTER (NOT is_footer AND NOT is_numeric) AS n_non_numeric,
       sum(if(is_footer, 0, n_empty_cells + len(null_columns)))::BIGINT AS n_gaps,
       count(*) FILTER (NOT is_footer AND n_empty_cells + len(null_columns) > 0) AS n_rows_with_gaps
FROM product GROUP BY ALL
"""

PRODUCT_NON_NUMERIC_CODES = f"""
WITH {_ROWS_CTE}
SELECT office_id, report_year, half, row_pos, coalesce(cip13, '') AS cip13, nom_court
FROM product WHERE NOT is_numeric
"""

PRODUCT_ROWS_WITH_GAPS = f"""
WITH {_ROWS_CTE}
SELECT office_id, report_year, half, row_pos, cip13,
       coalesce(array_to_string(product.null_columns, ','), '') AS null_columns,
       n_empty_cells::INT AS n_empty_cells
FROM product WHERE NOT is_footer AND n_empty_cells + len(product.null_columns) > 0
"""

PRODUCT_CSV_TO_PARQUET = f"""
SELECT office_id, report_year, half, row_pos, {null_if_missing_sql("p.cip13")} AS cip13,
       {to_double_sql("p.cip13")} AS cip13_number, {null_if_missing_sql("nom_court")} AS nom_court,
       {null_if_missing_sql("libelle_atc2")} AS libelle_atc2,
       list_count(numbers)::INT AS n_values, list_max(numbers) AS max_value
FROM (
    SELECT *, [c.heading FOR c IN cells] AS headings,
           [{to_double_sql("cells[i].val")} FOR i IN range(1, len(cells) + 1)
              IF headings[i] IS NOT NULL AND list_position(headings, headings[i]) = i] AS numbers
    FROM product_rows) p
"""

PRODUCT_CONVERSION_REPORT = f"""
WITH headed AS (SELECT *, [c.heading FOR c IN cells] AS headings FROM product_rows),
named AS (SELECT *, unnest(list_distinct(headings)) AS heading FROM headed),
written AS (SELECT report_year, heading, cells[list_position(headings, heading)].val AS val FROM named),
counted AS (
    SELECT report_year, count(DISTINCT heading) AS n_headings, count({to_double_sql("val")}) AS n_numbers,
           count(nullif(val, '')) - n_numbers AS n_coerced
    FROM written GROUP BY report_year
)
SELECT report_year::VARCHAR AS folder, coalesce(max(n_headings), 0) AS n_headings, count(*) AS n_rows,
       coalesce(max(n_numbers), 0) AS n_numbers, coalesce(max(n_coerced), 0) AS n_coerced
FROM product_rows LEFT JOIN counted USING (report_year) GROUP BY report_year
"""

PRODUCT_CLASS_JOIN_INFLATION = f"""
WITH {_ROWS_CTE}
SELECT office_id, report_year, code_atc5, count(*) FILTER (half = 'head') AS n_head,
       count(*) FILTER (half = 'tail') AS n_tail, n_head * n_tail AS n_pairs,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS true_montant,
       (coalesce(sum(amount) FILTER (half = 'head'), 0) * n_tail
        + coalesce(sum(amount) FILTER (half = 'tail'), 0) * n_head)::DECIMAL(20, 2) AS joined_montant
FROM product GROUP BY 1, 2, 3
"""

PRODUCT_LISTING_CHANGES = f"""
WITH {_ROWS_CTE},
full_years AS (SELECT office_id, report_year FROM product_rows GROUP BY ALL HAVING count(DISTINCT half) = 2)
SELECT office_id, report_year, cip13, taux, if(min(half) = 'head', 'withdrawn', 'launched') AS listing,
       count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS montant
FROM product JOIN full_years USING (office_id, report_year)
WHERE NOT is_footer GROUP BY ALL HAVING count(DISTINCT half) = 1
"""

_DESCRIPTIVE_COUNTS = " UNION ALL ".join(
    f"SELECT report_year, 'descriptive', '{name}', count(*), count(*) - count({name}), NULL"
    " FROM product_rows GROUP BY 1"
    for name in DESCRIPTIVE_COLUMNS
)

PRODUCT_MISSING_VALUE_PROFILE = f"""
SELECT report_year, 'measure' AS column_kind, replace(heading, ' ', '_') AS column_name, count(*) AS n_cells,
       count(*) FILTER (val IS NULL) AS n_null,
       count(*) FILTER (val IS NOT NULL AND {to_double_sql("val")} IS NULL) AS n_not_numeric
FROM (SELECT report_year, unnest(cells, recursive := true) FROM product_rows)
WHERE heading IS NOT NULL GROUP BY ALL
UNION ALL {_DESCRIPTIVE_COUNTS}
"""

PRODUCT_CLASS_RECONCILIATION = f"""
WITH {_ROWS_CTE},
sides AS (
    SELECT 'product' AS side, office_id, report_year, half, {trim_sql("code_atc5")} AS code_atc5, amount FROM product
    UNION ALL
    SELECT 'class', office_id, report_year, half, {trim_sql("code_atc")}, {_row_amount("c.val")}
    FROM class_rows WHERE atc_level = 'atc5'
),
comparable AS (
    SELECT * FROM sides QUALIFY count(DISTINCT side) OVER (PARTITION BY office_id, report_year, half) = 2
)
SELECT office_id, report_year, half, code_atc5,
       sum(amount) FILTER (side = 'product')::DECIMAL(20, 2) AS product_montant,
       sum(amount) FILTER (side = 'class')::DECIMAL(20, 2) AS class_montant,
       (coalesce(product_montant, 0) - coalesce(class_montant, 0))::DECIMAL(20, 2) AS gap,
       gap BETWEEN -1 AND 1 AS agrees
FROM comparable WHERE length(code_atc5) = 7 GROUP BY 1, 2, 3, 4
"""

TOP_PRODUCTS_PER_CLASS = rf"""
WITH {_ROWS_CTE},
totals AS (
    SELECT report_year, code_atc2, cip13, sum(amount)::DECIMAL(20, 2) AS montant,
           count(DISTINCT office_id) AS n_offices
    FROM product WHERE regexp_full_match(cip13, '\d{{13}}') AND code_atc2 IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT report_year, code_atc2,
       (row_number() OVER (PARTITION BY report_year, code_atc2 ORDER BY montant DESC, cip13))::INT AS cost_rank,
       cip13, montant, n_offices,
       montant::DOUBLE / nullif(sum(montant) OVER (PARTITION BY report_year, code_atc2), 0)::DOUBLE AS class_share
FROM totals QUALIFY cost_rank <= 3
"""

PRODUCT_COST_DRIVERS = rf"""
WITH sold AS (
    SELECT office_id, code_atc2, cip13, report_year, sum({_row_amount(to_double_sql("c.val"))}) AS amount,
           sum({_row_amount(to_double_sql("c.val"), "Nombre de boites remboursées")}) AS boxes
    FROM product_rows WHERE regexp_full_match(cip13, '\d{{13}}') AND code_atc2 IS NOT NULL
    GROUP BY ALL HAVING amount > 0 AND boxes > 0
),
earlier AS (SELECT * REPLACE (report_year + 1 AS report_year) FROM sold),
compared AS (
    SELECT code_atc2, report_year, e.amount AS was, s.amount AS now,
           s.boxes::DOUBLE * e.amount::DOUBLE / e.boxes::DOUBLE AS at_old_cost
    FROM sold s FULL JOIN earlier e USING (office_id, code_atc2, cip13, report_year)
    WHERE (office_id, report_year) IN (
        SELECT (office_id, report_year) FROM sold INTERSECT SELECT (office_id, report_year) FROM earlier
    )
)
SELECT code_atc2, report_year,
       coalesce(sum(now) FILTER (was IS NULL), 0)::DECIMAL(20, 2) AS launched_montant,
       coalesce(sum(was) FILTER (now IS NULL), 0)::DECIMAL(20, 2) AS withdrawn_montant,
       count(at_old_cost) AS n_continued,
       coalesce(sum(was) FILTER (now IS NOT NULL), 0)::DECIMAL(20, 2) AS old_montant,
       coalesce(sum(now) FILTER (was IS NOT NULL), 0)::DECIMAL(20, 2) AS new_montant,
       sum(at_old_cost) / old_montant::DOUBLE AS volume_index, new_montant::DOUBLE / sum(at_old_cost) AS cost_index
FROM compared GROUP BY code_atc2, report_year
"""
