"""DuckDB reference SQL that defines the expected results of the class queries."""

from tamis.plans.sql_fragments import (
    CODE_LENGTH_SQL,
    heading_measure_sql,
    to_money_sql,
    heading_month_sql,
    round_sql,
    trim_sql,
)

_HALVES_CTE = """
head AS (SELECT * FROM class_rows WHERE half = 'head'),
tail AS (SELECT * FROM class_rows WHERE half = 'tail')
"""

_CELLS_CTE = f"""
{_HALVES_CTE},
cells AS (
    SELECT office_id, report_year, atc_level, row_pos, half,
           generate_subscripts(cells, 1) - 1 AS cell_no, unnest(cells, recursive := true)
    FROM class_rows
),
described AS (
    SELECT cells.*, head.code_atc, head.libelle_atc, head.taux,
           head.half IS NOT NULL AND tail.half IS NOT NULL AS is_paired,
           {heading_month_sql("regexp_replace(replace(heading, ' ', '_'), '_ATC2$', '')")} AS month_start,
           {heading_measure_sql("heading")} AS measure
    FROM cells
    LEFT JOIN head USING (office_id, report_year, atc_level, row_pos)
    LEFT JOIN tail USING (office_id, report_year, atc_level, row_pos)
),
marked AS (
    SELECT *, {to_money_sql("val")} AS amount, CASE
        WHEN NOT is_paired THEN 'unpaired'
        WHEN code_atc IS NULL OR length({trim_sql("code_atc")}) <> {CODE_LENGTH_SQL} THEN 'bad_code'
        WHEN libelle_atc IS NULL OR taux IS NULL THEN 'no_key'
        WHEN val IS NULL THEN 'empty'
        WHEN month_start IS NULL THEN 'no_month'
        WHEN measure IS NULL THEN 'no_measure'
        ELSE 'kept' END AS fate
    FROM described
)
"""

_MONTHLY_COLUMNS = f"""
office_id, atc_level, {trim_sql("code_atc")} AS code_atc, libelle_atc, taux, month_start,
sum(amount) FILTER (measure = 'Base_de_remboursement')::DECIMAL(20, 2) AS base,
sum(amount) FILTER (measure = 'Montant_remboursé')::DECIMAL(20, 2) AS montant,
sum(amount) FILTER (measure = 'Nombre_de_boites_remboursées')::DECIMAL(20, 2) AS boites
"""

REIMBURSEMENT_MONTHLY = f"WITH {_CELLS_CTE} SELECT {_MONTHLY_COLUMNS} FROM marked WHERE fate = 'kept' GROUP BY ALL"

REIMBURSEMENT_MONTHLY_BY_CODE = f"""
WITH {_CELLS_CTE}
SELECT {_MONTHLY_COLUMNS}
FROM (SELECT * EXCLUDE (code_atc, libelle_atc, taux) FROM marked)
JOIN class_rows USING (office_id, report_year, atc_level, row_pos, half)
WHERE length({trim_sql("code_atc")}) = {CODE_LENGTH_SQL} AND libelle_atc IS NOT NULL AND taux IS NOT NULL
  AND val IS NOT NULL AND month_start IS NOT NULL AND measure IS NOT NULL
GROUP BY ALL
"""

HALF_YEAR_PAIRING_IMPACT = f"""
SELECT office_id, atc_level, code_atc, coalesce(sum(paired.montant), 0)::DECIMAL(20, 2) AS by_position,
       coalesce(sum(own.montant), 0)::DECIMAL(20, 2) AS by_code, (by_position - by_code)::DECIMAL(20, 2) AS gap
FROM ({REIMBURSEMENT_MONTHLY}) paired FULL JOIN ({REIMBURSEMENT_MONTHLY_BY_CODE}) own
USING (office_id, atc_level, code_atc, libelle_atc, taux, month_start)
GROUP BY 1, 2, 3 HAVING gap <> 0
"""

CLASS_CELL_ACCOUNTING = f"""
WITH {_CELLS_CTE}
SELECT office_id, report_year, atc_level, fate, count(*) AS n_cells,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_val
FROM marked GROUP BY ALL
"""

REIMBURSEMENT_CALENDAR_LONG = rf"""
WITH {_CELLS_CTE}
SELECT office_id, report_year, row_pos, half, cell_no::INT AS cell_no, code_atc, libelle_atc, taux,
       replace(heading, ' ', '_') AS nom_colonne, {round_sql("val")} AS valeur,
       try_cast(regexp_extract(heading, '20\d\d') AS INT) AS cal_year,
       try_cast(regexp_extract(heading, '(0[1-9]|1[0-2])$') AS INT) AS cal_month,
       monthname(make_date(2000, cal_month, 1)) AS month_name,
       make_date(cal_year, cal_month, 1) AS month_start
FROM described WHERE is_paired AND atc_level = 'atc2'
"""

HALF_YEAR_ALIGNMENT_CHECK = f"""
WITH {_HALVES_CTE}
SELECT office_id, report_year, atc_level, row_pos, CASE
           WHEN tail.half IS NULL THEN 'head_only'
           WHEN head.half IS NULL THEN 'tail_only'
           WHEN {trim_sql("head.code_atc")} IS DISTINCT FROM {trim_sql("tail.code_atc")} THEN 'code_differs'
           WHEN head.taux IS DISTINCT FROM tail.taux THEN 'rate_differs'
           WHEN head.libelle_atc IS DISTINCT FROM tail.libelle_atc THEN 'label_differs' END AS problem,
       head.code_atc AS head_code, tail.code_atc AS tail_code
FROM head FULL JOIN tail USING (office_id, report_year, atc_level, row_pos)
WHERE problem IS NOT NULL
"""

CLASS_SHEETS_STACKED = """
WITH cells AS (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1) AS cell_no, unnest(cells, recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY atc_level) AS n_rows FROM class_rows)
),
firsts AS (
    SELECT *, replace(heading, ' ', '_') AS column_name FROM cells WHERE heading IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY office_id, report_year, half, atc_level, row_pos, column_name ORDER BY cell_no) = 1
)
SELECT atc_level, column_name, n_rows, n_rows - count(*) AS n_absent, count(*) - count(val) AS n_empty,
       count(val) AS n_present, min(val) AS min_val, max(val) AS max_val
FROM firsts GROUP BY atc_level, column_name, n_rows
"""
