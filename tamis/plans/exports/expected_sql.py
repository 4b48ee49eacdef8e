"""DuckDB SQL that computes the expected results of the export queries."""

from tamis.plans.sql_fragments import CODE_LENGTH_SQL, trim_sql, null_if_missing_sql

_FILE_KEY = "office_id, edition, atc_level"
_DATA_COLUMNS = "code_atc, libelle_atc, taux, month_start, base, montant, boites"
_FIGURE_KEY = "office_id, atc_level, code_atc, taux, month_start"


def _sum(col_name: str, condition: str = "true") -> str:
    return f"sum({col_name}) FILTER ({condition})::DECIMAL(20, 2)"


def _total(col_name: str, condition: str = "true") -> str:
    return f"coalesce({_sum(col_name, condition)}, 0)"


REIMBURSEMENT_EXPORT_AUDIT = f"""
WITH files AS (
    SELECT {_FILE_KEY}, count(*) AS n_lines, count(*) - count(DISTINCT row({_DATA_COLUMNS})) AS n_duplicates,
           {_total("montant")} AS total_montant, count(DISTINCT [libelle_atc]) AS n_labels,
           {_sum("montant", "if(atc_level = 'atc2', code_atc = 'L01', code_atc LIKE 'L01%')")} AS l01_montant,
           count(*) FILTER (length(code_atc) < {CODE_LENGTH_SQL}) AS n_short_codes,
           count(*) FILTER (length(code_atc) <> {CODE_LENGTH_SQL}) AS n_bad_codes
    FROM export_lines GROUP BY ALL
),
costliest AS (
    SELECT {_FILE_KEY}, libelle_atc AS top_label FROM export_lines WHERE libelle_atc IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY {_FILE_KEY} ORDER BY {_total("montant")} DESC, libelle_atc) = 1
)
SELECT {_FILE_KEY}, n_lines, n_duplicates, total_montant, n_labels, top_label, l01_montant, n_short_codes, n_bad_codes
FROM files LEFT JOIN costliest USING ({_FILE_KEY})
"""

EXPORT_CSV_ROUND_TRIP = f"""
SELECT line_id, {_FILE_KEY}, {null_if_missing_sql("code_atc")} AS code_atc, {null_if_missing_sql("libelle_atc")} AS libelle_atc,
       {null_if_missing_sql("taux")} AS taux, month_start, base, montant, boites
FROM export_lines
"""

CURRENT_EXPORT_TABLE = f"""
SELECT line_id, {_FILE_KEY}, code_atc, libelle_atc, taux, month_start, base, montant, boites
FROM export_lines
WHERE edition = (SELECT if(bool_or(edition = 'bis'), 'bis', 'first') FROM export_lines)
"""

LEVEL_EXPORT_FILES_AUDIT = f"""
WITH pooled AS (SELECT * REPLACE (0 AS office_id) FROM ({EXPORT_CSV_ROUND_TRIP})),
audit AS ({REIMBURSEMENT_EXPORT_AUDIT.replace("export_lines", "pooled")})
SELECT a.* EXCLUDE (office_id),
       (SELECT count(*) FROM pooled WHERE edition = a.edition AND atc_level = a.atc_level AND code_atc LIKE 'S01E%')
           AS n_s01e,
       (a.l01_montant - (SELECT l01_montant FROM audit WHERE edition = a.edition AND atc_level = 'atc2'))
           ::DECIMAL(20, 2) AS l01_gap,
       if(a.edition = 'bis', a.n_lines, NULL)
           - coalesce((SELECT n_lines FROM audit WHERE edition = 'first' AND atc_level = a.atc_level), 0) AS line_change
FROM audit a
"""

EXPORT_SQL_CLASS_TOTALS = " UNION ALL ".join(f"""
    SELECT {_FILE_KEY}, '{pattern}' AS like_pattern, count(*) FILTER (code_atc LIKE '{pattern}') AS n_lines,
           {_sum("montant", f"code_atc LIKE '{pattern}'")} AS total_montant
    FROM export_lines GROUP BY ALL
    """ for pattern in ("L01", "L01%", "S01E%"))

EXPORT_DUPLICATE_LINES = f"""
SELECT line_id, {_FILE_KEY}, min(line_id) OVER copies AS first_line_id, row_number() OVER copies AS copy_no
FROM export_lines WINDOW copies AS (PARTITION BY {_FILE_KEY}, {_DATA_COLUMNS} ORDER BY line_id) QUALIFY copy_no > 1
"""

EXPORT_HEAD_AND_TAIL = f"""
SELECT line_id, {_FILE_KEY}, row_number() OVER (PARTITION BY {_FILE_KEY} ORDER BY line_id) - 1 AS row_pos,
       row_pos < 5 AS in_head, row_number() OVER (PARTITION BY {_FILE_KEY} ORDER BY line_id DESC) <= 5 AS in_tail,
       code_atc, month_start, montant
FROM export_lines QUALIFY in_head OR in_tail
"""

CLASS_LABELS_FIRST_SEEN = f"""
SELECT {_FILE_KEY}, libelle_atc, min(line_id) AS first_line_id,
       row_number() OVER (PARTITION BY {_FILE_KEY} ORDER BY min(line_id)) AS seen_order
FROM export_lines GROUP BY 1, 2, 3, 4
"""

_NORMALIZED_LABEL = "replace(replace(replace(strip_accents(lower(libelle_atc)), 'œ', 'oe'), 'æ', 'ae'), 'ß', 'ss')"

CLASS_LABEL_VARIANTS = f"""
SELECT code_atc, {trim_sql(_NORMALIZED_LABEL)} AS folded_label, sum(n)::BIGINT AS n_lines, count(*) AS n_spellings,
       first(libelle_atc ORDER BY n DESC, libelle_atc) AS usual_label
FROM (SELECT code_atc, libelle_atc, count(*) AS n FROM export_lines GROUP BY ALL)
WHERE code_atc IS NOT NULL AND libelle_atc IS NOT NULL GROUP BY ALL
"""

CLASS_FAMILY_LINES = """
SELECT line_id, office_id, edition, code_atc FROM export_lines WHERE atc_level = 'atc4' AND code_atc LIKE 'S01E%'
"""

SHORT_CODE_LINES = f"SELECT line_id, {_FILE_KEY}, {_DATA_COLUMNS} FROM export_lines WHERE length(code_atc) < {CODE_LENGTH_SQL}"

INVALID_CODE_COUNTS = f"""
SELECT edition, atc_level, code_atc, libelle_atc, count(*) AS nb_lignes, count(DISTINCT office_id) AS n_offices
FROM export_lines WHERE length(code_atc) <> {CODE_LENGTH_SQL} GROUP BY ALL
"""

LEVEL_RECONCILIATION = f"""
WITH families AS (
    SELECT DISTINCT office_id, edition, code_atc AS family_code
    FROM export_lines WHERE atc_level = 'atc2' AND length(code_atc) = 3
)
SELECT office_id, edition, family_code,
       {_sum("montant", "atc_level = 'atc2' AND code_atc = family_code")} AS atc2_montant,
       {_sum("montant", "atc_level = 'atc3'")} AS atc3_montant,
       {_sum("montant", "atc_level = 'atc4'")} AS atc4_montant,
       {_sum("montant", "atc_level = 'atc5'")} AS atc5_montant,
       (atc3_montant - atc2_montant)::DECIMAL(20, 2) AS atc3_gap,
       (atc4_montant - atc2_montant)::DECIMAL(20, 2) AS atc4_gap,
       (atc5_montant - atc2_montant)::DECIMAL(20, 2) AS atc5_gap
FROM families JOIN export_lines USING (office_id, edition)
WHERE starts_with(code_atc, family_code) GROUP BY 1, 2, 3
"""

AMOUNT_RATE_CHECK = r"""
SELECT line_id, taux, base, montant,
       (base * try_cast(regexp_extract(taux, '^(\d{1,3})%$', 1) AS INT) * 0.01)::DECIMAL(24, 4) AS expected_montant,
       (montant - expected_montant)::DECIMAL(24, 4) AS gap,
       CASE WHEN gap IS NULL THEN 'bad_rate' WHEN abs(gap) > 1 THEN 'mismatch' END AS problem
FROM export_lines WHERE base IS NOT NULL AND montant IS NOT NULL AND problem IS NOT NULL
"""

EDITION_COMPARISON = f"""
SELECT office_id, atc_level, count(*) FILTER (edition = 'first') AS first_lines,
       count(*) FILTER (edition = 'bis') AS bis_lines, bis_lines - first_lines AS line_change,
       {_total("montant", "edition = 'first'")} AS first_montant,
       {_total("montant", "edition = 'bis'")} AS bis_montant,
       (bis_montant - first_montant)::DECIMAL(20, 2) AS montant_change
FROM export_lines GROUP BY 1, 2
"""

_EDITION_SUMS = ", ".join(
    _sum(measure, f"edition = '{edition}'") + f" AS {edition}_{measure}"
    for measure in ("base", "montant", "boites")
    for edition in ("first", "bis")
)

EDITION_CHANGES = f"""
WITH reissued AS (
    SELECT * FROM export_lines QUALIFY count(DISTINCT edition) OVER (PARTITION BY office_id, atc_level) = 2
),
figures AS (SELECT {_FIGURE_KEY}, list(DISTINCT edition) AS editions, {_EDITION_SUMS} FROM reissued GROUP BY ALL)
SELECT {_FIGURE_KEY}, CASE
           WHEN editions = ['bis'] THEN 'added'
           WHEN editions = ['first'] THEN 'removed'
           WHEN first_base IS DISTINCT FROM bis_base OR first_montant IS DISTINCT FROM bis_montant
             OR first_boites IS DISTINCT FROM bis_boites THEN 'revised' END AS change_kind,
       first_base, bis_base, first_montant, bis_montant, first_boites, bis_boites
FROM figures WHERE change_kind IS NOT NULL
"""

MONTHLY_TABLE_UPSERT = f"""
SELECT {_FIGURE_KEY}, line_id, edition, libelle_atc, base, montant, boites
FROM export_lines WHERE code_atc IS NOT NULL AND taux IS NOT NULL AND month_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_FIGURE_KEY} ORDER BY edition = 'bis' DESC, reported_at DESC, line_id DESC) = 1
"""

CLASS_COST_RANKING = f"""
SELECT *, row_number() OVER ranking AS cost_rank,
       (sum(total_montant) OVER ranking)::DOUBLE / nullif(sum(total_montant) OVER (), 0)::DOUBLE AS cumulative_share
FROM (
    SELECT libelle_atc, {_total("montant")} AS total_montant
    FROM export_lines WHERE edition = 'bis' AND atc_level = 'atc2' AND libelle_atc IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY total_montant DESC, libelle_atc)
"""

CLASS_RUNNING_AMOUNT = f"""
SELECT line_id, montant,
       if(counts, sum(montant) OVER (series ORDER BY line_id), NULL)::DECIMAL(20, 2) AS running_by_file,
       if(counts, sum(montant) OVER (series ORDER BY month_start NULLS LAST, line_id), NULL)::DECIMAL(20, 2)
           AS running_by_month
FROM (SELECT *, montant IS NOT NULL AND code_atc IS NOT NULL AND libelle_atc IS NOT NULL AS counts FROM export_lines)
WINDOW series AS (PARTITION BY {_FILE_KEY}, code_atc, libelle_atc)
"""

CLASS_HIERARCHY_ROLLUP = f"""
WITH prefixes AS (
    SELECT year(month_start)::INT AS cal_year, left(code_atc, unnest([0, 3, 4, 5, 7])) AS code_prefix, *
    FROM export_lines WHERE edition = 'bis' AND atc_level = 'atc5' AND month_start IS NOT NULL AND length(code_atc) = 7
),
nodes AS (
    SELECT cal_year, code_prefix, count(*) AS n_lines, {_total("base")} AS base, {_total("montant")} AS montant,
           {_total("boites")} AS boites
    FROM prefixes GROUP BY ALL
)
SELECT child.*, child.montant::DOUBLE / nullif(parent.montant, 0)::DOUBLE AS parent_share
FROM nodes child LEFT JOIN nodes parent ON parent.cal_year = child.cal_year AND parent.code_prefix = left(
    child.code_prefix, CASE length(child.code_prefix) WHEN 3 THEN 0 WHEN 4 THEN 3 WHEN 5 THEN 4 WHEN 7 THEN 5 END)
"""

CLASS_YEARLY_GROWTH = f"""
WITH years AS (
    SELECT code_atc, year(month_start)::INT AS cal_year, {_total("montant")} AS montant, {_total("boites")} AS boites
    FROM export_lines WHERE edition = 'bis' AND atc_level = 'atc2' AND code_atc IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, y.montant::DOUBLE / nullif(y.boites, 0)::DOUBLE AS cost_per_box,
       (y.montant - p.montant)::DOUBLE / nullif(p.montant, 0)::DOUBLE AS montant_growth,
       (y.boites - p.boites)::DOUBLE / nullif(p.boites, 0)::DOUBLE AS boites_growth
FROM years y LEFT JOIN years p ON p.code_atc = y.code_atc AND p.cal_year = y.cal_year - 1
"""

_MONTH_SUMS = ", ".join(
    _sum("montant", f"month(month_start) = {month}") + f" AS m{month:02d}"
    for month in range(1, 13)
)

CLASS_MONTH_PIVOT = f"""
SELECT office_id, atc_level, code_atc, libelle_atc, year(month_start)::INT AS cal_year, {_MONTH_SUMS}
FROM export_lines
WHERE edition = 'bis' AND code_atc IS NOT NULL AND libelle_atc IS NOT NULL AND month_start IS NOT NULL
  AND montant IS NOT NULL
GROUP BY ALL
"""

CLASS_MONTH_GAPS = f"""
SELECT {_FILE_KEY}, code_atc, taux, (month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_month - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', month_start, next_month) - 1)::INT AS n_months
FROM (
    SELECT *, lead(month_start) OVER (PARTITION BY {_FILE_KEY}, code_atc, taux ORDER BY month_start) AS next_month
    FROM export_lines WHERE code_atc IS NOT NULL AND taux IS NOT NULL AND month_start IS NOT NULL)
WHERE n_months > 0
"""

CLASS_MONTHLY_OUTLIERS = f"""
WITH months AS (
    SELECT office_id, atc_level, code_atc, month_start, {_sum("montant")} AS montant
    FROM export_lines WHERE edition = 'bis' AND code_atc IS NOT NULL AND month_start IS NOT NULL AND montant IS NOT NULL
    GROUP BY ALL
),
centred AS (
    SELECT *, median((montant * 100)::DOUBLE) OVER series AS median_cents,
           abs((montant * 100)::DOUBLE - median_cents) AS distance
    FROM months WINDOW series AS (PARTITION BY office_id, atc_level, code_atc) QUALIFY count(*) OVER series >= 12
)
SELECT office_id, atc_level, code_atc, month_start, montant, median_cents / 100 AS median_montant,
       deviation / 100 AS median_deviation
FROM (SELECT *, median(distance) OVER (PARTITION BY office_id, atc_level, code_atc) AS deviation FROM centred)
WHERE deviation > 0 AND distance > 6 * deviation
"""
