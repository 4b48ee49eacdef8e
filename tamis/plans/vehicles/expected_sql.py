"""DuckDB reference SQL that defines the expected results of the vehicle queries."""

from tamis.plans.sql_fragments import round_sql
from tamis.plans.vehicles.cleaning import NUMBER_COLUMNS, STUDY_COLUMNS, TEXT_COLUMNS

_IMPUTED_CTE = """
imputed AS (
    SELECT * REPLACE (
        coalesce(v.essai_hc, essai_hcnox - v.essai_nox) AS essai_hc,
        coalesce(v.essai_nox, essai_hcnox - v.essai_hc) AS essai_nox)
    FROM vehicles v WHERE energie IS DISTINCT FROM 'ELECTRIC' AND conso_vitesse_mixte_min IS NOT NULL
)
"""

_NORMALIZED_TEXT_SQL = ", ".join(
    f"translate({name}, ' -', '__') AS {name}" for name in TEXT_COLUMNS
)
_MERGED_ENERGIES_SQL = ", ".join(
    f"if({name} = 'GAZ+ELEC_HNR', 'ELEC+GAZOLE_HR', {name}) AS {name}"
    for name in TEXT_COLUMNS
)
_IS_INCOMPLETE = " OR ".join(
    f"({name} IS NULL AND 20 * (count(*) OVER () - count({name}) OVER ()) <= count(*) OVER ())"
    for name in STUDY_COLUMNS
)

_CLEANING_CTES = f"""
{_IMPUTED_CTE},
marked AS (
    SELECT vehicle_id, {_NORMALIZED_TEXT_SQL}, {", ".join(NUMBER_COLUMNS)}, {_IS_INCOMPLETE} AS is_incomplete FROM imputed
),
clean AS (
    SELECT * EXCLUDE (essai_hcnox, essai_particules, is_incomplete) REPLACE ({_MERGED_ENERGIES_SQL}),
           essai_co2_type_1 + 25 * essai_hc AS score
    FROM marked WHERE NOT is_incomplete AND energie IS DISTINCT FROM 'GAZ_NAT.VEH'
),
segments AS (
    SELECT * FROM clean
    WHERE energie IN ('ELEC+ESSENC_HR', 'ESS+ELEC_HNR', 'ESSENCE', 'ELEC+GAZOLE_HR') AND marque IS NOT NULL
)
"""

_COLUMNS_CTE = """
catalogue_columns AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS col_pos,
           if(column_type = 'DOUBLE', 'double', 'string') AS data_type
    FROM (DESCRIBE SELECT * EXCLUDE (vehicle_id) FROM vehicles)
)
"""


def _unpivot_sql(table: str) -> str:
    return f"""(
        FROM (SELECT vehicle_id, COLUMNS(* EXCLUDE (vehicle_id))::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (vehicle_id)))))"""


_PROFILE_SELECT_LIST = """
column_name, col_pos, data_type, count(vehicle_id) AS n_rows, count(text) AS n_present,
n_rows - n_present AS n_null, 100 * n_null / nullif(n_rows, 0) AS pct_null,
20 * n_null <= n_rows AS nearly_complete, (row_number() OVER (ORDER BY n_null, col_pos))::INT AS null_rank
"""

VEHICLE_COLUMN_PROFILE = f"""
WITH {_COLUMNS_CTE}
SELECT {_PROFILE_SELECT_LIST} FROM catalogue_columns LEFT JOIN {_unpivot_sql("vehicles")} USING (column_name) GROUP BY 1, 2, 3
"""

VEHICLE_SEGMENT_COVERAGE = f"""
WITH {_COLUMNS_CTE},
members AS (
    SELECT 'electric' AS segment, vehicle_id FROM vehicles WHERE energie = 'ELECTRIC'
    UNION ALL SELECT 'plug_in_petrol', vehicle_id FROM vehicles WHERE translate(energie, ' -', '__') = 'ELEC+ESSENC_HR'
    UNION ALL SELECT 'no_particles', vehicle_id FROM vehicles WHERE essai_particules = 0
)
SELECT segment, column_name, count(vehicle_id) AS n_rows, count(text) AS n_present
FROM (SELECT unnest(['electric', 'plug_in_petrol', 'no_particles']) AS segment, column_name FROM catalogue_columns)
LEFT JOIN (SELECT * FROM members JOIN {_unpivot_sql("vehicles")} USING (vehicle_id)) USING (segment, column_name)
GROUP BY ALL
"""

VEHICLE_NUMERIC_SUMMARY = f"""
WITH {_COLUMNS_CTE}
SELECT column_name, count(x) AS n_present, avg(x) AS mean_val, stddev_samp(x) AS sd_val, min(x) AS min_val,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_val
FROM catalogue_columns
LEFT JOIN (SELECT column_name, try_cast(text AS DOUBLE) AS x FROM {_unpivot_sql("vehicles")}) USING (column_name)
WHERE data_type = 'double' GROUP BY ALL
"""

VEHICLE_PHASE_LONG = f"""
SELECT vehicle_id, marque, energie,
       unnest(regexp_extract(replace(column_name, 'vitesse_', ''), '^(conso|co2)_(.*)_(min|max)$',
                             ['quantity', 'phase', 'bound'])),
       try_cast(text AS DOUBLE) AS valeur
FROM vehicles JOIN {_unpivot_sql("vehicles")} USING (vehicle_id) WHERE column_name LIKE '%vitesse%'
"""

VEHICLE_COLUMN_PRUNING = f"""
WITH {_IMPUTED_CTE}, {_COLUMNS_CTE}
SELECT column_name, count(vehicle_id) AS n_rows, n_rows - count(text) AS n_null,
       count(*) FILTER (data_type = 'double' AND try_cast(text AS DOUBLE) = 0) AS n_zero,
       CASE WHEN 2 * n_null > n_rows THEN 'sparse'
            WHEN count(text) > 0 AND 100 * n_zero >= 95 * count(text) THEN 'mostly_zero' ELSE 'keep' END AS verdict
FROM catalogue_columns LEFT JOIN {_unpivot_sql("imputed")} USING (column_name) GROUP BY 1
"""

VEHICLE_HC_NOX_IMPUTATION = f"""
WITH {_IMPUTED_CTE}
SELECT vehicle_id, i.essai_hc, i.essai_nox,
       if(v.essai_hc IS NOT NULL, 'measured', if(i.essai_hc IS NOT NULL, 'derived', 'missing')) AS hc_origin,
       if(v.essai_nox IS NOT NULL, 'measured', if(i.essai_nox IS NOT NULL, 'derived', 'missing')) AS nox_origin
FROM imputed i JOIN vehicles v USING (vehicle_id)
"""

VEHICLE_RARE_ENERGY_FILTER = """
SELECT vehicle_id, marque, energie, nullif(count(energie) OVER (PARTITION BY energie), 0) AS n_in_category
FROM vehicles QUALIFY energie IS NULL OR n_in_category >= 3
"""

VEHICLE_CLEANING_FUNNEL = f"""
WITH {_CLEANING_CTES}
SELECT translate(v.marque, ' -', '__') AS marque, count(*) AS n_rows,
       count(*) FILTER (v.energie = 'ELECTRIC') AS n_electric,
       count(*) FILTER (v.energie IS DISTINCT FROM 'ELECTRIC' AND v.conso_vitesse_mixte_min IS NULL) AS n_unmeasured,
       count(*) FILTER (is_incomplete) AS n_incomplete,
       count(*) FILTER (NOT is_incomplete AND j.energie = 'GAZ_NAT.VEH') AS n_natural_gas,
       count(*) FILTER (NOT is_incomplete AND j.energie IS DISTINCT FROM 'GAZ_NAT.VEH') AS n_kept
FROM vehicles v LEFT JOIN marked j USING (vehicle_id) GROUP BY ALL
"""

VEHICLE_CLEAN_SCORED = f"""
WITH {_CLEANING_CTES}
SELECT * EXCLUDE (score), essai_co2_type_1 AS pgr_co2, 25 * essai_hc AS pgr_hc, score AS pgr_cumul FROM clean
"""

VEHICLE_DUPLICATE_RECORDS = """
SELECT vehicle_id, marque, modele, min(vehicle_id) OVER copies AS first_vehicle_id, row_number() OVER copies AS copy_no
FROM (SELECT vehicle_id, marque, modele, row(*COLUMNS(* EXCLUDE (vehicle_id))) AS record FROM vehicles)
WINDOW copies AS (PARTITION BY record ORDER BY vehicle_id) QUALIFY copy_no > 1
"""

VEHICLE_REMAINING_GAPS = f"""
WITH {_CLEANING_CTES}, {_COLUMNS_CTE}
SELECT {_PROFILE_SELECT_LIST} FROM catalogue_columns JOIN {_unpivot_sql("marked WHERE NOT is_incomplete")} USING (column_name)
GROUP BY 1, 2, 3
"""

ENERGY_COUNTS = f"""
WITH {_CLEANING_CTES}
SELECT *, n_rows / sum(n_rows) OVER () AS row_share, row_number() OVER (ORDER BY n_rows DESC, energie) AS count_rank
FROM (SELECT energie, count(*) AS n_rows FROM marked WHERE NOT is_incomplete AND energie IS NOT NULL GROUP BY ALL)
"""

BRAND_SEGMENT_COUNTS = f"""
WITH {_CLEANING_CTES}
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY energie) AS row_share,
       (row_number() OVER (PARTITION BY energie ORDER BY n_rows DESC, marque))::INT AS count_rank
FROM (SELECT energie, marque, count(*) AS n_rows FROM segments GROUP BY ALL)
"""

VEHICLE_SCORE_EXTREMES = f"""
WITH {_CLEANING_CTES},
scores AS (SELECT vehicle_id, marque, modele, energie, score AS pgr_cumul, essai_nox FROM clean WHERE score NOTNULL)
(SELECT *, 'lowest' AS extreme FROM scores ORDER BY round(pgr_cumul, 6), vehicle_id LIMIT 10)
UNION ALL
(SELECT *, 'highest' FROM scores ORDER BY round(pgr_cumul, 6) DESC, vehicle_id DESC LIMIT 10)
"""

ENERGY_REPORT = f"""
WITH {_CLEANING_CTES}
SELECT energie, count(*) AS n_rows, avg(score) AS mean_score, avg(essai_nox) AS mean_nox,
       min(essai_nox) AS min_nox, max(essai_nox) AS max_nox
FROM clean WHERE energie IS NOT NULL GROUP BY ALL
"""

BRAND_REPORT = f"""
WITH {_CLEANING_CTES}
SELECT *, (row_number() OVER (PARTITION BY energie ORDER BY n_rows DESC, marque))::INT AS count_rank,
       (row_number() OVER (PARTITION BY energie ORDER BY round(mean_score, 6) NULLS LAST, marque))::INT AS score_rank,
       count_rank <= 3 AS top3
FROM (SELECT energie, marque, count(*) AS n_rows, avg(score) AS mean_score FROM segments GROUP BY ALL)
"""

BRAND_COUNTS = f"""
WITH {_CLEANING_CTES}
SELECT *, n_rows / sum(n_rows) OVER () AS row_share,
       (row_number() OVER (ORDER BY n_rows DESC, marque))::INT AS count_rank
FROM (SELECT marque, count(*) AS n_rows FROM clean WHERE marque IS NOT NULL GROUP BY ALL)
"""

TOP_BRANDS_VERSUS_REST = f"""
WITH {_CLEANING_CTES},
brands AS (
    SELECT energie, marque,
           if(row_number() OVER (PARTITION BY energie ORDER BY count(*) DESC, marque) <= 3, 'top3', 'rest')
               AS brand_group
    FROM segments GROUP BY 1, 2
)
SELECT energie, brand_group, count(DISTINCT marque) AS n_brands, count(*) AS n_rows, avg(score) AS mean_score,
       avg(essai_nox) AS mean_nox
FROM segments JOIN brands USING (energie, marque) GROUP BY ALL
"""

VEHICLE_EMISSION_FRONT = f"""
WITH {_CLEANING_CTES},
points AS (
    SELECT vehicle_id, energie, marque, round(score, 6) AS score, round(essai_nox, 6) AS nox
    FROM clean WHERE energie IS NOT NULL AND score IS NOT NULL AND essai_nox IS NOT NULL
)
SELECT * FROM points p WHERE NOT EXISTS (
    SELECT 1 FROM points rival
    WHERE rival.energie = p.energie AND rival.score <= p.score AND rival.nox <= p.nox
      AND (rival.score < p.score OR rival.nox < p.nox))
"""

VEHICLE_SCORE_ORDER = f"""
WITH {_CLEANING_CTES}
SELECT vehicle_id, row_number() OVER (ORDER BY round(score, 6) NULLS LAST, vehicle_id) - 1 AS row_pos, score,
       {round_sql("score")}::DECIMAL(38, 2)::VARCHAR AS score_label
FROM clean
"""

BODY_PRICE_POPULARITY = f"""
WITH {_CLEANING_CTES}
SELECT carrosserie, (floor(prix_vehicule / 10000) * 10000)::BIGINT AS price_from, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY carrosserie) AS body_share,
       median(prix_vehicule) AS median_price, avg(score) AS mean_score
FROM clean WHERE carrosserie IS NOT NULL AND prix_vehicule IS NOT NULL GROUP BY 1, 2
"""
