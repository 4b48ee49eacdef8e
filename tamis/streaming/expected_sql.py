"""DuckDB SQL for the expected output of each streaming job after it has processed its entire input table."""

from tamis.plans.sql_fragments import BIB_SQL, SECONDS_SQL, trim_sql

STREAM_HALF_YEAR_PAIRING = f"""
SELECT office_id, report_year, atc_level, row_pos, h.code_atc AS head_code, t.code_atc AS tail_code,
       {trim_sql("h.code_atc")} IS NOT DISTINCT FROM {trim_sql("t.code_atc")} AS same_code,
       len([1 FOR c IN h.cells || t.cells IF c.val IS NOT NULL])::INT AS n_values,
       greatest(h.received_at, t.received_at) AS paired_at, t.received_at < h.received_at AS tail_first
FROM class_rows h JOIN class_rows t USING (office_id, report_year, atc_level, row_pos)
WHERE h.half = 'head' AND t.half = 'tail'
"""

STREAM_CLASS_MONTHLY_TOTALS = """
SELECT atc_level, code_atc, month_start, count(*) AS n_figures, coalesce(sum(montant), 0)::DECIMAL(20, 2) AS montant,
       coalesce(sum(boites), 0)::DECIMAL(20, 2) AS boites, max(reported_at) AS last_reported_at
FROM (
    SELECT * FROM export_lines WHERE code_atc IS NOT NULL AND taux IS NOT NULL AND month_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY office_id, atc_level, code_atc, taux, month_start ORDER BY reported_at DESC, line_id DESC) = 1)
GROUP BY ALL
"""

STREAM_ENERGY_REPORT = """
WITH records AS (
    SELECT translate(energie, ' -', '__') AS declared, translate(marque, ' -', '__') AS marque,
           essai_co2_type_1 + 25 * coalesce(essai_hc, essai_hcnox - essai_nox) AS score,
           coalesce(essai_nox, essai_hcnox - essai_hc) AS nox
    FROM vehicles WHERE conso_vitesse_mixte_min IS NOT NULL
)
SELECT if(declared = 'GAZ+ELEC_HNR', 'ELEC+GAZOLE_HR', declared) AS energie, marque, count(*) AS n_rows,
       avg(score) AS mean_score, avg(nox) AS mean_nox
FROM records
WHERE declared NOT IN ('ELECTRIC', 'GAZ_NAT.VEH') AND marque IS NOT NULL AND score IS NOT NULL AND nox IS NOT NULL
GROUP BY ALL
"""

STREAM_FINISH_LINE_WINDOWS = """
SELECT race_id, to_timestamp(floor(epoch(finished_at) / 240) * 240) AS window_start, count(*) AS n_finishers,
       count(*) FILTER (epoch_us(received_at) - epoch_us(finished_at) > 600000000) AS n_late
FROM (SELECT DISTINCT * FROM finishers) WHERE finished_at IS NOT NULL GROUP BY ALL
"""

STREAM_RACE_LEADERBOARD = f"""
WITH runners AS (
    SELECT race_id, {BIB_SQL} AS bib, result_id, {SECONDS_SQL} AS total_seconds FROM finishers WHERE bib IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, bib ORDER BY received_at DESC, result_id DESC) = 1
)
SELECT race_id, (row_number() OVER (PARTITION BY race_id ORDER BY total_seconds, bib))::INT AS race_rank,
       bib AS dossard, result_id, total_seconds
FROM runners WHERE total_seconds IS NOT NULL QUALIFY race_rank <= 10
"""
