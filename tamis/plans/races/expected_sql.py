"""DuckDB reference SQL for the expected results of the race queries."""

from tamis.plans.sql_fragments import BIB_SQL, MINUTES_SQL, SECONDS_SQL, to_bigint_sql

_RESULTS_CTE = f"""
results AS (
    SELECT DISTINCT *, {MINUTES_SQL} AS x, {SECONDS_SQL} AS total_seconds, if(x < 60, 'Rapide', 'Lent') AS groupe
    FROM finishers WHERE x IS NOT NULL
),
with_everyone AS (SELECT race_id, unnest([groupe, 'Tous']) AS groupe, x FROM results)
"""

_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3"

FINISHER_REPAIR = f"""
SELECT DISTINCT result_id, race_id, classement, concat(nom, ' ', club) AS nom_prenom, temps, bib AS dossard,
       own_bib IS NULL AS bib_recovered, {MINUTES_SQL} AS temps_min, if(temps_min < 60, 'Rapide', 'Lent') AS groupe
FROM (SELECT *, {BIB_SQL} AS bib, {to_bigint_sql("dossard")} AS own_bib FROM finishers) WHERE bib IS NOT NULL
"""

RACE_RESULT_CORRECTIONS = f"""
SELECT race_id, bib AS dossard, history[1].result_id AS first_result_id, history[1].temps AS first_temps,
       history[-1].result_id AS latest_result_id, history[-1].temps AS latest_temps,
       history[-1].total - history[1].total AS change_seconds
FROM (
    SELECT race_id, bib, list(struct_pack(result_id, temps, total) ORDER BY received_at, result_id) AS history
    FROM (SELECT DISTINCT *, {BIB_SQL} AS bib, {SECONDS_SQL} AS total FROM finishers) WHERE bib IS NOT NULL GROUP BY ALL)
WHERE len(history) > 1
"""

RACE_CATEGORY_RANKING = f"""
WITH {_RESULTS_CTE}
SELECT result_id, race_id, total_seconds,
       row_number() OVER (PARTITION BY race_id ORDER BY total_seconds, result_id) AS race_rank, category,
       if(category IS NULL, NULL, row_number() OVER peers) AS category_rank,
       if(category IS NULL, NULL, total_seconds - min(total_seconds) OVER peers) AS seconds_behind
FROM (SELECT *, if(regexp_matches(categ, '^[A-Za-z]'), categ, NULL) AS category FROM results)
WINDOW peers AS (PARTITION BY race_id, category ORDER BY total_seconds, result_id)
"""

RACE_TIME_SUMMARY = f"""
WITH {_RESULTS_CTE}
SELECT race_id, count(*) AS n_finishers, avg(x) AS mean_minutes, stddev_samp(x) AS sd_minutes,
       min(x) AS min_minutes, {_QUARTILES}, max(x) AS max_minutes, q3 - q1 AS iqr
FROM results GROUP BY 1
"""

RACE_GROUP_REPORT = f"""
WITH {_RESULTS_CTE}
SELECT race_id, groupe, count(*) AS n_finishers, avg(x) AS mean_minutes, {_QUARTILES} FROM results GROUP BY ALL
"""

RACE_TIME_HISTOGRAM = f"""
WITH {_RESULTS_CTE},
races AS (SELECT race_id, min(x) AS low, greatest(ceil((max(x) - min(x)) / 4), 1)::INT AS k FROM results GROUP BY 1),
bins AS (SELECT *, low + 4 * bin_no AS bin_from FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM races))
SELECT race_id, bin_no, bin_from, bin_from + 4 AS bin_to,
       count(*) FILTER (x >= bin_from AND (x < bin_from + 4 OR bin_no = k - 1)) AS n_finishers
FROM bins JOIN results USING (race_id) GROUP BY ALL
"""

RACE_GROUP_HISTOGRAM = f"""
WITH {_RESULTS_CTE},
races AS (
    SELECT race_id, count(*) AS n, min(x) AS low, max(x) - low AS r, {_QUARTILES},
           if(r = 0, 1, ceil(greatest(log2(n) + 1, least(2 * sqrt(n), r * cbrt(n) / nullif(2 * (q3 - q1), 0)))))::INT
               AS k
    FROM results GROUP BY 1
),
bins AS (SELECT *, unnest(range(k))::INT AS bin_no FROM races)
SELECT race_id, groupe, bin_no, low + bin_no * r / k AS bin_from, low + (bin_no + 1) * r / k AS bin_to,
       count(*) FILTER (bin_no = least((x - low) * k // greatest(r, 1), k - 1)) AS n_finishers
FROM bins JOIN results USING (race_id) GROUP BY ALL
"""

RACE_TIME_DENSITY = f"""
WITH {_RESULTS_CTE},
curves AS (
    SELECT race_id, groupe, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
    FROM with_everyone GROUP BY ALL HAVING low < high
),
points AS (
    SELECT *, low + (high - low) * point_no / 199 AS at_minutes
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves)
),
densities AS (
    SELECT race_id, groupe, point_no, at_minutes, bandwidth,
           avg(exp(-0.5 * pow((at_minutes - x) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM points JOIN with_everyone USING (race_id, groupe) GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM densities
"""

RACE_SHAPE_STATISTICS = f"""
WITH {_RESULTS_CTE},
moments AS (
    SELECT race_id, groupe, count(*) AS n_finishers, avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY race_id, groupe) AS d FROM with_everyone)
    GROUP BY ALL HAVING count(DISTINCT x) > 1
)
SELECT race_id, groupe, n_finishers, if(abs(m3 / m2 ** 1.5) < 1e-7, 0, m3 / m2 ** 1.5) AS skew_coefficient,
       m4 / m2 ** 2 AS kurtosis_coefficient, (skew_coefficient ** 2 + 1) / kurtosis_coefficient AS bimodality
FROM moments
"""
