"""Independent SQL (DuckDB dialect) for the default metric report and for the spelling of search terms."""

from safetyloom.plans.report_sql import _CLEAN_CONDITIONS, _CLEAN_PATIENTS, CLEAN_EVENTS, CLEAN_PRESCRIPTIONS, _ratio

METRIC_REPORT = f"""
WITH {CLEAN_EVENTS}, {_CLEAN_PATIENTS},
rx AS ({CLEAN_PRESCRIPTIONS}),
g AS (SELECT d.drug_class, cp.country, count(*) AS n,
             count(*) FILTER (WHERE ae.severity IN ('severe', 'life-threatening')) AS s,
             count(*) FILTER (WHERE ae.outcome = 'fatal') AS f
      FROM ae JOIN drugs d USING (drug_id) JOIN cp USING (patient_id) GROUP BY ALL),
p AS (SELECT d.drug_class, cp.country, count(*) AS rx, avg(dosage_mg) AS dose, count(DISTINCT patient_id) AS treated
      FROM rx JOIN drugs d USING (drug_id) JOIN cp USING (patient_id) GROUP BY ALL)
SELECT coalesce(g.drug_class, p.drug_class) AS drug_class, coalesce(g.country, p.country) AS country, coalesce(n, 0) AS total_events,
       {_ratio('s', 'n', 2, 100)} AS serious_event_rate_pct, coalesce(f, 0) AS fatal_event_count, coalesce(rx, 0) AS total_prescriptions,
       dose AS avg_dosage_mg, coalesce(treated, 0) AS treated_patient_count
FROM g FULL JOIN p ON g.drug_class IS NOT DISTINCT FROM p.drug_class AND g.country IS NOT DISTINCT FROM p.country"""


# Compares every distinct term with every stored value.
RESOLVE_SEARCH_TERMS = f"""
WITH {CLEAN_EVENTS}, {_CLEAN_CONDITIONS},
stored AS (SELECT DISTINCT column_name, value, trim(regexp_replace(lower(value), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) AS word FROM (
    SELECT 'drug_name' AS column_name, drug_name AS value FROM drugs UNION ALL SELECT 'generic_name', generic_name FROM drugs
    UNION ALL SELECT 'drug_class', drug_class FROM drugs UNION ALL SELECT 'manufacturer', manufacturer FROM drugs
    UNION ALL SELECT 'event_type', event_type FROM ae UNION ALL SELECT 'condition_name', condition_name FROM cc)),
t AS (SELECT *, trim(regexp_replace(lower(term), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) AS word FROM search_terms),
m AS (SELECT term_id, value, levenshtein(t.word, s.word) AS distance FROM t JOIN stored s USING (column_name)
      WHERE t.word <> '' AND s.word <> '' AND levenshtein(t.word, s.word) <= 2),
b AS (SELECT term_id, min(value) AS value, CAST(distance AS INTEGER) AS distance, count(*) AS candidates
      FROM (SELECT *, min(distance) OVER (PARTITION BY term_id) AS least FROM m) WHERE distance = least GROUP BY ALL)
SELECT term_id, column_name, term, value, distance, coalesce(candidates, 0) AS candidates FROM t LEFT JOIN b USING (term_id)"""
