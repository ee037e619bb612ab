"""Independent SQL (DuckDB dialect) for the jobs on patients and cases, over the raw tables."""

from safetyloom.plans.report_sql import _CLEAN_CONDITIONS, _CLEAN_PATIENTS, CLEAN_EVENTS, CLEAN_PRESCRIPTIONS

# Lists every exposed day.
INTERACTION_ALERTS = f"""
WITH {CLEAN_EVENTS},
rx AS ({CLEAN_PRESCRIPTIONS}),
pairs(class_a, class_b) AS (VALUES ('Anticoagulant', 'NSAID'), ('Anticoagulant', 'SSRI'), ('Antibiotic', 'Anticoagulant'),
                                   ('NSAID', 'SSRI'), ('ACE Inhibitor', 'NSAID')),
taken AS (SELECT DISTINCT patient_id, drug_class, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
          FROM rx JOIN drugs USING (drug_id)),
exposed AS (SELECT a.patient_id, class_a, class_b, a.day
            FROM pairs JOIN taken a ON a.drug_class = class_a
            JOIN taken b ON b.drug_class = class_b AND b.patient_id = a.patient_id AND b.day = a.day),
met AS (SELECT e.patient_id, class_a, class_b, count(*) AS events, count(*) FILTER (WHERE severity IN ('severe', 'life-threatening')) AS serious
        FROM ae JOIN drugs USING (drug_id) JOIN exposed e ON e.patient_id = ae.patient_id AND e.day = event_date
             AND drug_class IN (class_a, class_b)
        GROUP BY ALL)
SELECT patient_id, class_a, class_b, min(day) AS first_day, count(*) AS exposed_days,
       coalesce(any_value(events), 0) AS events_during, coalesce(any_value(serious), 0) AS serious_during
FROM exposed LEFT JOIN met USING (patient_id, class_a, class_b)
GROUP BY ALL"""

# Follows every patient in every class, exposed or not.
STUDY_FIGURES = f"""
WITH {CLEAN_EVENTS},
rx AS ({CLEAN_PRESCRIPTIONS}),
classes AS (SELECT DISTINCT drug_class FROM rx JOIN drugs USING (drug_id)),
anyone AS (SELECT patient_id, min(start_date) AS since FROM rx GROUP BY ALL),
exposed AS (SELECT patient_id, drug_class, min(start_date) AS since FROM rx JOIN drugs USING (drug_id) GROUP BY ALL),
followed AS (SELECT patient_id, drug_class, e.since IS NOT NULL AS is_exposed, coalesce(e.since, anyone.since) AS since
             FROM anyone CROSS JOIN classes LEFT JOIN exposed e USING (patient_id, drug_class)),
sizes AS (SELECT drug_class, count(*) FILTER (WHERE is_exposed) AS exposed, count(*) FILTER (WHERE NOT is_exposed) AS others
          FROM followed GROUP BY ALL),
cases AS (SELECT drug_class, event_type, count(DISTINCT patient_id) FILTER (WHERE is_exposed) AS a,
                 count(DISTINCT patient_id) FILTER (WHERE NOT is_exposed) AS c
          FROM followed JOIN ae USING (patient_id) WHERE event_date >= since GROUP BY ALL),
t AS (SELECT drug_class, event_type, a, exposed - a AS b, c, others - c AS d FROM cases JOIN sizes USING (drug_class) WHERE a > 0),
o AS (SELECT *, CASE WHEN b > 0 AND c > 0 AND d > 0 THEN a * d / (b * c) END AS odds_ratio,
             CASE WHEN b > 0 AND c > 0 AND d > 0 THEN 1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d) END AS err FROM t)
SELECT drug_class, event_type, a + b AS sample_size, a AS cases, 100 * a / (a + b) AS incidence_pct, odds_ratio,
       exp(ln(odds_ratio) - err) AS ci_lower, exp(ln(odds_ratio) + err) AS ci_upper,
       coalesce(exp(ln(odds_ratio) - err) > 1 OR exp(ln(odds_ratio) + err) < 1, false) AS significant
FROM o"""

TREATED_POPULATION_SAFETY = f"""
WITH {CLEAN_EVENTS}, {_CLEAN_PATIENTS}, {_CLEAN_CONDITIONS},
rx AS ({CLEAN_PRESCRIPTIONS}),
p AS (SELECT drug_class, country, patient_id, dosage_mg FROM rx JOIN drugs USING (drug_id) JOIN cp USING (patient_id)),
e AS (SELECT drug_class, country, severity FROM ae JOIN drugs USING (drug_id) JOIN cp USING (patient_id)),
ill AS (SELECT patient_id, count(DISTINCT condition_name) AS n FROM cc GROUP BY ALL),
t AS (SELECT drug_class, country, count(*) AS treated_patients, avg(coalesce(n, 0)) AS conditions_per_patient
      FROM (SELECT DISTINCT drug_class, country, patient_id FROM p) LEFT JOIN ill USING (patient_id) GROUP BY ALL),
pg AS (SELECT drug_class, country, count(*) AS prescriptions, avg(dosage_mg) AS avg_dosage_mg FROM p GROUP BY ALL),
eg AS (SELECT drug_class, country, count(*) AS events,
              count(*) FILTER (WHERE severity IN ('severe', 'life-threatening')) AS serious_events FROM e GROUP BY ALL),
k AS (SELECT drug_class, country FROM p UNION SELECT drug_class, country FROM e)
SELECT k.drug_class, k.country, coalesce(treated_patients, 0) AS treated_patients, coalesce(prescriptions, 0) AS prescriptions,
       avg_dosage_mg, conditions_per_patient, coalesce(events, 0) AS events, coalesce(serious_events, 0) AS serious_events,
       CASE WHEN treated_patients > 0 THEN 100 * coalesce(events, 0) / treated_patients END AS events_per_100_treated
FROM k LEFT JOIN t ON t.drug_class = k.drug_class AND t.country IS NOT DISTINCT FROM k.country
LEFT JOIN pg ON pg.drug_class = k.drug_class AND pg.country IS NOT DISTINCT FROM k.country
LEFT JOIN eg ON eg.drug_class = k.drug_class AND eg.country IS NOT DISTINCT FROM k.country"""

CONSOLIDATE_CASES = f"""
WITH {CLEAN_EVENTS},
parsed AS (SELECT *, payload->>'report_ref' AS ref FROM vendor_reports WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
firsts AS (SELECT * FROM parsed WHERE ref IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ref ORDER BY received_at, ingest_id) = 1),
v AS (SELECT payload->>'patient_id' AS patient_id, payload->>'drug_id' AS drug_id, trim(payload->>'event_type') AS event_type,
             CASE WHEN regexp_full_match(payload->>'event_date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN CAST(try_strptime(payload->>'event_date', '%Y-%m-%d') AS DATE) END AS event_date,
             lower(trim(payload->>'severity')) AS severity, coalesce(try_cast(payload->>'days_to_onset' AS INTEGER), 0) AS onset,
             vendor AS source, received_at, false AS fatal FROM firsts),
r AS (SELECT patient_id, drug_id, event_type, event_date, severity, source, received_at, fatal FROM v
      WHERE patient_id IS NOT NULL AND drug_id IS NOT NULL AND event_type <> '' AND severity <> ''
        AND event_date <= DATE '2026-03-15' AND onset >= 0
      UNION ALL SELECT patient_id, drug_id, event_type, event_date, severity, 'direct', received_at, outcome = 'fatal' FROM ae),
g AS (SELECT *, coalesce(list_position(['mild', 'moderate', 'severe', 'life-threatening'], severity), 0) AS rank FROM r)
SELECT patient_id, drug_id, lower(event_type) AS event_type, event_date, count(*) AS reports, list_sort(list(DISTINCT source)) AS sources,
       min(received_at) AS first_received_at, first(severity ORDER BY rank DESC, severity) AS severity,
       coalesce(bool_or(fatal), false) AS is_fatal
FROM g GROUP BY ALL"""

POPULATION_SQL = {"interaction_alerts": INTERACTION_ALERTS, "treated_population_safety": TREATED_POPULATION_SAFETY,
                  "consolidate_cases": CONSOLIDATE_CASES}
