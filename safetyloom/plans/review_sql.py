"""Independent SQL (DuckDB dialect) for the jobs of safety officers, over the raw tables."""

from safetyloom.plans.history_sql import SCD2_HISTORY
from safetyloom.plans.report_sql import _CLEAN_CONDITIONS, _CLEAN_PATIENTS, AS_OF_SQL, CLEAN_EVENTS, CLEAN_PRESCRIPTIONS

CORRECT_OBSERVATIONS = """
WITH c AS (SELECT observation_id, bool_or(op = 'retract') AS gone, max(corrected_at) FILTER (WHERE op = 'amend') AS last_corrected_at,
                  last(site_id ORDER BY corrected_at, correction_id) FILTER (WHERE op = 'amend' AND site_id IS NOT NULL) AS s,
                  last(visit_date ORDER BY corrected_at, correction_id) FILTER (WHERE op = 'amend' AND visit_date IS NOT NULL) AS d,
                  last(value ORDER BY corrected_at, correction_id) FILTER (WHERE op = 'amend' AND value IS NOT NULL) AS v
           FROM observation_corrections GROUP BY ALL)
SELECT observation_id, study_id, coalesce(s, site_id) AS site_id, patient_id, coalesce(d, visit_date) AS visit_date, measure,
       coalesce(v, value) AS value, recorded_at, last_corrected_at
FROM observations LEFT JOIN c USING (observation_id) WHERE gone IS NOT TRUE"""

_INPUTS = f"""{CLEAN_EVENTS},
rx AS ({CLEAN_PRESCRIPTIONS}),
effects AS (SELECT DISTINCT drug_id, unnest(event_types) AS event_type FROM drugs JOIN drug_classes USING (drug_class))"""

# Meets every event with every prescription of its patient.
ASSESS_CAUSALITY = f"""
WITH {_INPUTS},
own AS (SELECT event_id, count(*) > 0 AS treated, max(end_date) FILTER (WHERE event_date BETWEEN start_date AND end_date) AS stopped_on
        FROM ae JOIN rx USING (patient_id, drug_id) GROUP BY ALL),
other AS (SELECT event_id, count(DISTINCT rx.drug_id) AS n FROM ae JOIN rx ON rx.patient_id = ae.patient_id AND rx.drug_id <> ae.drug_id
                 AND event_date BETWEEN start_date AND end_date JOIN effects ON effects.drug_id = rx.drug_id AND effects.event_type = ae.event_type
          GROUP BY ALL),
a AS (SELECT ae.*, coalesce(treated, false) AS treated, stopped_on, coalesce(n, 0) AS alternatives,
             coalesce(stopped_on <= {AS_OF_SQL} AND outcome IN ('recovered', 'recovering'), false) AS dechallenge,
             EXISTS (SELECT 1 FROM effects f WHERE f.drug_id = ae.drug_id AND f.event_type = ae.event_type) AS class_effect
      FROM ae LEFT JOIN own USING (event_id) LEFT JOIN other USING (event_id)),
again AS (SELECT DISTINCT a.event_id FROM a JOIN ae b ON b.patient_id = a.patient_id AND b.drug_id = a.drug_id AND b.event_type = a.event_type
                 AND b.event_id <> a.event_id JOIN rx ON rx.patient_id = a.patient_id AND rx.drug_id = a.drug_id
                 AND b.event_date BETWEEN start_date AND end_date AND start_date > stopped_on WHERE dechallenge),
r AS (SELECT a.*, again.event_id IS NOT NULL AS rechallenge FROM a LEFT JOIN again USING (event_id))
SELECT event_id, patient_id, drug_id, event_type, stopped_on, dechallenge, rechallenge, class_effect, alternatives,
       CASE WHEN NOT treated THEN 'Unassessable' WHEN stopped_on IS NULL THEN 'Unlikely'
            WHEN class_effect AND rechallenge AND alternatives = 0 THEN 'Certain'
            WHEN class_effect AND dechallenge AND alternatives = 0 THEN 'Probable/Likely' ELSE 'Possible' END AS causality
FROM r"""

FIND_UNREPORTED_REACTIONS = f"""
WITH {_INPUTS},
o AS (SELECT *, CASE WHEN regexp_full_match(visit_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE) END AS day
      FROM ({CORRECT_OBSERVATIONS}) WHERE NOT isnan(value)),
b AS (SELECT *, CASE WHEN measure = 'potassium_mmol_l' AND value > 5.5 THEN 'hyperkalemia' WHEN measure = 'heart_rate_bpm' AND value < 50 THEN 'bradycardia'
                     WHEN measure = 'systolic_mm_hg' AND value < 90 THEN 'hypotension' WHEN measure = 'glucose_mg_dl' AND value < 70 THEN 'hypoglycemia'
                     WHEN measure = 'qtc_ms' AND value > 500 THEN 'qt_prolongation' END AS reaction FROM o WHERE day IS NOT NULL),
s AS (SELECT observation_id, list_sort(list(DISTINCT rx.drug_id)) AS drugs FROM b JOIN rx ON rx.patient_id = b.patient_id AND day BETWEEN start_date AND end_date
      JOIN effects ON effects.drug_id = rx.drug_id AND effects.event_type = reaction GROUP BY ALL),
n AS (SELECT observation_id, min(abs(day - event_date)) AS days FROM b JOIN ae ON ae.patient_id = b.patient_id AND lower(event_type) = reaction GROUP BY ALL)
SELECT observation_id, patient_id, day AS visit_date, reaction, value, coalesce(drugs, []) AS suspect_drugs, days AS days_to_report,
       coalesce(days > 30, true) AS unreported
FROM b LEFT JOIN s USING (observation_id) LEFT JOIN n USING (observation_id) WHERE reaction IS NOT NULL"""

REVIEW_PRESCRIPTIONS = f"""
WITH {_CLEAN_CONDITIONS},
rx AS ({CLEAN_PRESCRIPTIONS}),
a AS (SELECT rx.*, drug_class FROM rx JOIN drugs USING (drug_id) WHERE {AS_OF_SQL} BETWEEN start_date AND end_date AND drug_class IS NOT NULL),
bad(drug_class, condition_name) AS (VALUES
  ('Statin', 'chronic_liver_disease'), ('SSRI', 'chronic_liver_disease'), ('Anticoagulant', 'chronic_liver_disease'),
  ('Antibiotic', 'chronic_liver_disease'), ('NSAID', 'chronic_kidney_disease'), ('Antidiabetic', 'chronic_kidney_disease'),
  ('Antihistamine', 'chronic_kidney_disease'), ('Antidiabetic', 'heart_failure'), ('Beta-Blocker', 'asthma'), ('Beta-Blocker', 'copd')),
pairs(a, b) AS (VALUES ('Anticoagulant', 'NSAID'), ('Anticoagulant', 'SSRI'), ('Anticoagulant', 'Antibiotic'), ('NSAID', 'SSRI'), ('NSAID', 'ACE Inhibitor')),
both_ways AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs)
SELECT rx_id, patient_id, drug_id, 'dose' AS finding, drug_class AS detail FROM a JOIN drug_classes USING (drug_class)
WHERE dosage_mg * CASE WHEN drug_class NOT IN ('Statin', 'SSRI', 'NSAID', 'ACE Inhibitor', 'Antidiabetic') THEN 1
                       WHEN frequency = 'twice_daily' THEN 2 WHEN frequency = 'three_times_daily' THEN 3 ELSE 1 END > dose_max
UNION SELECT rx_id, patient_id, drug_id, 'contraindication', condition_name FROM a JOIN bad USING (drug_class) JOIN cc USING (patient_id, condition_name)
UNION SELECT a.rx_id, a.patient_id, a.drug_id, 'interaction', o.drug_class FROM a JOIN a o ON o.patient_id = a.patient_id
      JOIN both_ways w ON w.a = a.drug_class AND w.b = o.drug_class
UNION SELECT a.rx_id, a.patient_id, a.drug_id, 'duplicate', a.drug_class FROM a JOIN a o ON o.patient_id = a.patient_id
      AND o.drug_class = a.drug_class AND o.rx_id <> a.rx_id"""

CHECK_LABEL_RATES = f"""
WITH {CLEAN_EVENTS},
rx AS ({CLEAN_PRESCRIPTIONS}),
t AS (SELECT doc_id, drug_id, text, unnest(event_types) AS event_type FROM safety_documents JOIN drugs USING (drug_id) JOIN drug_classes USING (drug_class)
      WHERE doc_type = 'drug_label'),
l AS (SELECT DISTINCT doc_id, drug_id, event_type, try_cast(regexp_extract(text, '(?i)(?:^|[^\\p{{L}}\\p{{Nd}}])'
             || replace(event_type, '_', '[^\\p{{L}}\\p{{Nd}}]+') || '\\s*\\(([0-9]+(?:[.][0-9]+)?)%\\)', 1) AS DOUBLE) AS stated_pct FROM t),
f AS (SELECT drug_id, patient_id, min(start_date) AS since FROM rx GROUP BY ALL),
n AS (SELECT drug_id, count(DISTINCT patient_id) AS n FROM f GROUP BY ALL),
h AS (SELECT drug_id, event_type, count(DISTINCT patient_id) AS h FROM ae JOIN f USING (drug_id, patient_id) WHERE event_date >= since GROUP BY ALL)
SELECT doc_id, drug_id, event_type, stated_pct, coalesce(n, 0) AS treated_patients, coalesce(h, 0) AS affected_patients,
       CASE WHEN n > 0 THEN 100 * coalesce(h, 0) / n END AS observed_pct, coalesce(100 * coalesce(h, 0) / n > stated_pct, false) AS above_label
FROM l LEFT JOIN n USING (drug_id) LEFT JOIN h USING (drug_id, event_type) WHERE stated_pct IS NOT NULL"""

AUDIT_EVENT_DEMOGRAPHICS = f"""
WITH {CLEAN_EVENTS},
h AS ({SCD2_HISTORY})
SELECT event_id, ae.patient_id, event_date, v.age, v.gender, v.weight_kg, v.country,
       CASE WHEN v.patient_id IS NULL THEN 'unknown' WHEN c.patient_id IS NULL THEN 'removed'
            WHEN (v.age, v.gender, v.weight_kg, v.country) IS DISTINCT FROM (c.age, c.gender, c.weight_kg, c.country) THEN 'changed'
            ELSE 'unchanged' END AS status
FROM ae LEFT JOIN h v ON v.patient_id = ae.patient_id AND v.valid_from <= event_date::TIMESTAMPTZ
                     AND (v.valid_to IS NULL OR event_date::TIMESTAMPTZ < v.valid_to)
LEFT JOIN h c ON c.patient_id = ae.patient_id AND c.is_current"""

# One row per event that a study of risk factors reads, with its answers.
RISK_EVENTS = f"""
WITH {_INPUTS}, {_CLEAN_PATIENTS}, {_CLEAN_CONDITIONS},
ill AS (SELECT event_id, condition_name FROM ae JOIN cc USING (patient_id) WHERE diagnosis_date <= event_date),
co AS (SELECT event_id, drug_class FROM ae JOIN rx ON rx.patient_id = ae.patient_id AND rx.drug_id <> ae.drug_id
       AND event_date BETWEEN start_date AND end_date JOIN drugs ON drugs.drug_id = rx.drug_id)
SELECT drug_class, age >= 65 AS age_65_plus, gender = 'M' AS male,
       event_id IN (SELECT event_id FROM ill WHERE condition_name = 'chronic_liver_disease') AS chronic_liver_disease,
       event_id IN (SELECT event_id FROM ill WHERE condition_name = 'chronic_kidney_disease') AS chronic_kidney_disease,
       event_id IN (SELECT event_id FROM co WHERE drug_class = 'NSAID') AS with_nsaid,
       event_id IN (SELECT event_id FROM co WHERE drug_class = 'Anticoagulant') AS with_anticoagulant,
       severity IN ('severe', 'life-threatening') AS serious
FROM ae JOIN drugs USING (drug_id) JOIN cp USING (patient_id) WHERE age IS NOT NULL AND gender IS NOT NULL AND drug_class IS NOT NULL"""

REVIEW_SQL = {"correct_observations": CORRECT_OBSERVATIONS, "assess_causality": ASSESS_CAUSALITY,
              "find_unreported_reactions": FIND_UNREPORTED_REACTIONS, "review_prescriptions": REVIEW_PRESCRIPTIONS,
              "check_label_rates": CHECK_LABEL_RATES, "audit_event_demographics": AUDIT_EVENT_DEMOGRAPHICS}
