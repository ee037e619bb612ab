"""Independent SQL (DuckDB dialect) for the document jobs that have a fixed result."""

from safetyloom.plans.models_sql import SEVERITY_FEATURES
from safetyloom.plans.report_sql import _CLEAN_PATIENTS, CLEAN_EVENTS, CLEAN_PRESCRIPTIONS, SAFETY_SIGNALS

DRUG_KNOWLEDGE = """
SELECT d.drug_id, d.drug_name, d.drug_class, CAST(t.pos AS INTEGER) AS term_position, t.event_type,
       c.dose_min, c.dose_max
FROM drugs d
JOIN (SELECT drug_class, dose_min, dose_max, event_types FROM drug_classes) c USING (drug_class),
LATERAL (SELECT generate_subscripts(c.event_types, 1) AS pos, unnest(c.event_types) AS event_type) t"""

_COUNTRIES = "['US', 'UK', 'Germany', 'France', 'Japan', 'India', 'Brazil', 'Canada', 'Australia', 'South_Korea']"
_CONDITIONS = ("['type_2_diabetes', 'essential_hypertension', 'hyperlipidemia', 'coronary_artery_disease', "
               "'heart_failure', 'atrial_fibrillation', 'chronic_kidney_disease', 'copd', 'asthma', "
               "'major_depression', 'generalized_anxiety', 'osteoarthritis', 'rheumatoid_arthritis', "
               "'hypothyroidism', 'gerd', 'obesity', 'chronic_liver_disease', 'epilepsy', 'parkinsons_disease', "
               "'multiple_sclerosis', 'migraine', 'gout', 'osteoporosis', 'peripheral_artery_disease', "
               "'sleep_apnea', 'psoriasis', 'allergic_rhinitis', 'anemia_of_chronic_disease', "
               "'benign_prostatic_hyperplasia', 'c_difficile_history']")

MATCH_ENTITIES = f"""
WITH raw AS (SELECT DISTINCT 'country' AS column_name, country AS raw_value FROM patients WHERE country IS NOT NULL
             UNION ALL SELECT DISTINCT 'gender', gender FROM patients WHERE gender IS NOT NULL
             UNION ALL SELECT DISTINCT 'condition_name', condition_name FROM conditions
                       WHERE condition_name IS NOT NULL),
canon AS (SELECT 'country' AS column_name, unnest({_COUNTRIES}) AS value
          UNION ALL SELECT 'gender', unnest(['M', 'F'])
          UNION ALL SELECT 'condition_name', unnest({_CONDITIONS})),
alias AS (SELECT * FROM (VALUES ('country', 'united_states', 'US'), ('country', 'united_kingdom', 'UK'),
                                ('gender', 'male', 'M'), ('gender', 'female', 'F')) a(column_name, key, value)),
n AS (SELECT *, regexp_replace(lower(trim(raw_value)), '[^a-z0-9]+', '_', 'g') AS key FROM raw)
SELECT n.column_name, n.raw_value,
       coalesce(e.value, c.value, a.value) AS canonical,
       CASE WHEN e.value IS NOT NULL THEN 'exact' WHEN c.value IS NOT NULL THEN 'normalised'
            WHEN a.value IS NOT NULL THEN 'alias' ELSE 'none' END AS method
FROM n
LEFT JOIN canon e ON e.column_name = n.column_name AND e.value = n.raw_value
LEFT JOIN canon c ON c.column_name = n.column_name AND lower(c.value) = n.key
LEFT JOIN alias a ON a.column_name = n.column_name AND a.key = n.key"""

# Looks for every term in every document.
SIGNAL_EVIDENCE = f"""
WITH sg AS ({SAFETY_SIGNALS}),
docs AS (SELECT *, ' ' || trim(regexp_replace(lower(title || chr(10) || text), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) || ' ' AS t FROM safety_documents),
terms AS (SELECT DISTINCT term, ' ' || trim(regexp_replace(lower(term), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) || ' ' AS p
          FROM (SELECT drug_name AS term FROM drugs UNION ALL SELECT generic_name FROM drugs
                UNION ALL SELECT drug_name FROM sg UNION ALL SELECT event_type FROM sg)),
said AS (SELECT doc_id, doc_type, drug_id, term FROM docs JOIN terms ON trim(p) <> '' AND contains(t, p)),
names AS (SELECT drug_name, drug_name AS term FROM sg UNION SELECT drug_name, generic_name FROM drugs),
l AS (SELECT DISTINCT drug_name, term AS event_type FROM said JOIN drugs USING (drug_id) WHERE doc_type = 'drug_label'),
b AS (SELECT sg.drug_name, sg.event_type, count(DISTINCT e.doc_id) FILTER (WHERE e.doc_type = 'case_report') AS case_reports,
             count(DISTINCT e.doc_id) FILTER (WHERE e.doc_type = 'literature') AS literature
      FROM sg JOIN said e ON e.term = sg.event_type JOIN names n ON n.drug_name = sg.drug_name
      JOIN said d ON d.term = n.term AND d.doc_id = e.doc_id GROUP BY ALL)
SELECT drug_name, event_type, is_signal, l.drug_name IS NOT NULL AS on_label, coalesce(case_reports, 0) AS case_reports,
       coalesce(literature, 0) AS literature, is_signal AND l.drug_name IS NULL AS unlabelled_signal
FROM sg LEFT JOIN l USING (drug_name, event_type) LEFT JOIN b USING (drug_name, event_type)"""

_STATED = r"(?i)([0-9]+)-year-old (male|female) from ([\p{L} ]+) with a history of"

EXTRACT_CASE_REPORTS = f"""
WITH {CLEAN_EVENTS}, {_CLEAN_PATIENTS},
docs AS (SELECT *, ' ' || trim(regexp_replace(lower(title || ' ' || text), '[^a-z0-9]+', ' ', 'g')) || ' ' AS t
         FROM safety_documents WHERE doc_type = 'case_report'),
terms AS (SELECT DISTINCT kind, term, ' ' || trim(regexp_replace(lower(term), '[^a-z0-9]+', ' ', 'g')) || ' ' AS p
          FROM (SELECT 'e' AS kind, unnest(event_types) AS term FROM drug_classes UNION ALL SELECT 'c', lower(condition_name) FROM conditions)),
said AS (SELECT doc_id, list_sort(coalesce(list(DISTINCT term) FILTER (WHERE kind = 'e'), [])) AS event_types,
                list_sort(coalesce(list(DISTINCT term) FILTER (WHERE kind = 'c'), [])) AS conditions
         FROM docs JOIN terms ON trim(p) <> '' AND contains(t, p) GROUP BY ALL),
alias AS (SELECT unnest({_COUNTRIES}) AS country UNION ALL SELECT 'united_states' UNION ALL SELECT 'united_kingdom'),
f AS (SELECT doc_id, drug_id, try_cast(nullif(regexp_extract(text, '{_STATED}', 1), '') AS INTEGER) AS age,
             CASE lower(regexp_extract(text, '{_STATED}', 2)) WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END AS gender,
             regexp_replace(lower(trim(regexp_extract(text, '{_STATED}', 3))), '[^a-z0-9]+', '_', 'g') AS place,
             try_cast(nullif(regexp_extract(text, '(?i)([0-9]+(?:[.][0-9]+)?) mg', 1), '') AS DOUBLE) AS dosage_mg,
             try_cast(nullif(regexp_extract(text, '(?i)after ([0-9]+) days', 1), '') AS INTEGER) AS days_to_onset
      FROM docs),
r AS (SELECT f.*, CASE alias.country WHEN 'united_states' THEN 'US' WHEN 'united_kingdom' THEN 'UK' ELSE alias.country END AS country
      FROM f LEFT JOIN alias ON lower(alias.country) = place),
ev AS (SELECT ae.drug_id, event_type, age, gender, country FROM ae JOIN cp USING (patient_id))
SELECT doc_id, r.drug_id, r.age, r.gender, r.country, dosage_mg, days_to_onset, coalesce(event_types, []) AS event_types,
       coalesce(conditions, []) AS conditions,
       (SELECT count(*) FROM ev WHERE ev.drug_id = r.drug_id AND ev.age = r.age AND ev.gender = r.gender AND ev.country = r.country
                                      AND list_contains(said.event_types, ev.event_type)) AS matching_events
FROM r LEFT JOIN said USING (doc_id)"""

CASE_FACTS = f"""
WITH f AS ({SEVERITY_FEATURES}), {CLEAN_EVENTS},
rx AS ({CLEAN_PRESCRIPTIONS}),
co AS (SELECT event_id, list_sort(list(DISTINCT rx.drug_name)) AS names FROM ae JOIN rx ON rx.patient_id = ae.patient_id
       AND rx.drug_id <> ae.drug_id AND event_date BETWEEN start_date AND end_date GROUP BY ALL)
SELECT event_id, ae.drug_name, event_type, severity, outcome, CASE WHEN days_to_onset <= 14 THEN 'acute' ELSE 'gradual' END AS onset,
       dosage_mg, frequency, f.conditions AS medical_history, coalesce(co.names, []) AS co_medication,
       coalesce(list_contains(c.event_types, event_type), false) AS class_effect
FROM ae JOIN f USING (event_id) LEFT JOIN co USING (event_id) LEFT JOIN drugs ON drugs.drug_id = ae.drug_id
LEFT JOIN drug_classes c ON c.drug_class = drugs.drug_class
WHERE severity IN ('severe', 'life-threatening') OR outcome = 'fatal'"""

DOCUMENTS_SQL = {"drug_knowledge": DRUG_KNOWLEDGE, "match_entities": MATCH_ENTITIES, "signal_evidence": SIGNAL_EVIDENCE,
                 "extract_case_reports": EXTRACT_CASE_REPORTS}
