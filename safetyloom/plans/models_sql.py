"""Independent SQL (DuckDB dialect) for the severity feature table, over the raw tables."""

from safetyloom.plans.report_sql import _CLEAN_CONDITIONS, _CLEAN_PATIENTS, CLEAN_EVENTS, CLEAN_PRESCRIPTIONS

SEVERITY_FEATURES = f"""
WITH {CLEAN_EVENTS}, {_CLEAN_PATIENTS}, {_CLEAN_CONDITIONS},
rx AS ({CLEAN_PRESCRIPTIONS}),
lr AS (SELECT * FROM (
         SELECT ae.event_id, r.dosage_mg, r.frequency,
                row_number() OVER (PARTITION BY ae.event_id ORDER BY r.start_date DESC, r.rx_id DESC) AS rn
         FROM ae JOIN rx r ON r.patient_id = ae.patient_id AND r.drug_id = ae.drug_id
                          AND r.start_date <= ae.event_date)
       WHERE rn = 1),
cn AS (SELECT ae.event_id, list_sort(list_distinct(list(cc.condition_name))) AS names
       FROM ae JOIN cc ON cc.patient_id = ae.patient_id AND cc.diagnosis_date <= ae.event_date
       GROUP BY ae.event_id)
SELECT ae.event_id, ae.patient_id, cp.age, cp.gender, cp.weight_kg, d.drug_class, d.route, lr.dosage_mg,
       lr.frequency, coalesce(cn.names, []::VARCHAR[]) AS conditions,
       CASE WHEN ae.severity IN ('severe', 'life-threatening') THEN 1 ELSE 0 END AS label
FROM ae LEFT JOIN cp USING (patient_id) LEFT JOIN drugs d USING (drug_id)
LEFT JOIN lr USING (event_id) LEFT JOIN cn USING (event_id)"""
