"""Independent SQL (DuckDB dialect) stating what each report returns.

Each constant is a complete query over the raw tables registered as views
under their own names.  Tests run them in DuckDB and compare the results
with the Spark jobs; they are a second, independent statement of the rules,
written without the Spark operators.
"""

AS_OF_SQL = "DATE '2026-03-15'"

# Cleaned adverse events: rule checks, then the earliest received report per event_id.
CLEAN_EVENTS = f"""
tagged AS (
  SELECT *, lower(trim(severity)) AS sev, trim(event_type) AS et,
         CASE WHEN regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS d
  FROM adverse_events),
valid AS (
  SELECT * FROM tagged
  WHERE sev IS NOT NULL AND sev <> '' AND et IS NOT NULL AND et <> ''
    AND d IS NOT NULL AND d <= {AS_OF_SQL} AND days_to_onset >= 0),
ae AS (
  SELECT event_id, patient_id, drug_id, drug_name, d AS event_date, et AS event_type,
         sev AS severity, outcome, reporter_type, days_to_onset, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, patient_id, drug_id,
               et, sev, outcome, reporter_type, days_to_onset) AS rn FROM valid)
  WHERE rn = 1)"""

# Exact half-away-from-zero rounding of scale * n / d to k decimals, for n, d >= 0.
def _ratio(n: str, d: str, k: int, scale: int = 1) -> str:
    unit = 10 ** k
    return (f"CASE WHEN ({d}) <> 0 THEN CAST(((2 * {scale * unit} * CAST({n} AS HUGEINT) + ({d})) "
            f"// (2 * CAST({d} AS HUGEINT))) AS DOUBLE) / {unit} END")


SERIOUS = "severity IN ('severe', 'life-threatening')"

TOP_SERIOUS_RATE_DRUGS = f"""
WITH {CLEAN_EVENTS},
per AS (SELECT d.drug_name, d.drug_class,
               CAST(count(*) FILTER (WHERE {SERIOUS}) AS BIGINT) AS serious_event_count,
               CAST(count(*) AS BIGINT) AS total_event_count
        FROM ae JOIN drugs d USING (drug_id) GROUP BY d.drug_name, d.drug_class)
SELECT drug_name, drug_class, serious_event_count, total_event_count,
       {_ratio('serious_event_count', 'total_event_count', 2, 100)} AS serious_event_rate_pct
FROM per ORDER BY serious_event_rate_pct DESC, drug_name ASC LIMIT 10"""

DRUG_SAFETY_SUMMARY = f"""
WITH {CLEAN_EVENTS},
s AS (SELECT drug_name, event_type, severity, CAST(count(*) AS BIGINT) AS event_count,
             CAST(count(*) FILTER (WHERE outcome = 'fatal') AS BIGINT) AS fatal_count,
             CAST(sum(days_to_onset) AS BIGINT) AS onset_days_sum
      FROM ae GROUP BY ALL)
SELECT *, {_ratio('onset_days_sum', 'event_count', 1)} AS avg_days_to_onset FROM s"""

DRUG_MEASURES = f"""
WITH {CLEAN_EVENTS},
s AS (SELECT drug_name, CAST(count(*) AS BIGINT) AS total_events,
             CAST(count(*) FILTER (WHERE {SERIOUS}) AS BIGINT) AS serious_event_count,
             sum(days_to_onset) AS onset, count(*) FILTER (WHERE outcome = 'fatal') AS fatal
      FROM ae GROUP BY drug_name)
SELECT drug_name, total_events, serious_event_count,
       {_ratio('onset', 'total_events', 1)} AS avg_days_to_onset,
       {_ratio('fatal', 'total_events', 2, 100)} AS fatal_rate_pct
FROM s"""

MONTHLY_TREND = f"""
WITH {CLEAN_EVENTS}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, CAST(count(*) AS BIGINT) AS event_count
FROM ae WHERE drug_name = 'Tipraix' GROUP BY 1 ORDER BY 1"""

RECENT_TREND = f"""
WITH {CLEAN_EVENTS}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, CAST(count(*) AS BIGINT) AS event_count
FROM ae WHERE drug_name = 'Tipraix'
  AND event_date > {AS_OF_SQL} - INTERVAL 6 MONTH AND event_date <= {AS_OF_SQL}
GROUP BY 1 ORDER BY 1"""

TOP_EVENTS_FOR_CLASS = f"""
WITH {CLEAN_EVENTS}
SELECT event_type, CAST(count(*) AS BIGINT) AS event_count
FROM ae JOIN drugs d USING (drug_id) WHERE d.drug_class = 'SSRI'
GROUP BY event_type ORDER BY event_count DESC, event_type LIMIT 10"""

FATAL_BY_CLASS = f"""
WITH {CLEAN_EVENTS}
SELECT d.drug_class, CAST(count(*) AS BIGINT) AS fatal_event_count
FROM ae JOIN drugs d USING (drug_id) WHERE ae.outcome = 'fatal'
GROUP BY d.drug_class ORDER BY fatal_event_count DESC, d.drug_class"""

ONSET_BY_DRUG = f"""
WITH {CLEAN_EVENTS},
s AS (SELECT drug_name, sum(days_to_onset) AS onset, CAST(count(*) AS BIGINT) AS event_count
      FROM ae WHERE event_type = 'dizziness' GROUP BY drug_name)
SELECT drug_name, {_ratio('onset', 'event_count', 1)} AS avg_days_to_onset, event_count
FROM s ORDER BY avg_days_to_onset, drug_name"""

DRUG_SAFETY_PROFILE = f"""
WITH {CLEAN_EVENTS}
SELECT severity, outcome, CAST(count(*) AS BIGINT) AS event_count
FROM ae WHERE drug_name = 'Tipraix' GROUP BY severity, outcome ORDER BY severity, outcome"""

EVENTS_BY_DEMOGRAPHICS = f"""
WITH {CLEAN_EVENTS},
s AS (SELECT p.country, p.gender, CAST(count(*) AS BIGINT) AS event_count,
             sum(p.age) AS age_sum, count(p.age) AS aged
      FROM ae JOIN patients p USING (patient_id) WHERE p.gender IS NOT NULL GROUP BY p.country, p.gender)
SELECT country, gender, event_count, {_ratio('age_sum', 'aged', 1)} AS avg_age
FROM s ORDER BY event_count DESC, country NULLS FIRST, gender"""

EVENTS_BY_COUNTRY = f"""
WITH {CLEAN_EVENTS}
SELECT p.country, CAST(count(*) AS BIGINT) AS event_count
FROM ae JOIN patients p USING (patient_id) GROUP BY p.country
ORDER BY event_count DESC, p.country NULLS FIRST"""

SEVERITY_DISTRIBUTION = f"""
WITH {CLEAN_EVENTS}
SELECT severity, CAST(count(*) AS BIGINT) AS event_count FROM ae GROUP BY severity
ORDER BY event_count DESC, severity"""

AVG_DOSAGE_BY_CLASS = """
SELECT d.drug_class, round(avg(rx.dosage_mg), 1) AS avg_dosage_mg
FROM prescriptions rx JOIN drugs d USING (drug_id) GROUP BY d.drug_class
ORDER BY avg_dosage_mg DESC NULLS LAST, d.drug_class"""

FATAL_BY_COUNTRY = f"""
WITH {CLEAN_EVENTS}
SELECT p.country, CAST(count(*) AS BIGINT) AS fatal_event_count
FROM ae JOIN patients p USING (patient_id) WHERE ae.outcome = 'fatal' GROUP BY p.country
ORDER BY fatal_event_count DESC, p.country NULLS FIRST"""

FATAL_RATE_BY_DRUG = f"""
WITH {CLEAN_EVENTS},
s AS (SELECT drug_name, CAST(count(*) AS BIGINT) AS event_count,
             CAST(count(*) FILTER (WHERE outcome = 'fatal') AS BIGINT) AS fatal_count
      FROM ae WHERE drug_name IN (SELECT drug_name FROM drugs WHERE drug_class = 'Anticoagulant')
      GROUP BY drug_name)
SELECT drug_name, event_count, fatal_count, {_ratio('fatal_count', 'event_count', 2, 100)} AS fatal_rate_pct
FROM s ORDER BY fatal_rate_pct DESC, drug_name"""

CLASS_EVENT_RATES = f"""
WITH {CLEAN_EVENTS},
j AS (SELECT d.drug_class, ae.severity, ae.outcome FROM ae JOIN drugs d USING (drug_id)),
l AS (SELECT drug_class, 'severity' AS dimension, severity AS value FROM j
      UNION ALL SELECT drug_class, 'outcome', outcome FROM j),
c AS (SELECT drug_class, dimension, value, CAST(count(*) AS BIGINT) AS event_count FROM l GROUP BY ALL)
SELECT *, CAST(sum(event_count) OVER (PARTITION BY drug_class, dimension) AS BIGINT) AS class_events,
       event_count * 100.0::DOUBLE / sum(event_count) OVER (PARTITION BY drug_class, dimension) AS share_pct
FROM c"""

OUTCOME_BREAKDOWN = f"""
WITH {CLEAN_EVENTS},
c AS (SELECT outcome, CAST(count(*) AS BIGINT) AS event_count FROM ae GROUP BY outcome)
SELECT outcome, event_count, event_count * 100.0::DOUBLE / sum(event_count) OVER () AS share_pct
FROM c ORDER BY event_count DESC, outcome"""

REPORTER_BREAKDOWN = f"""
WITH {CLEAN_EVENTS},
c AS (SELECT reporter_type, CAST(count(*) AS BIGINT) AS event_count FROM ae GROUP BY reporter_type)
SELECT reporter_type, event_count, event_count * 100.0::DOUBLE / sum(event_count) OVER () AS share_pct
FROM c ORDER BY event_count DESC, reporter_type"""

TOP_DRUGS_BY_EVENTS = f"""
WITH {CLEAN_EVENTS}
SELECT drug_name, CAST(count(*) AS BIGINT) AS total_events FROM ae GROUP BY drug_name
ORDER BY total_events DESC, drug_name LIMIT 5"""

TOP_FATAL_EVENT_TYPES = f"""
WITH {CLEAN_EVENTS}
SELECT event_type, CAST(count(*) AS BIGINT) AS fatal_count FROM ae WHERE outcome = 'fatal'
GROUP BY event_type ORDER BY fatal_count DESC, event_type LIMIT 10"""

TOP_CONDITIONS_IN_FATAL = f"""
WITH {CLEAN_EVENTS}
SELECT c.condition_name, CAST(count(*) AS BIGINT) AS patient_count
FROM ae JOIN conditions c USING (patient_id)
WHERE ae.outcome = 'fatal' AND c.condition_name IS NOT NULL
GROUP BY c.condition_name ORDER BY patient_count DESC, c.condition_name LIMIT 5"""

SEVERITY_TREND = f"""
WITH {CLEAN_EVENTS}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month,
       CAST(count(*) FILTER (WHERE severity = 'mild') AS BIGINT) AS mild,
       CAST(count(*) FILTER (WHERE severity = 'moderate') AS BIGINT) AS moderate,
       CAST(count(*) FILTER (WHERE severity = 'severe') AS BIGINT) AS severe,
       CAST(count(*) FILTER (WHERE severity = 'life-threatening') AS BIGINT) AS life_threatening,
       CAST(count(*) FILTER (WHERE severity IN ('mild', 'moderate', 'severe', 'life-threatening')) AS BIGINT) AS total
FROM ae GROUP BY 1 ORDER BY 1"""

_SCORE = """CASE lower(trim(severity)) WHEN 'mild' THEN 1.0 WHEN 'moderate' THEN 2.0
            WHEN 'severe' THEN 3.0 ELSE 0.0 END"""

HIGH_RISK_EVENTS = f"""
SELECT * FROM (SELECT *, CAST({_SCORE} AS DOUBLE) AS risk_score FROM adverse_events) WHERE risk_score >= 2.0"""

HIGH_RISK_ANALYSIS = f"""
WITH hr AS (SELECT * FROM (SELECT *, CAST({_SCORE} AS DOUBLE) AS risk_score FROM adverse_events)
            WHERE risk_score >= 2.0)
SELECT hr.event_id, hr.patient_id, hr.drug_id, d.drug_name, d.drug_class, hr.severity, rx.rx_id,
       rx.dosage_mg, p.age, p.gender, hr.risk_score,
       CASE WHEN p.age IS NULL THEN 'UNKNOWN' WHEN p.age < 18 THEN 'PEDIATRIC'
            WHEN p.age < 65 THEN 'ADULT' ELSE 'ELDERLY' END AS age_group
FROM hr JOIN patients p ON p.patient_id = hr.patient_id
        JOIN drugs d ON d.drug_id = hr.drug_id
        JOIN prescriptions rx ON rx.patient_id = hr.patient_id AND rx.drug_id = hr.drug_id"""

RISK_SEGMENT_SUMMARY = f"""
WITH a AS ({HIGH_RISK_ANALYSIS})
SELECT drug_class, age_group, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE risk_score = 3.0) AS BIGINT) AS severe_count, avg(risk_score) AS avg_risk
FROM a GROUP BY drug_class, age_group"""

CATEGORICAL_VALUES = f"""
WITH {CLEAN_EVENTS}
SELECT DISTINCT * FROM (
  SELECT 'severity' AS column_name, severity AS value FROM ae
  UNION ALL SELECT 'outcome', outcome FROM ae
  UNION ALL SELECT 'drug_class', drug_class FROM drugs
  UNION ALL SELECT 'country', country FROM patients) WHERE value IS NOT NULL
ORDER BY column_name, value"""

SAFETY_SIGNALS = f"""
WITH {CLEAN_EVENTS},
p AS (SELECT drug_name, event_type, count(*) AS a FROM ae GROUP BY ALL),
m AS (SELECT p.*, sum(a) OVER (PARTITION BY drug_name) - a AS b,
             sum(a) OVER (PARTITION BY event_type) - a AS c, sum(a) OVER () AS n FROM p),
q AS (SELECT drug_name, event_type, CAST(a AS DOUBLE) a, CAST(b AS DOUBLE) b, CAST(c AS DOUBLE) c,
             CAST(n - a - b - c AS DOUBLE) d, CAST(n AS DOUBLE) n FROM m)
SELECT drug_name, event_type, CAST(a AS BIGINT) a, CAST(b AS BIGINT) b, CAST(c AS BIGINT) c,
       CAST(d AS BIGINT) d,
       CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
       CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) <> 0
            THEN n * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi_square,
       coalesce(a >= 3 AND (a / (a + b)) / (c / (c + d)) >= 2
                AND n * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)) >= 4
                AND c > 0, false) AS is_signal
FROM q"""

SIGNAL_TREND = f"""
WITH {CLEAN_EVENTS},
p AS (SELECT CAST(date_trunc('quarter', event_date) AS DATE) AS quarter, drug_name, event_type, count(*) AS a
      FROM ae GROUP BY ALL),
m AS (SELECT p.*, sum(a) OVER (PARTITION BY quarter, drug_name) - a AS b,
             sum(a) OVER (PARTITION BY quarter, event_type) - a AS c, sum(a) OVER (PARTITION BY quarter) AS n FROM p),
q AS (SELECT quarter, drug_name, event_type, CAST(a AS DOUBLE) a, CAST(b AS DOUBLE) b, CAST(c AS DOUBLE) c,
             CAST(n - a - b - c AS DOUBLE) d, CAST(n AS DOUBLE) n FROM m),
s AS (SELECT quarter, drug_name, event_type, CAST(a AS BIGINT) a, CAST(b AS BIGINT) b, CAST(c AS BIGINT) c,
             CAST(d AS BIGINT) d,
             CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
             CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) <> 0
                  THEN n * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi_square,
             coalesce(a >= 3 AND (a / (a + b)) / (c / (c + d)) >= 2
                      AND n * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)) >= 4
                      AND c > 0, false) AS is_signal
      FROM q)
SELECT *, coalesce(quarter = min(CASE WHEN is_signal THEN quarter END) OVER (PARTITION BY drug_name, event_type),
                   false) AS new_signal
FROM s"""

EVENT_RATE_PER_PRESCRIPTION = f"""
WITH {CLEAN_EVENTS},
rxv AS (SELECT *, row_number() OVER () AS pos FROM prescriptions),
rxc AS (SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
                  CASE WHEN regexp_full_match(end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e FROM rxv),
rx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rx_id ORDER BY pos) AS rn FROM rxc
                      WHERE dosage_mg > 0 AND s IS NOT NULL AND e IS NOT NULL AND e >= s) WHERE rn = 1),
ev AS (SELECT drug_id, count(*) AS n FROM ae GROUP BY drug_id),
rc AS (SELECT drug_id, count(*) AS n FROM rx GROUP BY drug_id),
b AS (SELECT d.drug_id, d.drug_name, CAST(coalesce(ev.n, 0) AS BIGINT) AS event_count,
             CAST(coalesce(rc.n, 0) AS BIGINT) AS rx_count,
             CASE WHEN coalesce(rc.n, 0) > 0 THEN coalesce(ev.n, 0) / rc.n END AS events_per_rx
      FROM drugs d LEFT JOIN ev USING (drug_id) LEFT JOIN rc USING (drug_id))
SELECT *, coalesce(events_per_rx > (SELECT median(events_per_rx) FROM b)
                   AND event_count > (SELECT median(event_count) FROM b), false) AS high_rate_high_volume
FROM b"""

TOP_DRUGS_BY_EVENT_RATE = f"""
WITH r AS ({EVENT_RATE_PER_PRESCRIPTION})
SELECT drug_name, event_count, rx_count, events_per_rx FROM r WHERE events_per_rx IS NOT NULL
ORDER BY events_per_rx DESC, drug_name LIMIT 10"""

_CLEAN_PATIENTS = f"""
cp AS (SELECT patient_id, age,
         CASE lower(trim(gender)) WHEN 'm' THEN 'M' WHEN 'male' THEN 'M' WHEN 'f' THEN 'F'
              WHEN 'female' THEN 'F' END AS gender,
         CASE WHEN weight_kg > 0 THEN weight_kg END AS weight_kg,
         CASE replace(lower(trim(country)), ' ', '_')
              WHEN 'us' THEN 'US' WHEN 'united_states' THEN 'US' WHEN 'uk' THEN 'UK'
              WHEN 'united_kingdom' THEN 'UK' WHEN 'germany' THEN 'Germany' WHEN 'france' THEN 'France'
              WHEN 'japan' THEN 'Japan' WHEN 'india' THEN 'India' WHEN 'brazil' THEN 'Brazil'
              WHEN 'canada' THEN 'Canada' WHEN 'australia' THEN 'Australia'
              WHEN 'south_korea' THEN 'South_Korea' END AS country,
         CASE WHEN regexp_full_match(enrollment_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND CAST(try_strptime(enrollment_date, '%Y-%m-%d') AS DATE) <= {AS_OF_SQL}
              THEN CAST(try_strptime(enrollment_date, '%Y-%m-%d') AS DATE) END AS enrollment_date
       FROM patients)"""

SIGNAL_BY_COUNTRY = f"""
WITH {CLEAN_EVENTS}, {_CLEAN_PATIENTS},
p AS (SELECT cp.country, ae.drug_name, ae.event_type, count(*) AS a FROM ae JOIN cp USING (patient_id) GROUP BY ALL),
m AS (SELECT p.*, sum(a) OVER (PARTITION BY country, drug_name) - a AS b,
             sum(a) OVER (PARTITION BY country, event_type) - a AS c, sum(a) OVER (PARTITION BY country) AS n FROM p),
q AS (SELECT country, drug_name, event_type, CAST(a AS DOUBLE) a, CAST(b AS DOUBLE) b, CAST(c AS DOUBLE) c,
             CAST(n - a - b - c AS DOUBLE) d, CAST(n AS DOUBLE) n FROM m)
SELECT country, drug_name, event_type, CAST(a AS BIGINT) a, CAST(b AS BIGINT) b, CAST(c AS BIGINT) c,
       CAST(d AS BIGINT) d,
       CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
       CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) <> 0
            THEN n * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi_square,
       coalesce(a >= 3 AND (a / (a + b)) / (c / (c + d)) >= 2
                AND n * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)) >= 4
                AND c > 0, false) AS is_signal
FROM q"""

DEMOGRAPHIC_RISK = f"""
WITH {CLEAN_EVENTS}, {_CLEAN_PATIENTS},
j AS (SELECT ae.severity IN ('severe', 'life-threatening') AS serious,
             CASE WHEN cp.age IS NULL THEN '65+' WHEN cp.age < 30 THEN 'Under 30' WHEN cp.age < 50 THEN '30-49'
                  WHEN cp.age < 65 THEN '50-64' ELSE '65+' END AS age_band,
             CASE WHEN cp.weight_kg IS NULL THEN 'unknown' WHEN cp.weight_kg < 60 THEN '<60'
                  WHEN cp.weight_kg < 80 THEN '60-79' WHEN cp.weight_kg < 100 THEN '80-99' ELSE '100+' END AS weight_band,
             coalesce(cp.gender, 'unknown') AS gender
      FROM ae JOIN cp USING (patient_id)),
l AS (SELECT 'age_band' AS dimension, age_band AS band, serious FROM j
      UNION ALL SELECT 'weight_band', weight_band, serious FROM j
      UNION ALL SELECT 'gender', gender, serious FROM j)
SELECT dimension, band, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(*) FILTER (WHERE serious) AS BIGINT) AS serious_count,
       count(*) FILTER (WHERE serious) * 100.0::DOUBLE / count(*) AS serious_rate_pct
FROM l GROUP BY dimension, band"""

SEVERITY_CORRELATION = f"""
WITH {CLEAN_EVENTS}, {_CLEAN_PATIENTS},
j AS (SELECT CASE ae.severity WHEN 'mild' THEN 1 WHEN 'moderate' THEN 2 WHEN 'severe' THEN 3
                  WHEN 'life-threatening' THEN 4 END AS y,
             cp.age, cp.weight_kg, CASE cp.gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS gender_male
      FROM ae JOIN cp USING (patient_id)),
l AS (SELECT 'age' AS feature, CAST(age AS DOUBLE) AS x, y FROM j
      UNION ALL SELECT 'weight_kg', weight_kg, y FROM j
      UNION ALL SELECT 'gender_male', gender_male, y FROM j)
SELECT feature, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson_r
FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY feature"""

_CLEAN_CONDITIONS = f"""
cv AS (SELECT *, row_number() OVER () AS pos FROM conditions),
cc0 AS (SELECT condition_id, patient_id,
               regexp_replace(lower(trim(condition_name)), '[^a-z0-9]+', '_', 'g') AS condition_name,
               CASE WHEN regexp_full_match(diagnosis_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN CAST(try_strptime(diagnosis_date, '%Y-%m-%d') AS DATE) END AS diagnosis_date, pos
        FROM cv),
cc AS (SELECT condition_id, patient_id, condition_name, diagnosis_date FROM (
         SELECT *, row_number() OVER (PARTITION BY condition_id ORDER BY pos) AS rn FROM cc0
         WHERE condition_name IS NOT NULL AND condition_name <> '' AND diagnosis_date <= {AS_OF_SQL})
       WHERE rn = 1)"""

COMORBIDITY_RISK = f"""
WITH {CLEAN_EVENTS}, {_CLEAN_CONDITIONS},
pairs AS (SELECT DISTINCT ae.event_id, cc.condition_name, ae.severity IN ('severe', 'life-threatening') AS serious
          FROM ae JOIN cc ON cc.patient_id = ae.patient_id AND cc.diagnosis_date <= ae.event_date),
overall AS (SELECT count(*) FILTER (WHERE severity IN ('severe', 'life-threatening')) * 100.0::DOUBLE / count(*) AS r FROM ae),
g AS (SELECT condition_name, CAST(count(*) AS BIGINT) AS event_count,
             CAST(count(*) FILTER (WHERE serious) AS BIGINT) AS serious_count,
             count(*) FILTER (WHERE serious) * 100.0::DOUBLE / count(*) AS serious_rate_pct
      FROM pairs GROUP BY condition_name)
SELECT g.*, overall.r AS overall_rate_pct,
       CASE WHEN overall.r <> 0 THEN g.serious_rate_pct / overall.r END AS rate_ratio
FROM g, overall"""

CLEAN_ADVERSE_EVENTS = f"""
WITH {CLEAN_EVENTS}
SELECT * FROM ae"""

CLEAN_PATIENTS = f"""
WITH {_CLEAN_PATIENTS}
SELECT * FROM cp"""

CLEAN_CONDITIONS = f"""
WITH {_CLEAN_CONDITIONS}
SELECT * FROM cc"""

CLEAN_PRESCRIPTIONS = """
WITH rv AS (SELECT *, row_number() OVER () AS pos FROM prescriptions),
r0 AS (SELECT rx_id, patient_id, drug_id, drug_name,
              CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
              CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date,
              dosage_mg, frequency, pos FROM rv)
SELECT rx_id, patient_id, drug_id, drug_name, start_date, end_date, dosage_mg, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY rx_id ORDER BY pos) AS rn FROM r0
  WHERE dosage_mg > 0 AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date)
WHERE rn = 1"""

DIRTY_EVENT_AUDIT = f"""
WITH t AS (SELECT count(*) AS total_rows,
                  count(*) FILTER (WHERE severity IS NULL) AS null_severity,
                  count(*) FILTER (WHERE regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                   AND CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) > {AS_OF_SQL})
                    AS future_event_date,
                  count(*) FILTER (WHERE days_to_onset < 0) AS negative_onset
           FROM adverse_events),
l AS (SELECT 'null_severity' AS check_name, null_severity AS bad_rows, total_rows FROM t
      UNION ALL SELECT 'future_event_date', future_event_date, total_rows FROM t
      UNION ALL SELECT 'negative_onset', negative_onset, total_rows FROM t)
SELECT check_name, CAST(bad_rows AS BIGINT) AS bad_rows, CAST(total_rows AS BIGINT) AS total_rows,
       {_ratio('bad_rows', 'total_rows', 2, 100)} AS pct_bad
FROM l"""

APPLY_EXPECTATIONS = f"""
WITH j AS (
  SELECT event_id, received_at, lower(trim(severity)) AS sev, trim(event_type) AS et,
         patient_id, drug_id, outcome, reporter_type, days_to_onset,
         coalesce(lower(trim(severity)) <> '', false) AS severity_present,
         coalesce(trim(event_type) <> '', false) AS event_type_present,
         CASE WHEN regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS d,
         row_number() OVER () AS pos
  FROM adverse_events),
f AS (SELECT *, d IS NOT NULL AS valid_date, coalesce(d <= {AS_OF_SQL}, false) AS not_future,
             coalesce(days_to_onset >= 0, false) AS onset_non_negative FROM j),
p AS (SELECT *, severity_present AND event_type_present AND valid_date AND not_future
                AND onset_non_negative AS passes FROM f),
w AS (SELECT event_id, received_at AS w_at, pos AS w_pos FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, patient_id, drug_id, et, sev,
                                     outcome, reporter_type, days_to_onset, pos) AS rn
        FROM p WHERE passes) WHERE rn = 1),
judged AS (
  SELECT p.*, (w.w_pos IS NULL OR CASE WHEN passes THEN p.pos = w.w_pos
                                       ELSE p.received_at < w.w_at OR (p.received_at = w.w_at AND p.pos < w.w_pos)
                                  END) AS first_of_id
  FROM p LEFT JOIN w USING (event_id)),
k AS (SELECT count(*) FILTER (WHERE severity_present AND event_type_present AND valid_date AND not_future
                              AND onset_non_negative AND first_of_id) AS kept FROM judged),
l AS (SELECT 'severity_present' AS rule_name, count(*) FILTER (WHERE NOT severity_present) AS n FROM judged
      UNION ALL SELECT 'event_type_present', count(*) FILTER (WHERE NOT event_type_present) FROM judged
      UNION ALL SELECT 'valid_date', count(*) FILTER (WHERE NOT valid_date) FROM judged
      UNION ALL SELECT 'not_future', count(*) FILTER (WHERE NOT not_future) FROM judged
      UNION ALL SELECT 'onset_non_negative', count(*) FILTER (WHERE NOT onset_non_negative) FROM judged
      UNION ALL SELECT 'first_of_id', count(*) FILTER (WHERE NOT first_of_id) FROM judged)
SELECT rule_name, CAST(n AS BIGINT) AS failed_rows, CAST(kept AS BIGINT) AS kept_rows FROM l, k"""


def _link_sql(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS child_rows,
       CAST(count(c.v) AS BIGINT) AS child_distinct,
       CAST(count(p.v) AS BIGINT) AS parent_distinct,
       CAST(coalesce(sum(c.n) FILTER (WHERE p.v IS NULL), 0) AS BIGINT) AS orphan_rows,
       CAST(coalesce(max(c.n) FILTER (WHERE p.v IS NOT NULL), 0) AS BIGINT) AS max_children_per_parent,
       coalesce(max(p.n) <= 1, true) AS parent_unique
FROM (SELECT {ccol} AS v, count(*) AS n FROM {child} WHERE {ccol} IS NOT NULL GROUP BY 1) c
FULL JOIN (SELECT {pcol} AS v, count(*) AS n FROM {parent} WHERE {pcol} IS NOT NULL GROUP BY 1) p
  ON c.v = p.v"""


DISCOVER_RELATIONSHIPS = "\nUNION ALL".join(_link_sql(*link) for link in [
    ("adverse_events", "patient_id", "patients", "patient_id"),
    ("conditions", "patient_id", "patients", "patient_id"),
    ("prescriptions", "patient_id", "patients", "patient_id"),
    ("adverse_events", "drug_id", "drugs", "drug_id"),
    ("prescriptions", "drug_id", "drugs", "drug_id"),
    ("adverse_events", "drug_name", "drugs", "drug_name"),
    ("prescriptions", "drug_name", "drugs", "drug_name"),
])

TABLE_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error FROM {t}"
    for t in ["patients", "drugs", "adverse_events", "conditions", "prescriptions"])

REPORT_SQL = {
    "clean_adverse_events": CLEAN_ADVERSE_EVENTS,
    "clean_patients": CLEAN_PATIENTS,
    "clean_conditions": CLEAN_CONDITIONS,
    "clean_prescriptions": CLEAN_PRESCRIPTIONS,
    "dirty_event_audit": DIRTY_EVENT_AUDIT,
    "apply_expectations": APPLY_EXPECTATIONS,
    "discover_relationships": DISCOVER_RELATIONSHIPS,
    "table_counts": TABLE_COUNTS,
    "top_serious_rate_drugs": TOP_SERIOUS_RATE_DRUGS,
    "drug_safety_summary": DRUG_SAFETY_SUMMARY,
    "drug_measures": DRUG_MEASURES,
    "monthly_trend": MONTHLY_TREND,
    "recent_trend": RECENT_TREND,
    "top_events_for_class": TOP_EVENTS_FOR_CLASS,
    "fatal_by_class": FATAL_BY_CLASS,
    "onset_by_drug": ONSET_BY_DRUG,
    "drug_safety_profile": DRUG_SAFETY_PROFILE,
    "events_by_demographics": EVENTS_BY_DEMOGRAPHICS,
    "events_by_country": EVENTS_BY_COUNTRY,
    "severity_distribution": SEVERITY_DISTRIBUTION,
    "avg_dosage_by_class": AVG_DOSAGE_BY_CLASS,
    "fatal_by_country": FATAL_BY_COUNTRY,
    "fatal_rate_by_drug": FATAL_RATE_BY_DRUG,
    "class_event_rates": CLASS_EVENT_RATES,
    "outcome_breakdown": OUTCOME_BREAKDOWN,
    "reporter_breakdown": REPORTER_BREAKDOWN,
    "top_drugs_by_events": TOP_DRUGS_BY_EVENTS,
    "top_fatal_event_types": TOP_FATAL_EVENT_TYPES,
    "top_conditions_in_fatal": TOP_CONDITIONS_IN_FATAL,
    "severity_trend": SEVERITY_TREND,
    "high_risk_events": HIGH_RISK_EVENTS,
    "high_risk_analysis": HIGH_RISK_ANALYSIS,
    "risk_segment_summary": RISK_SEGMENT_SUMMARY,
    "categorical_values": CATEGORICAL_VALUES,
    "safety_signals": SAFETY_SIGNALS,
    "signal_trend": SIGNAL_TREND,
    "signal_by_country": SIGNAL_BY_COUNTRY,
    "event_rate_per_prescription": EVENT_RATE_PER_PRESCRIPTION,
    "top_drugs_by_event_rate": TOP_DRUGS_BY_EVENT_RATE,
    "demographic_risk": DEMOGRAPHIC_RISK,
    "severity_correlation": SEVERITY_CORRELATION,
    "comorbidity_risk": COMORBIDITY_RISK,
}
