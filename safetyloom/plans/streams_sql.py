"""Independent SQL (DuckDB dialect) for the final tables of the streaming jobs, over the raw tables."""

from safetyloom.plans.report_sql import CLEAN_EVENTS

_SILVER = f"""
{CLEAN_EVENTS},
silver AS (SELECT ae.event_id, ae.patient_id, ae.drug_id, ae.drug_name, d.drug_class, ae.event_date,
                  ae.event_type, ae.severity, ae.outcome, ae.reporter_type, ae.days_to_onset, ae.received_at,
                  p.age, p.gender, p.country
           FROM ae LEFT JOIN patients p USING (patient_id) LEFT JOIN drugs d USING (drug_id))"""

SILVER_EVENTS = f"""
WITH {_SILVER}
SELECT * FROM silver"""

GOLD_DAILY_SEVERITY = f"""
WITH {_SILVER}
SELECT event_date, severity, CAST(count(*) AS BIGINT) AS event_count FROM silver GROUP BY ALL"""

GOLD_DAILY_DRUG_RATES = f"""
WITH {_SILVER},
rv AS (SELECT *, row_number() OVER () AS pos FROM prescriptions),
r0 AS (SELECT rx_id, drug_id,
              CASE WHEN regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
              CASE WHEN regexp_full_match(end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date,
              dosage_mg, pos FROM rv),
rx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rx_id ORDER BY pos) AS rn FROM r0
                      WHERE dosage_mg > 0 AND start_date IS NOT NULL AND end_date IS NOT NULL
                        AND end_date >= start_date) WHERE rn = 1),
c AS (SELECT event_date, drug_id, count(*) AS event_count FROM silver GROUP BY ALL),
a AS (SELECT c.event_date, c.drug_id, count(rx.rx_id) AS active_rx
      FROM c LEFT JOIN rx ON rx.drug_id = c.drug_id AND rx.start_date <= c.event_date
                          AND c.event_date <= rx.end_date
      GROUP BY ALL)
SELECT c.event_date, c.drug_id, CAST(c.event_count AS BIGINT) AS event_count,
       CAST(a.active_rx AS BIGINT) AS active_rx,
       CASE WHEN a.active_rx > 0 THEN c.event_count / a.active_rx END AS events_per_active_rx
FROM c JOIN a USING (event_date, drug_id)"""

GOLD_HIGH_RISK_PATIENTS = f"""
WITH {_SILVER}
SELECT event_date, patient_id,
       CAST(count(*) FILTER (WHERE severity IN ('severe', 'life-threatening')) AS BIGINT) AS serious_events,
       CAST(count(*) FILTER (WHERE outcome = 'fatal') AS BIGINT) AS fatal_events,
       count(*) FILTER (WHERE outcome = 'fatal') > 0 AS any_fatal
FROM silver WHERE severity IN ('severe', 'life-threatening') OR outcome = 'fatal'
GROUP BY ALL"""

# What became of the reports received on each day.
RUN_DAILY_SURVEILLANCE = f"""
WITH {_SILVER},
r AS (SELECT CAST(received_at AS DATE) AS received_day, count(*) AS received,
             count(*) FILTER (WHERE NOT coalesce(trim(severity) <> '' AND trim(event_type) <> ''
                 AND regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) <= DATE '2026-03-15'
                 AND days_to_onset >= 0, false)) AS rejected
      FROM adverse_events GROUP BY ALL),
a AS (SELECT CAST(received_at AS DATE) AS received_day, count(*) AS accepted,
             count(*) FILTER (WHERE severity IN ('severe', 'life-threatening') OR outcome = 'fatal') AS alerts
      FROM silver GROUP BY ALL)
SELECT r.received_day, received, rejected, received - rejected - coalesce(accepted, 0) AS duplicates,
       coalesce(accepted, 0) AS accepted, coalesce(alerts, 0) AS alerts
FROM r LEFT JOIN a ON r.received_day IS NOT DISTINCT FROM a.received_day"""

BLACKOUT_BACKLOG = """
WITH b AS (SELECT received_at,
                  CASE WHEN hour(received_at) >= 22 THEN CAST(received_at AS DATE) + 1
                       ELSE CAST(received_at AS DATE) END AS night
           FROM vendor_reports WHERE hour(received_at) < 6 OR hour(received_at) >= 22),
r AS (SELECT night, CAST(night AS TIMESTAMP) + INTERVAL 6 HOUR AS release_at, received_at FROM b)
SELECT night, CAST(count(*) AS BIGINT) AS backlog,
       max(epoch_us(release_at) - epoch_us(received_at)) / 60000000.0 AS longest_wait_minutes,
       max(epoch_us(release_at) - epoch_us(received_at)) / 60000000.0 > 7 * 1440 AS over_retention
FROM r GROUP BY night"""

LATE_REPORT_AUDIT = """
WITH v AS (SELECT ingest_id, vendor, received_at, payload FROM vendor_reports
           WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
f AS (SELECT vendor, received_at, payload->>'event_date' AS event_date,
             row_number() OVER (PARTITION BY payload->>'report_ref' ORDER BY received_at, ingest_id) AS rn
      FROM v WHERE payload->>'report_ref' IS NOT NULL),
d AS (SELECT vendor, CAST(date_trunc('month', CAST(received_at AS DATE)) AS DATE) AS arrival_month,
             CAST(received_at AS DATE)
               - CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS delay
      FROM f WHERE rn = 1)
SELECT vendor, arrival_month, CAST(count(*) AS BIGINT) AS reports, CAST(count(delay) AS BIGINT) AS dated_reports,
       CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS late_reports,
       CASE WHEN count(delay) > 0
            THEN CAST((2 * 10000 * count(*) FILTER (WHERE delay > 30) + count(delay)) // (2 * count(delay))
                      AS DOUBLE) / 100 END AS late_pct,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY vendor, arrival_month"""

VENDOR_DRIFT_REPORT = """
WITH m AS (SELECT vendor, CAST(date_trunc('month', CAST(received_at AS DATE)) AS DATE) AS arrival_month,
                  received_at, json_keys(payload) AS keys
           FROM vendor_reports WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
t AS (SELECT vendor, arrival_month, count(*) AS payloads FROM m GROUP BY ALL),
f AS (SELECT vendor, arrival_month, k AS field_name, count(*) AS n, min(received_at) AS first_seen_at
      FROM (SELECT vendor, arrival_month, received_at, unnest(keys) AS k FROM m)
      WHERE k NOT IN ('report_ref', 'patient_id', 'drug_id', 'event_type', 'severity', 'event_date', 'days_to_onset')
      GROUP BY ALL)
SELECT f.vendor, f.arrival_month, f.field_name, CAST(f.n AS BIGINT) AS payloads_with_field,
       CAST(t.payloads AS BIGINT) AS payloads,
       CAST((2 * 10000 * f.n + t.payloads) // (2 * t.payloads) AS DOUBLE) / 100 AS share_pct, f.first_seen_at
FROM f JOIN t USING (vendor, arrival_month)"""

STREAMS_SQL = {
}
