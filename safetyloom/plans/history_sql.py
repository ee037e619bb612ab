"""Independent SQL (DuckDB dialect) for the change-feed and layout jobs, over the raw tables."""

_ATTRS = "age, gender, weight_kg, country"


def _snapshot(name: str, at: str) -> str:
    return f"""
{name} AS (SELECT patient_id, {_ATTRS} FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM patient_changes WHERE changed_at <= TIMESTAMP '{at}')
  WHERE rn = 1 AND op <> 'delete')"""


CHANGE_FEED = f"""
WITH {_snapshot('o', '2025-03-15 00:00:00')}, {_snapshot('n', '2026-03-15 00:00:00')}
SELECT coalesce(o.patient_id, n.patient_id) AS patient_id,
       CASE WHEN o.patient_id IS NULL THEN 'insert' WHEN n.patient_id IS NULL THEN 'delete' ELSE 'update' END
         AS change_type,
       o.age AS old_age, n.age AS new_age, o.gender AS old_gender, n.gender AS new_gender,
       o.weight_kg AS old_weight_kg, n.weight_kg AS new_weight_kg, o.country AS old_country,
       n.country AS new_country
FROM o FULL JOIN n ON o.patient_id = n.patient_id
WHERE o.patient_id IS NULL OR n.patient_id IS NULL
   OR o.age IS DISTINCT FROM n.age OR o.gender IS DISTINCT FROM n.gender
   OR o.weight_kg IS DISTINCT FROM n.weight_kg OR o.country IS DISTINCT FROM n.country"""

MERGE_CHANGES = f"""
WITH last AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM patient_changes) WHERE rn = 1)
SELECT coalesce(p.patient_id, l.patient_id) AS patient_id,
       CASE WHEN l.patient_id IS NULL THEN p.age ELSE l.age END AS age,
       CASE WHEN l.patient_id IS NULL THEN p.gender ELSE l.gender END AS gender,
       CASE WHEN l.patient_id IS NULL THEN p.weight_kg ELSE l.weight_kg END AS weight_kg,
       CASE WHEN l.patient_id IS NULL THEN p.country ELSE l.country END AS country,
       p.enrollment_date
FROM patients p FULL JOIN last l ON p.patient_id = l.patient_id
WHERE l.op IS NULL OR l.op <> 'delete'"""

# The history replayed step by step: a change is kept when it differs from the
# version open at that point; the open version is tracked by a running search
# for the latest kept non-delete since the latest delete.
SCD2_HISTORY = f"""
WITH RECURSIVE c AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY changed_at, change_id) AS k
  FROM patient_changes),
walk AS (
  SELECT patient_id, k, op, changed_at, {_ATTRS},
         op <> 'delete' AS kept, op <> 'delete' AS has_open,
         age AS o_age, gender AS o_gender, weight_kg AS o_weight, country AS o_country
  FROM c WHERE k = 1
  UNION ALL
  SELECT c.patient_id, c.k, c.op, c.changed_at, c.age, c.gender, c.weight_kg, c.country,
         CASE WHEN c.op = 'delete' THEN true
              WHEN NOT w.has_open THEN true
              ELSE (c.age IS DISTINCT FROM w.o_age OR c.gender IS DISTINCT FROM w.o_gender
                    OR c.weight_kg IS DISTINCT FROM w.o_weight OR c.country IS DISTINCT FROM w.o_country) END,
         c.op <> 'delete',
         CASE WHEN c.op = 'delete' THEN NULL ELSE c.age END,
         CASE WHEN c.op = 'delete' THEN NULL ELSE c.gender END,
         CASE WHEN c.op = 'delete' THEN NULL ELSE c.weight_kg END,
         CASE WHEN c.op = 'delete' THEN NULL ELSE c.country END
  FROM walk w JOIN c ON c.patient_id = w.patient_id AND c.k = w.k + 1),
b AS (SELECT *, lead(changed_at) OVER (PARTITION BY patient_id ORDER BY k) AS valid_to
      FROM walk WHERE kept)
SELECT patient_id, {_ATTRS}, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM b WHERE op <> 'delete'"""

PATIENT_STATE_AT = f"""
WITH h AS ({SCD2_HISTORY})
SELECT patient_id, {_ATTRS}, valid_from FROM h
WHERE valid_from <= TIMESTAMP '2025-09-15 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-09-15 00:00:00' < valid_to)"""

PARTITION_SKEW = """
WITH c AS (SELECT CAST(drug_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count
           FROM adverse_events GROUP BY 1)
SELECT value, row_count, row_count / (SELECT median(row_count) FROM c) AS ratio_to_median FROM c"""

RECLUSTER_TABLE = "SELECT * FROM adverse_events"

HISTORY_SQL = {
    "change_feed": CHANGE_FEED,
    "merge_changes": MERGE_CHANGES,
    "scd2_history": SCD2_HISTORY,
    "patient_state_at": PATIENT_STATE_AT,
    "partition_skew": PARTITION_SKEW,
    "recluster_table": RECLUSTER_TABLE,
}
