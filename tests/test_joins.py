"""Relationship joins of the SQL surface against the same joins in DuckDB over the cleaned tables."""

from __future__ import annotations

import os

import pytest
from safetyloom.operators.reports import preview
from safetyloom.plans.report_sql import CLEAN_EVENTS
from safetyloom.plans.semantic import register_sql_surface
from tests.compare import assert_same


EVENTS_WITH_DRUGS = f"""
WITH {CLEAN_EVENTS}
SELECT ae.event_id, ae.patient_id, coalesce(d.drug_name, ae.drug_name) AS drug_name, d.drug_class, d.route
FROM ae JOIN drugs d USING (drug_id)"""

SUMMARY_WITH_DRUGS = f"""
WITH {CLEAN_EVENTS},
s AS (SELECT drug_name, event_type, severity, count(*) AS event_count FROM ae GROUP BY ALL),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drug_name ORDER BY drug_id, generic_name,
                             manufacturer, drug_class, route, approved_date) AS rn
                     FROM drugs WHERE drug_name IS NOT NULL) WHERE rn = 1)
SELECT s.drug_name, s.event_type, s.severity, s.event_count, d.drug_id, d.drug_class
FROM s JOIN d USING (drug_name)"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_relationship_views_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    register_sql_surface(spark, root)
    ewd = spark.table("events_with_drugs").select("event_id", "patient_id", "drug_name", "drug_class", "route")
    assert_same(ewd, root, EVENTS_WITH_DRUGS)
    swd = spark.table("summary_with_drugs").select("drug_name", "event_type", "severity", "event_count",
                                                   "drug_id", "drug_class")
    assert_same(swd, root, SUMMARY_WITH_DRUGS)


def test_preview_orders_before_limiting(spark):
    df = spark.range(100).selectExpr("(id * 37) % 100 AS v")
    assert [r["v"] for r in preview(df, 3, ["v"]).collect()] == [0, 1, 2]
    assert preview(df, 5).count() == 5
