"""Each report job against its independent SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from safetyloom.plans import marts, reports
from safetyloom.plans.report_sql import REPORT_SQL
from tests.compare import assert_same

JOBS = {
    "top_serious_rate_drugs": reports.top_serious_rate_drugs,
    "drug_measures": reports.drug_measures,
    "monthly_trend": reports.monthly_trend,
    "recent_trend": reports.recent_trend,
    "top_events_for_class": reports.top_events_for_class,
    "fatal_by_class": reports.fatal_by_class,
    "onset_by_drug": reports.onset_by_drug,
    "drug_safety_profile": reports.drug_safety_profile,
    "events_by_demographics": reports.events_by_demographics,
    "events_by_country": reports.events_by_country,
    "severity_distribution": reports.severity_distribution,
    "avg_dosage_by_class": reports.avg_dosage_by_class,
    "fatal_by_country": reports.fatal_by_country,
    "fatal_rate_by_drug": reports.fatal_rate_by_drug,
    "class_event_rates": reports.class_event_rates,
    "outcome_breakdown": reports.outcome_breakdown,
    "reporter_breakdown": reports.reporter_breakdown,
    "top_drugs_by_events": reports.top_drugs_by_events,
    "top_fatal_event_types": reports.top_fatal_event_types,
    "top_conditions_in_fatal": reports.top_conditions_in_fatal,
    "severity_trend": reports.severity_trend,
    "high_risk_events": reports.high_risk_events,
    "risk_segment_summary": reports.risk_segment_summary,
    "categorical_values": reports.categorical_values,
    "safety_signals": reports.safety_signals,
    "signal_trend": reports.signal_trend,
    "signal_by_country": reports.signal_by_country,
    "event_rate_per_prescription": reports.event_rate_per_prescription,
    "top_drugs_by_event_rate": reports.top_drugs_by_event_rate,
    "demographic_risk": reports.demographic_risk,
    "severity_correlation": reports.severity_correlation,
    "comorbidity_risk": reports.comorbidity_risk,
    "drug_safety_summary": marts.drug_safety_summary,
    "high_risk_analysis": marts.high_risk_analysis,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(JOBS[name](spark, root), root, REPORT_SQL[name])


CLEANING = {
    "clean_adverse_events": marts.clean_adverse_events,
    "clean_patients": marts.clean_patients,
    "clean_conditions": marts.clean_conditions,
    "clean_prescriptions": marts.clean_prescriptions,
    "dirty_event_audit": marts.dirty_event_audit,
    "apply_expectations": marts.apply_expectations,
    "discover_relationships": marts.discover_relationships,
    "table_counts": marts.table_counts,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CLEANING))
def test_cleaning_and_audits_match_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(CLEANING[name](spark, root), root, REPORT_SQL[name])
