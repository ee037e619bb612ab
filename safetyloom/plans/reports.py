"""Report jobs over the raw tables under ``root``.

Reports read cleaned events; patients, conditions and prescriptions are read
raw or cleaned as each report's definition states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safetyloom import AS_OF
from safetyloom.operators import reports as R
from safetyloom.operators import signals as SG
from safetyloom.plans.inputs import clean_conditions, clean_events, clean_patients, clean_prescriptions, raw

DEFAULT_DRUG = "Tipraix"


def top_serious_rate_drugs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten drugs with the highest share of serious adverse events."""
    return R.top_serious_rate_drugs(clean_events(spark, root), raw(spark, root, "drugs"), k)


def drug_measures(spark: SparkSession, root: str) -> DataFrame:
    """Total events, serious events, mean onset and fatal rate per drug."""
    return R.drug_measures(clean_events(spark, root))


def monthly_trend(spark: SparkSession, root: str, drug_name: str = DEFAULT_DRUG) -> DataFrame:
    """Monthly event counts of one drug."""
    return R.monthly_trend(clean_events(spark, root), drug_name)


def recent_trend(spark: SparkSession, root: str, drug_name: str = DEFAULT_DRUG, as_of: str = AS_OF,
                 months: int = 6) -> DataFrame:
    """Monthly event counts of one drug over the months before ``as_of``."""
    return R.recent_trend(clean_events(spark, root), drug_name, as_of, months)


def top_events_for_class(spark: SparkSession, root: str, drug_class: str = "SSRI", k: int = 10) -> DataFrame:
    """Most frequent event types of one drug class."""
    return R.top_events_for_class(clean_events(spark, root), raw(spark, root, "drugs"), drug_class, k)


def fatal_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Fatal events per drug class."""
    return R.fatal_by_class(clean_events(spark, root), raw(spark, root, "drugs"))


def onset_by_drug(spark: SparkSession, root: str, event_type: str = "dizziness") -> DataFrame:
    """Mean days to onset of one event type per drug."""
    return R.onset_by_drug(clean_events(spark, root), event_type)


def drug_safety_profile(spark: SparkSession, root: str, drug_name: str = DEFAULT_DRUG) -> DataFrame:
    """Counts of one drug by severity and outcome."""
    return R.drug_safety_profile(clean_events(spark, root), drug_name)


def events_by_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Events by country and gender with mean age per event."""
    return R.events_by_demographics(clean_events(spark, root), raw(spark, root, "patients"))


def events_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Events per patient country."""
    return R.events_by_country(clean_events(spark, root), raw(spark, root, "patients"))


def severity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Events per severity level."""
    return R.severity_distribution(clean_events(spark, root))


def avg_dosage_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Mean dose per drug class over raw prescriptions."""
    return R.avg_dosage_by_class(raw(spark, root, "prescriptions"), raw(spark, root, "drugs"))


def fatal_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Fatal events per patient country."""
    return R.fatal_by_country(clean_events(spark, root), raw(spark, root, "patients"))


def fatal_rate_by_drug(spark: SparkSession, root: str, drug_class: str = "Anticoagulant") -> DataFrame:
    """Fatal rate per drug of one class, from the safety summary."""
    summary = R.drug_safety_summary(clean_events(spark, root))
    return R.fatal_rate_by_drug(summary, raw(spark, root, "drugs"), drug_class)


def class_event_rates(spark: SparkSession, root: str) -> DataFrame:
    """Within-class shares by severity and by outcome."""
    return R.class_event_rates(clean_events(spark, root), raw(spark, root, "drugs"))


def outcome_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Count and share per outcome."""
    return R.outcome_breakdown(clean_events(spark, root))


def reporter_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Count and share per reporter type."""
    return R.reporter_breakdown(clean_events(spark, root))


def top_drugs_by_events(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Drugs with the most events."""
    return R.top_drugs_by_events(clean_events(spark, root), k)


def top_fatal_event_types(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Event types with the most fatal outcomes."""
    return R.top_fatal_event_types(clean_events(spark, root), k)


def top_conditions_in_fatal(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Conditions most often alongside fatal events (raw conditions)."""
    return R.top_conditions_in_fatal(clean_events(spark, root), raw(spark, root, "conditions"), k)


def severity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts split by severity."""
    return R.severity_trend(clean_events(spark, root))


def high_risk_events(spark: SparkSession, root: str, min_score: float = 2.0) -> DataFrame:
    """Raw reports scoring at least ``min_score``."""
    return R.high_risk_events(raw(spark, root, "adverse_events"), min_score)


def risk_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per class and age group over the high-risk analysis."""
    return R.risk_segment_summary(raw(spark, root, "adverse_events"), raw(spark, root, "patients"),
                                  raw(spark, root, "drugs"), raw(spark, root, "prescriptions"))


def categorical_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the categorical columns."""
    return R.categorical_values(clean_events(spark, root), raw(spark, root, "drugs"),
                                raw(spark, root, "patients"))


def safety_signals(spark: SparkSession, root: str) -> DataFrame:
    """Proportional reporting ratio of every drug and event-type pair."""
    return SG.safety_signals(clean_events(spark, root))


def signal_trend(spark: SparkSession, root: str) -> DataFrame:
    """Proportional reporting ratio of every drug and event-type pair per quarter, with the quarter it first signals."""
    return SG.signal_trend(clean_events(spark, root))


def signal_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Proportional reporting ratio of every drug and event-type pair within each country of the cleaned patients."""
    return SG.signal_by_country(clean_events(spark, root), clean_patients(spark, root))


def event_rate_per_prescription(spark: SparkSession, root: str) -> DataFrame:
    """Events per cleaned prescription for each drug."""
    return SG.event_rate_per_prescription(clean_events(spark, root), clean_prescriptions(spark, root),
                                          raw(spark, root, "drugs"))


def top_drugs_by_event_rate(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Drugs with the most events per prescription."""
    return SG.top_drugs_by_event_rate(event_rate_per_prescription(spark, root), k)


def demographic_risk(spark: SparkSession, root: str) -> DataFrame:
    """Serious-event rate by age band, weight band and gender."""
    return SG.demographic_risk(clean_events(spark, root), clean_patients(spark, root))


def severity_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of age, weight and gender with severity rank."""
    return SG.severity_correlation(clean_events(spark, root), clean_patients(spark, root))


def comorbidity_risk(spark: SparkSession, root: str) -> DataFrame:
    """Serious-event rate per prior condition against the overall rate."""
    return SG.comorbidity_risk(clean_events(spark, root), clean_conditions(spark, root))
