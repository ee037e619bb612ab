"""Jobs for safety officers: causality, prescriptions, labels, study measurements, risk factors and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safetyloom.operators import causality, changes, medication_review, observations, risk_factors
from safetyloom.plans.inputs import clean_conditions, clean_events, clean_patients, clean_prescriptions, raw
from safetyloom.session import new_run_dir
from safetyloom.sources.writer import write_and_read
from safetyloom.streaming.batches import BatchTables


def correct_observations(spark: SparkSession, root: str, out: str | None = None, rows_per_file: int = 2_000_000) -> DataFrame:
    """Merge late corrections into the table of study observations below ``out``; run again with the same ``out`` to merge new ones."""
    table = observations.ObservationTable(BatchTables(spark, out or new_run_dir(spark, "correct_observations")), rows_per_file)
    table.create(raw(spark, root, "observations"))
    table.correct(raw(spark, root, "observation_corrections"))
    return table.rows().select(observations.COLUMNS)


def assess_causality(spark: SparkSession, root: str) -> DataFrame:
    """How likely the drug caused each adverse event, by timing, known effects and other drugs."""
    return causality.assess_causality(clean_events(spark, root), clean_prescriptions(spark, root), raw(spark, root, "drugs"),
                                      raw(spark, root, "drug_classes"))


def find_unreported_reactions(spark: SparkSession, root: str, window_days: int = 30) -> DataFrame:
    """Abnormal study measurements that point to an adverse reaction, and whether it was reported within ``window_days``."""
    corrected = observations.merge_corrections(observations.uncorrected(raw(spark, root, "observations")),
                                               raw(spark, root, "observation_corrections"))
    return causality.unreported_reactions(corrected, clean_prescriptions(spark, root), clean_events(spark, root), raw(spark, root, "drugs"),
                                          raw(spark, root, "drug_classes"), window_days)


def review_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """Doses, contraindications, interactions and duplicates among current prescriptions that need a follow-up."""
    return medication_review.review_prescriptions(clean_prescriptions(spark, root), raw(spark, root, "drugs"), raw(spark, root, "drug_classes"),
                                                  clean_conditions(spark, root))


def check_label_rates(spark: SparkSession, root: str) -> DataFrame:
    """Reaction rates on drug labels against the rates among treated patients."""
    return medication_review.label_rates(raw(spark, root, "safety_documents"), raw(spark, root, "drugs"), raw(spark, root, "drug_classes"),
                                         clean_prescriptions(spark, root), clean_events(spark, root))


def risk_factor_study(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Odds ratios of serious events per drug class and risk factor, adjusted for each other."""
    patterns = risk_factors.risk_patterns(clean_events(spark, root), clean_patients(spark, root), raw(spark, root, "drugs"),
                                          clean_conditions(spark, root), clean_prescriptions(spark, root))
    out = (out or new_run_dir(spark, "risk_factor_study")).rstrip("/")
    return risk_factors.risk_factor_study(write_and_read(spark, patterns, f"{out}/patterns"))


def audit_event_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Every adverse event with the patient's demographics as they stood on that day."""
    return changes.audit_demographics(clean_events(spark, root), changes.scd2_history(raw(spark, root, "patient_changes")))
