"""Jobs on patients and cases: interactions, exposure studies, treated populations and consolidated cases."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from safetyloom.operators import cases, cohorts
from safetyloom.plans.inputs import clean_conditions, clean_events, clean_patients, clean_prescriptions, raw
from safetyloom.session import new_run_dir
from safetyloom.sources.writer import write_and_read
from safetyloom.streaming import vendor as V


def interaction_alerts(spark: SparkSession, root: str, pairs: Iterable[tuple[str, str]] = cohorts.INTERACTING_CLASSES) -> DataFrame:
    """Patients who take two interacting drug classes at once, with their adverse events on such days."""
    return cohorts.interaction_alerts(clean_prescriptions(spark, root), clean_events(spark, root), raw(spark, root, "drugs"), pairs)


def write_study_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """A study abstract with incidence, odds ratio and interval for each drug class and event type."""
    return cohorts.study_abstracts(clean_prescriptions(spark, root), clean_events(spark, root), raw(spark, root, "drugs"))


def treated_population_safety(spark: SparkSession, root: str) -> DataFrame:
    """Treated patients, doses, conditions and adverse events per drug class and country."""
    return cohorts.treated_population(clean_prescriptions(spark, root), clean_events(spark, root), clean_conditions(spark, root),
                                      clean_patients(spark, root), raw(spark, root, "drugs"))


def consolidate_cases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one case for each adverse event that patients or vendors reported; invalid vendor reports go to a quarantine folder."""
    out = (out or new_run_dir(spark, "consolidate_cases")).rstrip("/")
    parsed, _ = V.parse_vendor_reports(raw(spark, root, "vendor_reports"))
    tagged = write_and_read(spark, cases.tag_vendor_reports(V.first_arrivals(parsed)), f"{out}/vendor_reports")
    tagged.filter("failed_rule IS NOT NULL").write.mode("overwrite").parquet(f"{out}/vendor_quarantine")
    merged = cases.consolidate_cases(clean_events(spark, root), tagged.filter("failed_rule IS NULL"))
    return write_and_read(spark, merged, f"{out}/cases")
