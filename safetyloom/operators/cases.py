"""One case for each adverse event, whoever reported it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetyloom import AS_OF
from safetyloom.functions.rules import is_fatal, severity_rank
from safetyloom.operators.cleaning import tag_adverse_events
from safetyloom.vocab import SEVERITY_LEVELS

MISSING_IDS = "patient_or_drug_missing"


def tag_vendor_reports(reports: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Parsed vendor reports with the first rule of direct reports that each fails (``failed_rule``).

    Vendors may leave out ``days_to_onset``, but not the patient or the drug.
    """
    given = reports.withColumns({"_onset": F.col("days_to_onset"), "days_to_onset": F.coalesce("days_to_onset", F.lit(0))})
    tagged = tag_adverse_events(given, as_of).withColumn("days_to_onset", F.col("_onset")).drop("_onset")
    known = F.col("patient_id").isNotNull() & F.col("drug_id").isNotNull()
    return tagged.withColumn("failed_rule", F.when(known, F.col("failed_rule")).otherwise(MISSING_IDS))


def consolidate_cases(events: DataFrame, vendor_reports: DataFrame) -> DataFrame:
    """One row per patient, drug, event type and day over cleaned ``events`` and valid ``vendor_reports``.

    Every figure is a minimum, maximum, count or set, so the order in which
    reports arrive makes no difference, and large cases are reduced before the shuffle.
    """
    keys = ["patient_id", "drug_id", F.lower("event_type").alias("event_type")]
    direct = events.select(*keys, "event_date", "severity", "received_at", F.lit("direct").alias("source"), is_fatal().alias("fatal"))
    vendors = vendor_reports.select(*keys, F.col("event_day").alias("event_date"), "severity", "received_at", F.col("vendor").alias("source"),
                                    F.lit(False).alias("fatal"))
    cases = direct.unionByName(vendors).groupBy("patient_id", "drug_id", "event_type", "event_date").agg(
        F.count("*").alias("reports"), F.array_sort(F.collect_set("source")).alias("sources"), F.min("received_at").alias("first_received_at"),
        F.max(severity_rank("severity")).alias("rank"), F.min("severity").alias("other"),
        F.coalesce(F.max("fatal"), F.lit(False)).alias("is_fatal"))
    levels = F.array(*map(F.lit, SEVERITY_LEVELS))
    return cases.select("patient_id", "drug_id", "event_type", "event_date", "reports", "sources", "first_received_at",
                        F.coalesce(F.get(levels, F.col("rank") - 1), "other").alias("severity"), "is_fatal")
