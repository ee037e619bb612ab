"""Document jobs over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safetyloom.operators import documents as D
from safetyloom.operators.narratives import case_narratives
from safetyloom.plans.inputs import clean_conditions, clean_events, clean_patients, clean_prescriptions, raw, written
from safetyloom.plans.reports import safety_signals
from safetyloom.session import new_run_dir


def drug_knowledge(spark: SparkSession, root: str) -> DataFrame:
    """Expected event terms of each drug's class."""
    return D.drug_knowledge(raw(spark, root, "drugs"), raw(spark, root, "drug_classes"))


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Drugs, event terms and conditions each safety document mentions."""
    vocab = D.mention_vocabulary(raw(spark, root, "drugs"), raw(spark, root, "drug_classes"),
                                 raw(spark, root, "conditions"))
    return D.link_documents(raw(spark, root, "safety_documents"), vocab)


def signal_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Safety signals with the labels, case reports and studies that mention the reaction.

    The signals are written once, because the search for their terms reads them several times.
    """
    signals = written(spark, safety_signals(spark, root).select("drug_name", "event_type", "is_signal"), "signal_evidence")
    return D.signal_evidence(signals, raw(spark, root, "drugs"), raw(spark, root, "safety_documents"))


def extract_case_reports(spark: SparkSession, root: str) -> DataFrame:
    """Structured records of the free-text case reports, with the number of recorded events that each could describe."""
    return D.extract_case_reports(raw(spark, root, "safety_documents"), link_documents(spark, root), clean_events(spark, root),
                                  clean_patients(spark, root))


def write_case_narratives(spark: SparkSession, root: str) -> DataFrame:
    """A full case report for every serious or fatal event, from the patient's own records."""
    return case_narratives(clean_events(spark, root), clean_patients(spark, root), raw(spark, root, "drugs"), raw(spark, root, "drug_classes"),
                           clean_prescriptions(spark, root), clean_conditions(spark, root))


def match_entities(spark: SparkSession, root: str) -> DataFrame:
    """Canonical values of the raw country, gender and condition spellings."""
    return D.match_entities(raw(spark, root, "patients"), raw(spark, root, "conditions"))


def export_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every safety document as a text file; the written manifest is returned."""
    out = (out or f"{new_run_dir(spark, 'export_documents')}/documents").rstrip("/")
    manifest = D.export_documents(raw(spark, root, "safety_documents"), out)
    manifest.write.mode("overwrite").parquet(f"{out}_manifest")
    return spark.read.parquet(f"{out}_manifest")


def document_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the documents, then count the text files and their size per folder."""
    out = (out or f"{new_run_dir(spark, 'document_inventory')}/documents").rstrip("/")
    export_documents(spark, root, out)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.txt")
             .option("recursiveFileLookup", "true").load(out).select("path", "length"))
    return D.document_inventory(files)
