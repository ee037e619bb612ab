"""Generation jobs: synthetic drug-safety tables and documents, sized from the tables under ``root``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safetyloom.operators import generate as G
from safetyloom.plans.inputs import raw
from safetyloom.session import new_run_dir
from safetyloom.sources.writer import write_parquet

# Rows per patient of the other tables (the proportions of the original workload).
EVENTS_PER_PATIENT, CONDITIONS_PER_PATIENT, PRESCRIPTIONS_PER_PATIENT = 5.0, 1.6, 3.0

SUMMARY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
                               T.StructField("path", T.StringType())])


def write_safety_tables(spark: SparkSession, root: str, out: str, n_patients: int | None, n_drugs: int | None, seed: int) -> dict[str, str]:
    """Generate all tables and write them below ``out``; their paths by name."""
    classes = raw(spark, root, "drug_classes")
    n = n_patients if n_patients is not None else raw(spark, root, "patients").count()
    write_parquet(G.drugs(spark, n_drugs if n_drugs is not None else raw(spark, root, "drugs").count(), classes, seed), f"{out}/drugs.parquet")
    drugs = spark.read.parquet(f"{out}/drugs.parquet")
    tables = {
        "drug_classes": classes,
        "patients": G.patients(spark, n, seed),
        "adverse_events": G.adverse_events(spark, int(n * EVENTS_PER_PATIENT), n, drugs, classes, seed),
        "conditions": G.conditions(spark, int(n * CONDITIONS_PER_PATIENT), n, seed),
        "prescriptions": G.prescriptions(spark, int(n * PRESCRIPTIONS_PER_PATIENT), n, drugs, classes, seed),
    }
    for name, df in tables.items():
        write_parquet(df, f"{out}/{name}.parquet")
    return {name: f"{out}/{name}.parquet" for name in ("drugs", *tables)}


def generate_safety_tables(spark: SparkSession, root: str, n_patients: int | None = None, seed: int = 42,
                           out: str | None = None, n_drugs: int | None = None) -> DataFrame:
    """Generate and write patients, drugs, adverse events, conditions and prescriptions; report their sizes.

    Without ``n_patients`` and ``n_drugs`` the sizes follow the tables under ``root``.
    """
    out = (out or new_run_dir(spark, "generate_safety_tables")).rstrip("/")
    paths = write_safety_tables(spark, root, out, n_patients, n_drugs, seed)
    return spark.createDataFrame([(name, spark.read.parquet(path).count(), path) for name, path in paths.items()], SUMMARY_SCHEMA)


def verify_generated_data(spark: SparkSession, root: str, n_drugs: int = 500, n_patients: int | None = None, seed: int = 42,
                          out: str | None = None) -> DataFrame:
    """Generate and write the safety tables, then compare the shares of their values with the intended ones."""
    out = (out or new_run_dir(spark, "verify_generated_data")).rstrip("/")
    paths, classes = write_safety_tables(spark, root, out, n_patients, n_drugs, seed), raw(spark, root, "drug_classes")
    checked = [G.observed_shares(spark.read.parquet(paths[name]), name, classes)
               for name in ("adverse_events", "prescriptions", "patients", "drugs")]
    return reduce(DataFrame.unionByName, checked)


def generate_documents(spark: SparkSession, root: str, case_reports: int | None = None, abstracts: int | None = None,
                       seed: int = 42) -> DataFrame:
    """Generate drug labels, case reports and abstracts.

    Without explicit counts, as many case reports and abstracts as the
    document table under ``root`` holds.
    """
    if case_reports is None or abstracts is None:
        have = {r["doc_type"]: r["n"] for r in raw(spark, root, "safety_documents").groupBy("doc_type")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
        case_reports = have.get("case_report", 0) if case_reports is None else case_reports
        abstracts = have.get("literature", 0) if abstracts is None else abstracts
    return G.documents(spark, raw(spark, root, "drugs"), raw(spark, root, "drug_classes"), case_reports, abstracts,
                       seed)
