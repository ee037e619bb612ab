"""Jobs that clean, summarise and publish the drug-safety tables.

Written tables go under the shared work folder (``session.work_root``).  A
job that publishes several tables writes all of them into a fresh run folder
first and switches the catalog entries only after every write succeeded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safetyloom import AS_OF
from safetyloom.operators import cleaning, quality
from safetyloom.operators import reports as R
from safetyloom.plans.inputs import clean_events, raw
from safetyloom.session import new_run_dir
from safetyloom.sources.tables import RAW_TABLES, SCHEMAS, load_table, read_table, table_path
from safetyloom.sources.writer import register_table, write_and_read, write_parquet

MART_DATABASE = "safety_marts"
RAW_DATABASE = "safety_raw"


def clean_adverse_events(spark: SparkSession, root: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Write the cleaned event table and its quarantine; return the cleaned table.

    Kept plus quarantined rows equal the input rows.
    """
    out = out or new_run_dir(spark, "clean_adverse_events")
    raw_events = read_table(spark, root, "adverse_events", with_position=True)
    clean, quarantine = cleaning.split_adverse_events(raw_events, as_of, both=True)
    write_parquet(clean, f"{out}/adverse_events_cleaned")
    write_parquet(quarantine, f"{out}/adverse_events_quarantine")
    return spark.read.parquet(f"{out}/adverse_events_cleaned")


def clean_patients(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Cleaned patients: one row per input row, codes normalised."""
    return cleaning.clean_patients(raw(spark, root, "patients"), as_of)


def clean_conditions(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Valid diagnoses, one per condition id."""
    return cleaning.clean_conditions(read_table(spark, root, "conditions", with_position=True), as_of)


def clean_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """Valid prescriptions, one per prescription id."""
    return cleaning.clean_prescriptions(read_table(spark, root, "prescriptions", with_position=True))


def drug_safety_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the summary per drug, event type and severity; return the written table."""
    out = out or new_run_dir(spark, "drug_safety_summary")
    summary = R.drug_safety_summary(clean_events(spark, root))
    return write_and_read(spark, summary, f"{out}/drug_safety_summary")


def high_risk_analysis(spark: SparkSession, root: str, min_score: float = 2.0) -> DataFrame:
    """Write the high-risk analysis table and return it; the catalog leaves the earlier one only after the write."""
    analysis = R.high_risk_analysis(raw(spark, root, "adverse_events"), raw(spark, root, "patients"),
                                    raw(spark, root, "drugs"), raw(spark, root, "prescriptions"), min_score)
    path = f"{new_run_dir(spark, 'high_risk_analysis')}/high_risk_analysis"
    written = write_and_read(spark, analysis, path)
    register_table(spark, MART_DATABASE, "high_risk_analysis", path)
    return written


def dirty_event_audit(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Three defect counts over the raw reports."""
    return quality.dirty_event_audit(raw(spark, root, "adverse_events"), as_of)


def apply_expectations(spark: SparkSession, root: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Judge every raw report, write kept and quarantined rows, return failures per rule.

    Judged rows are written once, split by status, and the counts are read
    from the written copy, so the judging runs a single time.
    """
    out = out or new_run_dir(spark, "apply_expectations")
    judged = quality.judge_expectations(read_table(spark, root, "adverse_events", with_position=True), as_of)
    status = F.when(F.size("failed_rules") == 0, "kept").otherwise("quarantined")
    write_parquet(judged.withColumn("status", status), f"{out}/judged", partition_by=["status"])
    written = spark.read.parquet(f"{out}/judged")
    return quality.expectation_counts(written)


def profile_tables(spark: SparkSession, root: str,
                   names: tuple[str, ...] = ("patients", "drugs", "adverse_events", "conditions",
                                             "prescriptions")) -> DataFrame:
    """Column profile of the raw tables."""
    return quality.profile_tables({n: raw(spark, root, n) for n in names})


def discover_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Key links between the raw tables: cardinality, containment, orphans."""
    t = {n: raw(spark, root, n) for n in ("patients", "drugs", "adverse_events", "conditions", "prescriptions")}
    links = [
        ("adverse_events.patient_id", t["adverse_events"], "patient_id", "patients.patient_id", t["patients"], "patient_id"),
        ("conditions.patient_id", t["conditions"], "patient_id", "patients.patient_id", t["patients"], "patient_id"),
        ("prescriptions.patient_id", t["prescriptions"], "patient_id", "patients.patient_id", t["patients"], "patient_id"),
        ("adverse_events.drug_id", t["adverse_events"], "drug_id", "drugs.drug_id", t["drugs"], "drug_id"),
        ("prescriptions.drug_id", t["prescriptions"], "drug_id", "drugs.drug_id", t["drugs"], "drug_id"),
        ("adverse_events.drug_name", t["adverse_events"], "drug_name", "drugs.drug_name", t["drugs"], "drug_name"),
        ("prescriptions.drug_name", t["prescriptions"], "drug_name", "drugs.drug_name", t["drugs"], "drug_name"),
    ]
    return quality.discover_relationships(links)


COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType()),
                             T.StructField("error", T.StringType())])


def table_counts(spark: SparkSession, root: str,
                 names: tuple[str, ...] = ("patients", "drugs", "adverse_events", "conditions",
                                           "prescriptions")) -> DataFrame:
    """Row count per named table; a table that cannot be read gives an error row.

    Each count is its own small job so that one broken table cannot fail the
    others; only one number per table reaches the driver.
    """
    rows = []
    for name in names:
        try:
            n = spark.read.parquet(table_path(root, name)).count()
            rows.append((name, int(n), None))
        except Exception as exc:
            rows.append((name, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, COUNT_SCHEMA)


PUBLISH_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("row_count", T.LongType()),
                               T.StructField("column_count", T.IntegerType()),
                               T.StructField("error", T.StringType())])


def publish_safety_tables(spark: SparkSession, root: str, target: str | None = None,
                          database: str = RAW_DATABASE, names: tuple[str, ...] = tuple(RAW_TABLES)) -> DataFrame:
    """Publish every raw table unchanged under ``target`` and the catalog database.

    Each source is read with its declared schema and written to a folder of this
    run.  The catalog entry moves there after the write, so readers have the
    earlier copy until then.  Counts come from the published copies.
    """
    target = f"{target.rstrip('/')}/run-{uuid.uuid4().hex[:12]}" if target else new_run_dir(spark, "published")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for name in names:
        try:
            df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
            path = f"{target}/{name}"
            write_parquet(df, path)
            register_table(spark, database, name, path)
            back = load_table(spark, database, name)
            rows.append((name, int(back.count()), len(back.columns), None))
        except Exception as exc:
            rows.append((name, None, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, PUBLISH_SCHEMA)


REFRESH_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("row_count", T.LongType()),
                               T.StructField("quarantined_rows", T.LongType())])


def refresh_safety_marts(spark: SparkSession, root: str, as_of: str = AS_OF,
                         database: str = MART_DATABASE) -> DataFrame:
    """Clean the raw tables, rebuild the summary and publish all five tables.

    Everything is written into a fresh run folder; the catalog switches to
    the new files only after all writes have succeeded, so readers never see
    a half-refreshed set.  Quarantine tables hold every dropped input row.
    """
    run = new_run_dir(spark, "refresh_safety_marts")
    events = read_table(spark, root, "adverse_events", with_position=True)
    clean, quarantine = cleaning.split_adverse_events(events, as_of, both=True)
    write_parquet(clean, f"{run}/adverse_events_cleaned")
    write_parquet(quarantine, f"{run}/adverse_events_quarantine")
    clean_written = spark.read.parquet(f"{run}/adverse_events_cleaned")
    write_parquet(R.drug_safety_summary(clean_written), f"{run}/drug_safety_summary")

    patients = raw(spark, root, "patients")
    write_parquet(cleaning.clean_patients(patients, as_of), f"{run}/patients_cleaned")

    conditions = read_table(spark, root, "conditions", with_position=True)
    tagged = cleaning.tag_conditions(conditions, as_of)
    valid = cleaning.split_valid(tagged, "condition_id")
    write_parquet(cleaning.clean_conditions(conditions, as_of, valid), f"{run}/conditions_cleaned")
    write_parquet(cleaning.dropped_rows(tagged, "condition_id", valid), f"{run}/conditions_quarantine")

    rx = read_table(spark, root, "prescriptions", with_position=True)
    tagged = cleaning.tag_prescriptions(rx)
    valid = cleaning.split_valid(tagged, "rx_id")
    write_parquet(cleaning.clean_prescriptions(rx, valid), f"{run}/prescriptions_cleaned")
    write_parquet(cleaning.dropped_rows(tagged, "rx_id", valid), f"{run}/prescriptions_quarantine")

    tables = ["adverse_events_cleaned", "patients_cleaned", "conditions_cleaned", "prescriptions_cleaned",
              "drug_safety_summary"]
    quarantines = {f"{name}_cleaned": f"{name}_quarantine" for name in ("adverse_events", "conditions", "prescriptions")}
    for name in [*tables, *quarantines.values()]:
        register_table(spark, database, name, f"{run}/{name}")
    rows = [(name, load_table(spark, database, name).count(),
             load_table(spark, database, quarantines[name]).count() if name in quarantines else 0) for name in tables]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
