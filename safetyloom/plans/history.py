"""Jobs over the patient change feed and the physical layout of the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safetyloom.operators import changes as C
from safetyloom.operators import layout
from safetyloom.plans.inputs import raw
from safetyloom.session import new_run_dir
from safetyloom.sources.writer import register_table, write_and_read

OLD_SNAPSHOT = "2025-03-15 00:00:00"
NEW_SNAPSHOT = "2026-03-15 00:00:00"
AUDIT_AT = "2025-09-15 00:00:00"


def change_feed(spark: SparkSession, root: str, old_at: str = OLD_SNAPSHOT, new_at: str = NEW_SNAPSHOT) -> DataFrame:
    """Inserted, deleted and updated patients between two snapshot times."""
    return C.change_feed(raw(spark, root, "patient_changes"), old_at, new_at)


def merge_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the change feed onto the patient table; the merged table is written to a new folder."""
    out = out or new_run_dir(spark, "merge_changes")
    merged = C.merge_changes(raw(spark, root, "patients"), raw(spark, root, "patient_changes"))
    return write_and_read(spark, merged, f"{out}/patients_merged")


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every patient's demographics."""
    return C.scd2_history(raw(spark, root, "patient_changes"))


def patient_state_at(spark: SparkSession, root: str, at: str | None = AUDIT_AT) -> DataFrame:
    """Patient demographics valid at ``at`` (current ones when null)."""
    return C.state_at(scd2_history(spark, root), at)


def partition_skew(spark: SparkSession, root: str, column: str = "drug_id") -> DataFrame:
    """Rows per candidate partition value of the raw events and their ratio to the median."""
    return layout.partition_skew(raw(spark, root, "adverse_events"), column)


def recluster_table(spark: SparkSession, root: str, keys: tuple[str, ...] = ("drug_id", "event_date"),
                    rows_per_file: int = 2_000_000, database: str = "safety_raw") -> DataFrame:
    """Rewrite the raw events sorted by ``keys`` in files of at most ``rows_per_file`` rows.

    The new copy is written into a fresh folder; the catalog entry moves to
    it only after the write completed, so readers never see a partial table.
    """
    events = raw(spark, root, "adverse_events")
    total = events.count()
    laid_out = layout.clustered(events, list(keys), rows_per_file, total)
    path = f"{new_run_dir(spark, 'recluster_table')}/adverse_events"
    laid_out.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
    register_table(spark, database, "adverse_events_clustered", path)
    return spark.read.parquet(path)
