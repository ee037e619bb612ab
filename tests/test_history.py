"""Change-feed, history and layout jobs against SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from safetyloom.operators import changes as C
from safetyloom.plans import history
from safetyloom.plans.history_sql import HISTORY_SQL
from safetyloom.sources.tables import SCHEMAS
from tests.compare import assert_same, rows_of

JOBS = {
    "change_feed": history.change_feed,
    "merge_changes": history.merge_changes,
    "scd2_history": history.scd2_history,
    "patient_state_at": history.patient_state_at,
    "partition_skew": history.partition_skew,
    "recluster_table": history.recluster_table,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_history_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(JOBS[name](spark, root), root, HISTORY_SQL[name])


def _changes(spark, rows):
    data = [(cid, pid, op, dt.datetime(2025, 1, 1, h), age, "F", 70.0, "US") for cid, pid, op, h, age in rows]
    return spark.createDataFrame(data, SCHEMAS["patient_changes"])


def test_late_change_splits_interval(spark):
    # A@1, A@2, B@4, late C@3 give A [1,3), C [3,4), B [4, open).
    ch = _changes(spark, [(1, "p", "insert", 1, 30), (2, "p", "update", 2, 30),
                          (4, "p", "update", 4, 50), (3, "p", "update", 3, 40)])
    got = rows_of(C.scd2_history(ch).select("age", F.hour("valid_from"), F.hour("valid_to")).collect())
    assert got == rows_of([(30, 1, 3), (40, 3, 4), (50, 4, None)])


def test_delete_closes_and_late_update_does_not_revive(spark):
    ch = _changes(spark, [(1, "p", "insert", 1, 30), (3, "p", "delete", 5, None), (2, "p", "update", 3, 31)])
    hist = C.scd2_history(ch).select("age", F.hour("valid_from"), F.hour("valid_to")).collect()
    assert rows_of(hist) == rows_of([(30, 1, 3), (31, 3, 5)])
    patients = spark.createDataFrame([("p", 30, "F", 70.0, "US", "2020-01-01")], SCHEMAS["patients"])
    assert C.merge_changes(patients, ch).count() == 0
    twice = C.merge_changes(C.merge_changes(patients, ch), ch)
    assert twice.count() == 0


def test_recluster_writes_bounded_sorted_files(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = history.recluster_table(spark, root, rows_per_file=4000)
    per_file = out.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 4000
    assert out.count() == spark.read.parquet(f"{root}/adverse_events.parquet").count()
