"""Published marts: every input row is kept or quarantined, with the rule it failed."""

from __future__ import annotations

import os

import pytest

from safetyloom.operators import cleaning, reports
from safetyloom.plans import marts
from safetyloom.sources.tables import FILE_COL, ROW_COL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kept_and_quarantined_rows_make_up_the_input(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    report = {r["table_name"]: r for r in marts.refresh_safety_marts(spark, root, database="marts_test").collect()}
    for name in ("adverse_events", "conditions", "prescriptions"):
        row = report[f"{name}_cleaned"]
        assert row["quarantined_rows"] > 0
        assert row["row_count"] + row["quarantined_rows"] == spark.read.parquet(f"{root}/{name}.parquet").count()
        quarantine = spark.table(f"marts_test.{name}_quarantine")
        assert quarantine.filter("failed_rule IS NULL").count() == 0
    assert report["patients_cleaned"]["quarantined_rows"] == 0
    assert len(report) == 5


def _stored(spark, rows, columns):
    return spark.createDataFrame([(*r, "f", i) for i, r in enumerate(rows)], f"{columns}, {FILE_COL} string, {ROW_COL} long")


def test_dropped_conditions_name_their_rule(spark):
    rows = [("a", "p", "Asthma", "2020-01-01"), ("a", "p", "Asthma", "2020-01-01"), ("b", "p", None, "2020-01-01"),
            ("c", "p", "gout", "2020-13-01"), ("d", "p", "gout", "2030-01-01"), (None, "p", "gout", "2021-01-01")]
    raw = _stored(spark, rows, "condition_id string, patient_id string, condition_name string, diagnosis_date string")
    dropped = cleaning.dropped_rows(cleaning.tag_conditions(raw, "2026-03-15"), "condition_id").collect()
    assert sorted((r["condition_id"], r["failed_rule"]) for r in dropped) == [
        ("a", "duplicate_id"), ("b", "condition_name_missing"), ("c", "invalid_diagnosis_date"), ("d", "future_diagnosis_date")]
    assert {r["condition_id"] for r in cleaning.clean_conditions(raw, "2026-03-15").collect()} == {"a", None}


def test_both_sides_of_a_cleaned_table_share_one_search_for_repeated_keys(spark, scratch_dir):
    rows = [("a", "p", "Asthma", "2020-01-01"), ("a", "q", "gout", "2020-01-01"), ("a", "q", "gout", "2020-01-01"), ("b", "p", None, "2020-01-01"),
            (None, "p", "gout", "2021-01-01"), (None, "r", "gout", "2021-01-01"), ("c", None, "gout", "2021-01-01")]
    _stored(spark, rows, "condition_id string, patient_id string, condition_name string, diagnosis_date string").write.parquet(f"{scratch_dir}/raw")
    raw = spark.read.parquet(f"{scratch_dir}/raw")
    tagged = cleaning.tag_conditions(raw)
    valid = cleaning.split_valid(tagged, "condition_id")
    clean, dropped = cleaning.clean_conditions(raw, valid=valid), cleaning.dropped_rows(tagged, "condition_id", valid)
    assert {(r["condition_id"], r["patient_id"]) for r in clean.collect()} == {("a", "p"), (None, "p"), ("c", None)}
    assert sorted((r["condition_id"] or "", r["patient_id"], r["failed_rule"]) for r in dropped.collect()) == [
        ("", "r", "duplicate_id"), ("a", "q", "duplicate_id"), ("a", "q", "duplicate_id"), ("b", "p", "condition_name_missing")]
    for side in (clean, dropped):  # each reads the table itself once; repeated rows come from their own small copy
        assert side._jdf.queryExecution().sparkPlan().toString().count(f"{scratch_dir}/raw") == 1


def test_dropped_prescriptions_name_their_rule(spark):
    rows = [("a", 5.0, "2025-01-01", "2025-02-01"), ("a", 9.0, "2025-01-01", "2025-02-01"), ("b", None, "2025-01-01", "2025-02-01"),
            ("c", -1.0, "x", "2025-02-01"), ("d", 1.0, "x", "2025-02-01"), ("e", 1.0, "2025-01-01", None),
            ("f", 1.0, "2025-01-02", "2025-01-01")]
    raw = _stored(spark, rows, "rx_id string, dosage_mg double, start_date string, end_date string")
    dropped = cleaning.dropped_rows(cleaning.tag_prescriptions(raw), "rx_id").collect()
    assert sorted((r["rx_id"], r["failed_rule"]) for r in dropped) == [
        ("a", "duplicate_id"), ("b", "invalid_dosage"), ("c", "invalid_dosage"), ("d", "invalid_start_date"),
        ("e", "invalid_end_date"), ("f", "end_before_start")]


def test_risk_segments_count_each_report_once_per_prescription(spark):
    events = spark.createDataFrame([("p", "d", "severe"), ("p", "d", "moderate"), ("p", "d", "mild"), ("q", "d", "severe")],
                                   "patient_id string, drug_id string, severity string")
    patients = spark.createDataFrame([("p", 70), ("q", 30)], "patient_id string, age int")
    drugs = spark.createDataFrame([("d", "NSAID")], "drug_id string, drug_class string")
    prescriptions = spark.createDataFrame([("p", "d")] * 3, "patient_id string, drug_id string")
    rows = reports.risk_segment_summary(events, patients, drugs, prescriptions).collect()
    assert [(r["total"], r["severe_count"], r["avg_risk"]) for r in rows] == [(6, 3, 2.5)]


def test_published_tables_hold_every_source_row_and_a_broken_one_stops_no_other(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    for _ in range(2):
        made = marts.publish_safety_tables(spark, root, scratch_dir, "published_for_test", ("patients", "missing", "vendor_reports")).collect()
        assert [r["table_name"] for r in made if r["error"]] == ["missing"]
        for row in made:
            if row["error"] is None:
                source, copy = spark.read.parquet(f"{root}/{row['table_name']}.parquet"), spark.table(f"published_for_test.{row['table_name']}")
                assert (row["row_count"], row["column_count"]) == (source.count(), len(source.columns))
                assert source.exceptAll(copy).isEmpty() and copy.exceptAll(source).isEmpty()
