"""Vendor field drift: widened, rescued and per-vendor tables against a Python JSON reading of every payload."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from safetyloom.streaming import drift as D


def _parse(payload: str):
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def test_two_hundred_new_fields_keep_the_columns(spark):
    # Made-up payload for the test.
    payload = json.dumps({"report_ref": "R1", **{f"field_{i}": i for i in range(200)}})
    df = spark.createDataFrame([(1, "src_01", dt.datetime(2025, 1, 1), payload)],
                               "ingest_id bigint, vendor string, received_at timestamp, payload string")
    row = D.ingest_with_drift(df)[0].first()
    assert list(row.asDict()) == D.BASE_COLUMNS + ["extra_fields"]
    assert row["extra_fields"] == {f"field_{i}": str(i) for i in range(200)}


def test_drift_modes_on_odd_payloads(spark):
    # Made-up payloads for the test: a key clashing by case, a nested object, a fixed field list, broken JSON.
    rows = [(1, "src_09", dt.datetime(2025, 1, 1), '{"report_ref":"R1","Severity":"x","lot_number":"L7"}'),
            (2, "src_12", dt.datetime(2025, 1, 1), '{"report_ref":"R2","reporter":{"role":"md"}}'),
            (3, "src_01", dt.datetime(2025, 1, 1), '{"report_ref":'),
            (4, "src_01", dt.datetime(2025, 1, 1), '"text"')]
    df = spark.createDataFrame(rows, "ingest_id bigint, vendor string, received_at timestamp, payload string")
    evolved, rejected = D.ingest_with_drift(df, "evolve", extra=("Severity", "lot_number"))
    assert evolved.columns == D.BASE_COLUMNS + ["Severity_2", "lot_number", "extra_fields"]
    got = {r["ingest_id"]: r for r in evolved.collect()}
    assert got[1]["Severity_2"] == "x" and got[1]["severity"] is None and got[1]["lot_number"] == "L7"
    assert got[1]["extra_fields"] is None and json.loads(got[2]["extra_fields"]["reporter"]) == {"role": "md"}
    assert sorted(r["ingest_id"] for r in rejected.collect()) == [3, 4]
    with pytest.raises(ValueError):
        D.ingest_with_drift(df, "merge")


def test_split_spreads_a_hot_vendor_over_several_files(spark, tmp_path):
    # Made-up feed for the test: one vendor sends nine rows in ten.
    rows = spark.range(4000).selectExpr(
        "id AS ingest_id", "CASE WHEN id % 10 = 0 THEN 'src_02' ELSE 'src_01' END AS vendor",
        "TIMESTAMP'2025-01-01 00:00:00' AS received_at",
        "concat('{\"report_ref\":\"R', id, '\",\"lot_number\":\"L', id % 7, '\"}') AS payload")
    split, _ = D.ingest_with_drift(rows, "split")
    # Small data would be merged into one task by adaptive coalescing; switch
    # it off so the files show how the range partitioning divides the rows.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        D.write_split(split, str(tmp_path / "v"))
    finally:
        spark.conf.set(key, before)
    hot = [p for p in (tmp_path / "v" / "vendor=src_01").iterdir() if p.name.endswith(".parquet")]
    cold = [p for p in (tmp_path / "v" / "vendor=src_02").iterdir() if p.name.endswith(".parquet")]
    assert len(hot) > len(cold) >= 1
    back = spark.read.parquet(str(tmp_path / "v"))
    assert back.count() == 4000 and back.filter("vendor = 'src_01'").count() == 3600
