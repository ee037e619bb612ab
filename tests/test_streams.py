"""Streaming jobs: final tables against SQL and batch results, restarts, vendor parsing and hours."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from safetyloom.streaming import hours as H


def _land_in_parts(spark, src, landing, parts):
    """Copy a table into ``parts`` files split by stored row position."""
    df = spark.read.parquet(src).withColumn("_pos", F.monotonically_increasing_id())
    n = df.count()
    ordered = df.orderBy("_pos").withColumn("_part", F.floor(F.col("_pos") * parts / F.lit(n + 1)))
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        ordered.filter(F.col("_part") == i).drop("_pos", "_part").coalesce(1).write.parquet(path + ".d")
        paths.append(path + ".d")
    return paths


def _python_parse(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def test_release_time_in_another_zone(spark):
    hours = H.OperatingHours("America/New_York")
    df = spark.createDataFrame([(dt.datetime(2025, 1, 10, 3, 30),)], "received_at timestamp")
    # 03:30 UTC is 22:30 in New York: released at 06:00 local the next day, 11:00 UTC.
    row = df.select(hours.release(F.col("received_at")).alias("r")).first()
    assert row["r"] == dt.datetime(2025, 1, 10, 11, 0)
    assert hours.is_open(dt.datetime(2025, 1, 10, 15, 0, tzinfo=dt.timezone.utc))
    assert not hours.is_open(dt.datetime(2025, 1, 10, 3, 30, tzinfo=dt.timezone.utc))
