"""Previous and next rows per key across day buckets against plain lag and lead over the whole key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from safetyloom.operators.ordered import with_neighbours


@pytest.mark.parametrize("step", [-1, 1])
def test_matches_lag_and_lead_over_whole_key(spark, step):
    rng = random.Random(5)
    # Made-up rows for the test: a hot key over many days, null keys, null times and null values.
    rows = []
    for i in range(600):
        key = rng.choice(["hot"] * 6 + ["a", "b", None])
        t = None if rng.random() < 0.05 else dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 20))
        rows.append((key, t, i, rng.choice([None, "x", "y"]), rng.randrange(3)))
    df = spark.createDataFrame(rows, "k string, t timestamp, id long, v string, n int")
    order = ["t", "id"]
    got = with_neighbours(df, ["k"], order, ["v", "n", "t"], F.to_date("t"), step, "nb_")
    w = Window.partitionBy("k").orderBy(*order)
    shift = F.lag if step < 0 else F.lead
    want = df.select("*", *[shift(c).over(w).alias(f"nb_{c}") for c in ["v", "n", "t"]])
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_rejects_other_steps(spark):
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    with pytest.raises(ValueError):
        with_neighbours(df, ["k"], ["n"], ["n"], F.col("n"), 2, "x_")
