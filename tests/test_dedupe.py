"""Repeated keys: set apart from single ones, and resolved as if all rows were compared."""

from __future__ import annotations

import pytest

from safetyloom.operators.dedupe import keep_first, repeated_codes, resolve_repeats, split_repeated

ROWS = [("a", 2, "x"), ("a", 1, "y"), ("b", 5, None), ("c", 3, "z"), (None, 4, "p"), (None, 2, "q"), ("c", 3, "z")]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, "id string, at int, text string")


def test_single_keys_are_set_apart(table):
    single, repeated = split_repeated(table, ["id"])
    assert [tuple(r) for r in single.collect()] == [("b", 5, None)]
    assert sorted(map(str, repeated.collect())) == sorted(str(r) for r in table.collect() if r["id"] != "b")


def test_keys_are_dealt_out_before_they_are_counted(table):
    plan = repeated_codes(table, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("HashAggregate")


def test_every_row_is_compared_when_too_many_keys_repeat(table):
    single, repeated = split_repeated(table, ["id"], most=2)
    assert single.count() == 0 and repeated.count() == len(ROWS)


def test_repeats_resolve_to_the_first_row(table):
    got = resolve_repeats(table, ["id"], ["at"])
    assert sorted(map(str, got.collect())) == sorted(map(str, keep_first(table, ["id"], ["at"]).collect()))
    assert got.columns == table.columns
