"""The column profile of a table."""

from __future__ import annotations

from safetyloom.operators.quality import profile_table


def test_profile_of_each_column(spark, capsys):
    rows = [("b", 10, ["x"]), ("a", 9, ["x"]), ("a", None, None), (None, 10, ["y"])]
    got = profile_table(spark.createDataFrame(rows, "name string, size int, tags array<string>"), "t")
    assert [tuple(r) for r in got.collect()] == [("t", "name", "string", 4, 1, 2, "a", "b"), ("t", "size", "int", 4, 1, 2, "9", "10"),
                                                 ("t", "tags", "array<string>", 4, 1, 2, None, None)]
    got.explain()
    assert "Expand" not in capsys.readouterr().out, "rows are multiplied by the number of columns"


def test_profile_of_an_empty_table(spark):
    got = profile_table(spark.createDataFrame([], "name string"), "t")
    assert [tuple(r) for r in got.collect()] == [("t", "name", "string", 0, 0, 0, None, None)]
