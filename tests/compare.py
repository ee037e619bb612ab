"""Order-insensitive comparison of Spark results with independent DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["patients", "drugs", "drug_classes", "adverse_events", "conditions", "prescriptions",
          "patient_changes", "vendor_reports", "safety_documents", "search_terms",
          "observations", "observation_corrections"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, expected = sql_rows(root, sql)
    got = rows_of(spark_df.collect())
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
