"""Generators: repeatable draws, planted defects that the cleaning catches, well-formed documents."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from safetyloom.operators import cleaning
from safetyloom.operators import generate as G
from safetyloom.plans import generate
from safetyloom.sources.tables import SCHEMAS
from tests.compare import rows_of


def test_tables_are_repeatable_and_dirty(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    a = generate.generate_safety_tables(spark, root, n_patients=2000, out=str(tmp_path / "a"))
    b = generate.generate_safety_tables(spark, root, n_patients=2000, out=str(tmp_path / "b"))
    counts = {r["table_name"]: r["row_count"] for r in a.collect()}
    assert counts["patients"] == 2000 and counts["adverse_events"] >= 10000
    ev_a = spark.read.parquet(str(tmp_path / "a" / "adverse_events.parquet"))
    ev_b = spark.read.parquet(str(tmp_path / "b" / "adverse_events.parquet"))
    assert rows_of(ev_a.collect()) == rows_of(ev_b.collect())
    assert ev_a.schema == SCHEMAS["adverse_events"]
    clean, quarantine = cleaning.split_adverse_events(ev_a)
    share = quarantine.count() / ev_a.count()
    assert 0.03 < share < 0.12
    hot = ev_a.filter(F.col("drug_id") == "DRG-017").count() / ev_a.count()
    assert 0.08 < hot < 0.15
    pts = spark.read.parquet(str(tmp_path / "a" / "patients.parquet"))
    assert pts.select("patient_id").distinct().count() == 2000
    assert {r["table_name"] for r in b.collect()} == set(counts)


def test_documents_have_sections(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = generate.generate_documents(spark, root, case_reports=40, abstracts=5)
    by_type = {r["doc_type"]: r["n"] for r in docs.groupBy("doc_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_type == {"drug_label": 50, "case_report": 40, "literature": 5}
    assert docs.select("doc_id").distinct().count() == 95
    assert docs.filter(F.size(F.split("text", "\n\n")) < 2).count() == 0
    assert rows_of(docs.collect()) == rows_of(generate.generate_documents(spark, root, 40, 5).collect())


def test_draws_do_not_depend_on_partitioning(spark):
    one = spark.range(1000).repartition(1).select("id", G.draw(7, "t", "f").alias("u"))
    many = spark.range(1000).repartition(13).select("id", G.draw(7, "t", "f").alias("u"))
    assert rows_of(one.collect()) == rows_of(many.collect())


def test_values_follow_their_shares(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    shares = generate.verify_generated_data(spark, root, n_patients=20_000).collect()
    assert len(shares) == 4 + 5 + 1 + 4 + 1 + 2 + 10 + 10 and {r["table_rows"] for r in shares if r["table_name"] == "drugs"} == {500}
    for r in shares:
        error = 5 * (r["expected_share"] * (1 - r["expected_share"]) / r["table_rows"]) ** 0.5 + 0.001
        assert abs(r["observed_share"] - r["expected_share"]) <= error, r


def test_drugs_of_any_number_have_names_of_their_own(spark, data_dir):
    drugs = G.drugs(spark, 70_000, spark.read.parquet(f"{data_dir}/odd/drug_classes.parquet"))
    assert drugs.select("drug_name").distinct().count() == drugs.select("generic_name").distinct().count() == 70_000
    assert drugs.dtypes == [(f.name, f.dataType.simpleString()) for f in SCHEMAS["drugs"]]
