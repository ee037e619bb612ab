"""Semantic layer, SQL surface and answer scoring."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from safetyloom.functions.rules import age_band, life_stage, severity_score
from safetyloom.operators import semantic as SEM
from safetyloom.plans import semantic
from safetyloom.plans.semantic_sql import METRIC_REPORT
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_default_report_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(semantic.metric_report(spark, root), root, METRIC_REPORT)


def test_synonyms_and_unknown_names():
    model = SEM.SemanticModel.default()
    assert model.resolve("Deaths", "measure") == "fatal_event_count"
    assert model.resolve("therapeutic class", "dimension") == "drug_class"
    with pytest.raises(ValueError):
        model.resolve("colour", "dimension")


def test_rollup_equals_direct_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    by_class = semantic.metric_report(spark, root, ["events", "patients"], ["class", "sex"], [])
    from safetyloom.plans.inputs import clean_events, clean_patients
    ev = clean_events(spark, root).join(spark.read.parquet(f"{root}/drugs.parquet").select("drug_id", "drug_class"),
                                        "drug_id").join(clean_patients(spark, root).select("patient_id", "gender"),
                                                        "patient_id")
    direct = ev.groupBy("drug_class", "gender").agg(F.count(F.lit(1)).alias("total_events"),
                                                    F.count_distinct("patient_id").alias("patient_count"))
    assert sorted(map(tuple, by_class.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_facts_do_not_multiply_each_other(spark):
    people = spark.createDataFrame([("p", 40, "M", "US"), ("q", 50, "F", "US"), ("r", 60, "F", "UK")], "patient_id string, age int, gender string, country string")
    drugs = spark.createDataFrame([("A", "X"), ("B", "X")], "drug_id string, drug_class string")
    facts = {"events": spark.createDataFrame([("p", "A"), ("p", "A"), ("q", "B")], "patient_id string, drug_id string"),
             "prescriptions": spark.createDataFrame([("p", "A", 10.0), ("p", "B", 20.0), ("r", "A", 30.0)], "patient_id string, drug_id string, dosage_mg double"),
             "conditions": spark.createDataFrame([("p", "gout"), ("p", "copd"), ("q", "gout")], "patient_id string, condition_name string")}
    asked = ["events", "patients", "prescriptions", "average dose", "treated patients", "diagnoses", "diagnosed patients"]
    got = SEM.metric_report(facts, drugs, people, asked, ["country"])
    assert sorted(map(tuple, got.collect())) == [("UK", 0, 0, 1, 30.0, 1, 0, 0), ("US", 3, 2, 2, 15.0, 1, 3, 2)]
    women = SEM.metric_report(facts, drugs, people, ["events", "diagnoses"], ["country"], [("sex", "=", "F")])
    assert sorted(map(tuple, women.collect())) == [("US", 1, 1)]
    with pytest.raises(ValueError):
        SEM.metric_report(facts, drugs, people, ["events", "diagnoses"], ["class"])


def test_sql_functions_equal_column_rules(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    semantic.register_sql_surface(spark, root)
    got = spark.sql("SELECT age, severity, life_stage(age) AS a, age_band(age) AS b, severity_score(severity) AS c "
                    "FROM adverse_events_raw e JOIN patients_raw p USING (patient_id)")
    bad = got.filter((F.col("a") != life_stage("age")) | (F.col("b") != age_band("age"))
                     | (F.col("c") != severity_score("severity")))
    assert bad.count() == 0


def test_scoring_is_multiset(spark):
    truth = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    same = spark.createDataFrame([(2, "b"), (1, "a"), (1, "a")], "k int, v string")
    fewer = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    renamed = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, w string")
    out = semantic.score_answers(spark, {"q1": same, "q2": fewer, "q3": renamed},
                                 {"q1": truth, "q2": truth, "q3": truth}, {"q1": "core", "q2": "core", "q3": "stretch"})
    rows = {r["tier"]: r for r in out.collect()}
    assert rows["core"]["passed"] == 1 and rows["core"]["failed_questions"] == ["q2"]
    assert rows["stretch"]["passed"] == 0 and not rows["stretch"]["meets_target"]


def test_question_set_scores(spark, data_dir):
    out = {r["tier"]: r for r in semantic.score_question_set(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert out["core"]["questions"] == 7 and out["stretch"]["questions"] == 6
    assert out["core"]["meets_target"] and out["stretch"]["meets_target"]
