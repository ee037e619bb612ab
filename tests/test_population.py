"""Interactions, exposure studies, treated populations and cases against SQL and hand-made patients."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest

from safetyloom.operators import cohorts
from safetyloom.plans import population
from safetyloom.plans.population_sql import POPULATION_SQL, STUDY_FIGURES
from tests.compare import assert_same

DAY = dt.date(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(POPULATION_SQL))
def test_equals_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(population, name)(spark, root), root, POPULATION_SQL[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_abstracts_state_the_figures_of_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    written = population.write_study_abstracts(spark, root)
    assert_same(written.drop("title", "abstract"), root, STUDY_FIGURES)
    for row in written.limit(200).collect():
        parts = re.split(r"^(Background|Methods|Results|Conclusions|Keywords)\n", row["abstract"], flags=re.M)
        assert parts[1::2] == ["Background", "Methods", "Results", "Conclusions", "Keywords"]
        assert f"{row['sample_size']} patients, {row['cases']} (" in parts[6]
        assert ("was associated" in parts[8]) == row["significant"]


def _prescriptions(spark, rows):
    return spark.createDataFrame([(p, d, DAY + dt.timedelta(a), DAY + dt.timedelta(b)) for p, d, a, b in rows],
                                 "patient_id string, drug_id string, start_date date, end_date date")


def _events(spark, rows):
    return spark.createDataFrame([(p, d, DAY + dt.timedelta(at), kind, severity) for p, d, at, kind, severity in rows],
                                 "patient_id string, drug_id string, event_date date, event_type string, severity string")


def _drugs(spark):
    return spark.createDataFrame([("A", "NSAID"), ("B", "SSRI"), ("C", "Statin")], "drug_id string, drug_class string")


def test_overlapping_prescriptions_count_each_day_once(spark):
    rx = _prescriptions(spark, [("p", "A", 0, 9), ("p", "A", 5, 20), ("p", "B", 8, 12), ("p", "B", 12, 12), ("p", "B", 20, 30), ("q", "A", 0, 5),
                                ("q", "B", 6, 9)])
    events = _events(spark, [("p", "A", 8, "x", "severe"), ("p", "B", 20, "x", "mild"), ("p", "C", 9, "x", "severe"), ("p", "A", 13, "x", "mild")])
    found = cohorts.interaction_alerts(rx, events, _drugs(spark)).collect()
    assert [tuple(r) for r in found] == [("p", "NSAID", "SSRI", DAY + dt.timedelta(8), 6, 2, 1)]


def test_odds_ratio_of_hand_made_patients(spark):
    rx = [(f"e{i}", "A", 10, 20) for i in range(10)] + [(f"o{i}", "B", 0, 5) for i in range(20)]
    # Exposed: four cases, and one event before the first prescription. Others: two cases.
    events = [(f"e{i}", "C", 15, "rash", "mild") for i in range(4)] + [("e5", "A", 9, "rash", "mild")] + [(f"o{i}", "A", 0, "rash", "mild") for i in (1, 2)]
    events += [("stranger", "A", 30, "rash", "mild"), ("e1", "A", 30, "rash", "mild")]
    row = next(r for r in cohorts.study_abstracts(_prescriptions(spark, rx), _events(spark, events), _drugs(spark)).collect() if r["drug_class"] == "NSAID")
    error = 1.96 * math.sqrt(1 / 4 + 1 / 6 + 1 / 2 + 1 / 18)
    assert (row["sample_size"], row["cases"], row["incidence_pct"], row["odds_ratio"]) == (10, 4, 40.0, 4 * 18 / (6 * 2))
    assert row["ci_lower"] == pytest.approx(6 * math.exp(-error)) and row["ci_upper"] == pytest.approx(6 * math.exp(error))
    assert row["significant"] == (6 * math.exp(-error) > 1)


def test_days_are_dealt_out_before_they_are_added_up(spark):
    # Made-up rows for the test; the plan is read, not run.
    drugs = spark.createDataFrame([("D1", "NSAID"), ("D2", "SSRI")], "drug_id string, drug_class string")
    found = cohorts.interaction_alerts(_prescriptions(spark, [("P1", "D1", 0, 9)]), _events(spark, [("P1", "D2", 1, "rash", "severe")]), drugs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan[:plan.index("REPARTITION_BY_NUM")] and "partial_sum" not in plan[plan.index("REPARTITION_BY_NUM"):]
