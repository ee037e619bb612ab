"""Jobs for safety officers against SQL, hand-made patients and plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from safetyloom.operators import causality, changes, medication_review, risk_factors
from safetyloom.operators.observations import COLUMNS, ObservationTable
from safetyloom.plans import review
from safetyloom.plans.review_sql import REVIEW_SQL, RISK_EVENTS
from tests.compare import assert_same, duck, rows_of

DAY = dt.date(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REVIEW_SQL))
def test_equals_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(review, name)(spark, root), root, REVIEW_SQL[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_odds_ratios_solve_the_likelihood_equations(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    found = review.risk_factor_study(spark, root).toPandas().set_index("factor")
    events = duck(root).sql(RISK_EVENTS).df()
    assert set(found["drug_class"]) == set(events["drug_class"])
    for name, rows in events.groupby("drug_class"):
        got = found[found["drug_class"] == name].loc[risk_factors.FACTORS]
        answers, serious = rows[risk_factors.FACTORS].to_numpy(float), rows["serious"].to_numpy(float)
        assert got["events"].tolist() == answers.sum(0).tolist() and got["serious_events"].tolist() == (serious @ answers).tolist()
        used = got["odds_ratio"].notna().to_numpy()
        if not used.any():
            continue
        score = answers[:, used] @ np.log(got["odds_ratio"].to_numpy()[used])
        low, high = -50.0, 50.0
        for _ in range(200):  # the constant follows from the total
            middle = (low + high) / 2
            low, high = (middle, high) if (1 / (1 + np.exp(-score - middle))).sum() < serious.sum() else (low, middle)
        expected = 1 / (1 + np.exp(-score - low))
        design = np.column_stack([np.ones(len(rows)), answers[:, used]])
        assert np.abs(design.T @ (serious - expected)).max() < 1e-5
        error = np.sqrt(np.diag(np.linalg.inv(design.T @ (design * (expected * (1 - expected))[:, None]))))[1:]
        assert np.allclose(np.log(got["ci_upper"] / got["odds_ratio"])[used], 1.96 * error, rtol=1e-5)
        assert np.allclose(np.log(got["odds_ratio"] / got["ci_lower"])[used], 1.96 * error, rtol=1e-5)


def test_one_factor_gives_the_cross_product_and_separated_events_give_none():
    coefficient, error = risk_factors.fit_odds(np.array([[1.0], [0.0]]), np.array([10.0, 30.0]), np.array([4.0, 3.0]))
    assert math.exp(coefficient[0]) == pytest.approx(4 * 27 / (6 * 3)) and error[0] == pytest.approx(math.sqrt(1 / 4 + 1 / 6 + 1 / 3 + 1 / 27))
    same = np.array([[1.0, 1.0], [0.0, 0.0]])
    assert risk_factors.fit_odds(same, np.array([10.0, 30.0]), np.array([4.0, 3.0])) is None
    # Serious exactly if either factor holds: each factor has both kinds of events without it, yet the likelihood has no maximum.
    either = np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])
    assert risk_factors.fit_odds(either, np.full(4, 9.0), np.array([0.0, 9.0, 9.0, 9.0])) is None
    partly = risk_factors.fit_odds(either, np.full(4, 9.0), np.array([0.0, 4.0, 9.0, 9.0]))
    assert partly is None


def _made_up_study(spark, corrections=60):
    """Observations and corrections made up for the test, with ties in time, odd operations and unknown observations."""
    draw = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = [(i, f"S{i % 3}", f"T{i % 7}", f"p{i % 11}", str(DAY + dt.timedelta(i % 90)), "m", draw.choice([None, 1.0 * i]), start) for i in range(400)]
    seen = spark.createDataFrame(rows, "observation_id long, study_id string, site_id string, patient_id string, visit_date string, "
                                       "measure string, value double, recorded_at timestamp")
    made = [(i, draw.choice([1, 2, 3, 4, 5, 399, 999]), draw.choice(["amend"] * 20 + ["retract", "other"]), start + dt.timedelta(hours=draw.randrange(20)),
             draw.choice([None, "T0", "T9"]), draw.choice([None, "2025-02-30", "2025-03-01"]), draw.choice([None, math.nan, 7.0, 8.0]))
            for i in range(corrections)]
    schema = "correction_id long, observation_id long, op string, corrected_at timestamp, site_id string, visit_date string, value double"
    return seen, made, schema


def test_restart_with_the_same_event_makes_it_certain(spark):
    day = lambda n: DAY + dt.timedelta(n)
    rx = spark.createDataFrame([("p", "A", "a", day(0), day(10)), ("p", "A", "a", day(20), day(30)), ("q", "A", "a", day(0), day(10)),
                                ("q", "B", "b", day(5), day(6)), ("r", "A", "a", day(5), day(9))],
                               "patient_id string, drug_id string, drug_name string, start_date date, end_date date")
    events = spark.createDataFrame([("1", "p", "A", day(5)), ("2", "p", "A", day(25)), ("3", "q", "A", day(5)), ("4", "q", "A", day(4)),
                                    ("5", "r", "A", day(4)), ("6", "r", "B", day(4)), ("7", None, "A", day(4))],
                                   "event_id string, patient_id string, drug_id string, event_date date")
    events = events.selectExpr("*", "'rash' AS event_type", "'recovered' AS outcome")
    drugs = spark.createDataFrame([("A", "X"), ("B", "X")], "drug_id string, drug_class string")
    classes = spark.createDataFrame([("X", ["rash"])], "drug_class string, event_types array<string>")
    got = {r["event_id"]: r["causality"] for r in causality.assess_causality(events, rx, drugs, classes).collect()}
    assert got == {"1": "Certain", "2": "Probable/Likely", "3": "Possible", "4": "Probable/Likely", "5": "Unlikely", "6": "Unassessable",
                   "7": "Unassessable"}


def _causality_inputs(spark, seed=3):
    """Few patients, drugs and days, so that prescriptions overlap, restart and repeat; some keys are null."""
    draw = random.Random(seed)
    rx = [(draw.choice(["p", "q", "r", None]), draw.choice(["A", "B", "C", None]), draw.choice(["one", "two"]), start, start + draw.randrange(12))
          for start in (draw.randrange(60) for _ in range(60))]
    events = [(str(n), draw.choice(["p", "q", "r", "s", None]), draw.choice(["A", "B", "C", None]), draw.choice(["rash", "cough", "Rash"]),
               draw.randrange(70), draw.choice(["recovered", "fatal", None])) for n in range(400)]
    date = lambda n: DAY + dt.timedelta(n)
    frames = (spark.createDataFrame([(*e[:4], date(e[4]), e[5]) for e in events],
                                    "event_id string, patient_id string, drug_id string, event_type string, event_date date, outcome string"),
              spark.createDataFrame([(*r[:3], date(r[3]), date(r[4])) for r in rx],
                                    "patient_id string, drug_id string, drug_name string, start_date date, end_date date"),
              spark.createDataFrame([("A", "X"), ("B", "X"), ("C", "Y"), ("D", None)], "drug_id string, drug_class string"),
              spark.createDataFrame([("X", ["rash", "rash"]), ("Y", ["cough", "rash"])], "drug_class string, event_types array<string>"))
    return events, rx, frames


def test_causality_of_overlapping_and_repeated_prescriptions(spark):
    events, rx, frames = _causality_inputs(spark)
    known = {("A", "rash"), ("B", "rash"), ("C", "cough"), ("C", "rash")}
    as_of, expected = 45, {}
    for event, patient, drug, kind, day, outcome in events:
        own = [r for r in rx if patient and drug and r[:2] == (patient, drug)]
        stopped = max((end for *_, start, end in own if start <= day <= end), default=None)
        others = {r[1] for r in rx if patient and r[0] == patient and r[1] != drug and (r[1], kind) in known and r[3] <= day <= r[4]}
        off = stopped is not None and stopped <= as_of and outcome == "recovered"
        again = off and any(e[1:4] == (patient, drug, kind) and stopped < start <= e[4] <= end for e in events for *_, start, end in own)
        alone = (drug, kind) in known and not others
        expected[event] = (stopped is not None and DAY + dt.timedelta(stopped) or None, off, again, len(others),
                           "Unassessable" if not own else "Unlikely" if stopped is None else "Certain" if alone and again
                           else "Probable/Likely" if alone and off else "Possible")
    got = causality.assess_causality(*frames, as_of=(DAY + dt.timedelta(as_of)).isoformat()).collect()
    assert len(got) == len(events) and len({verdict for *_, verdict in expected.values()}) == 5
    assert {r["event_id"]: (r["stopped_on"], r["dechallenge"], r["rechallenge"], r["alternatives"], r["causality"]) for r in got} == expected


def test_causality_reads_the_events_only_for_their_days_and_for_the_result(spark):
    judged = causality.assess_causality(*_causality_inputs(spark)[2])
    leaves = judged._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
    assert leaves.count("outcome#") == 2


def test_label_rates_are_read_from_whole_words(spark):
    text = "Undry mouth (1%). DRY - mouth\n(12.3%), dry mouth (4%); dry, hot mouth (5%); rash (7 %); Rash 8%; rash(09%)"
    labels = spark.createDataFrame([("d", "A", text), ("e", "Z", text), ("f", "A", None)], "doc_id string, drug_id string, text string")
    drugs = spark.createDataFrame([("A", "X")], "drug_id string, drug_class string")
    classes = spark.createDataFrame([("X", ["dry_mouth", "rash", "cough"])], "drug_class string, event_types array<string>")
    got = medication_review.stated_rates(labels, drugs, classes)
    assert rows_of(got.collect()) == [("d", "A", "dry_mouth", 12.3), ("d", "A", "rash", 9.0)]


def test_demographics_at_midnight(spark):
    at = lambda *t: dt.datetime(2025, 1, *t)
    feed = [(1, "p", "insert", at(1), 40), (2, "p", "update", at(2), 41), (3, "p", "update", at(2, 5), 42), (4, "p", "update", at(2, 6), 40),
            (5, "q", "insert", at(1, 1), 50), (6, "q", "delete", at(3), None)]
    history = changes.scd2_history(spark.createDataFrame(feed, "change_id long, patient_id string, op string, changed_at timestamp, age int").selectExpr(
        "*", "'M' AS gender", "70.0D AS weight_kg", "CAST(NULL AS string) AS country"))
    asked = [(f"{p}{d}", p, dt.date(2025, 1, d)) for p in "pqr" for d in (1, 2, 3)]
    events = spark.createDataFrame(asked, "event_id string, patient_id string, event_date date")
    got = {r["event_id"]: (r["age"], r["status"]) for r in changes.audit_demographics(events, history).collect()}
    assert got == {"p1": (40, "unchanged"), "p2": (41, "changed"), "p3": (40, "unchanged"), "q1": (None, "unknown"), "q2": (50, "removed"),
                   "q3": (None, "unknown"), "r1": (None, "unknown"), "r2": (None, "unknown"), "r3": (None, "unknown")}
