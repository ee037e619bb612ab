"""Independent risk factors of serious events per drug class, adjusted for each other by logistic regression.

All factors are yes or no, so events with the same answers are alike: Spark
reduces them to one row for each combination, and a fit reads at most 64 rows
per class, however many events there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.functions.rules import is_serious
from safetyloom.operators.narratives import treatment_spans

DISEASES = ["chronic_liver_disease", "chronic_kidney_disease"]
COMEDICATION = {"with_nsaid": "NSAID", "with_anticoagulant": "Anticoagulant"}
FACTORS = ["age_65_plus", "male", *DISEASES, *COMEDICATION]
RESULT = ("drug_class string, factor string, events bigint, serious_events bigint, odds_ratio double, ci_lower double, ci_upper double")

#: Newton's method needs few steps to a finite maximum; towards an infinite one it goes on in steps of about one.
MAX_STEPS, SMALL_STEP = 60, 1e-9


def risk_patterns(events: DataFrame, patients: DataFrame, drugs: DataFrame, conditions: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Events and serious events for each drug class and combination of ``FACTORS``."""
    people = patients.filter("age IS NOT NULL AND gender IS NOT NULL").select(
        "patient_id", (F.col("age") >= 65).alias("age_65_plus"), (F.col("gender") == "M").alias("male"))
    since = conditions.filter(F.col("condition_name").isin(DISEASES)).groupBy("patient_id").agg(
        *[F.min(F.when(F.col("condition_name") == d, F.col("diagnosis_date"))).alias(f"{d}_since") for d in DISEASES])
    classes = drugs.filter("drug_class IS NOT NULL").select("drug_id", "drug_class")
    relevant = classes.filter(F.col("drug_class").isin(list(COMEDICATION.values())))
    spans = treatment_spans(prescriptions).join(relevant, "drug_id")
    taken = events.select("patient_id", "event_date").distinct().join(spans, "patient_id").filter("event_date BETWEEN since AND until").groupBy(
        "patient_id", "event_date").agg(F.collect_set(F.struct("drug_id", "drug_class")).alias("taken"))

    def other(name: str) -> Column:
        return F.exists("taken", lambda drug: (drug["drug_class"] == name) & (drug["drug_id"] != F.col("drug_id")))

    rows = (events.join(classes, "drug_id").join(people, "patient_id").join(since, "patient_id", "left")
            .join(taken, ["patient_id", "event_date"], "left"))
    answers = {d: F.col(f"{d}_since") <= F.col("event_date") for d in DISEASES} | {f: other(name) for f, name in COMEDICATION.items()}
    return rows.withColumns({f: F.coalesce(answer, F.lit(False)) for f, answer in answers.items()}).groupBy("drug_class", *FACTORS).agg(
        F.count("*").alias("events"), F.count_if(is_serious()).alias("serious_events"))


def fit_odds(answers: np.ndarray, events: np.ndarray, serious: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Maximum-likelihood coefficients of the columns of ``answers`` and their standard errors; None without a unique finite maximum."""
    design = np.column_stack([np.ones(len(events)), answers])
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    weights = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        score = np.clip(design @ weights, -700, 700)
        likely, unlikely = 1 / (1 + np.exp(-score)), 1 / (1 + np.exp(score))
        information = design.T @ (design * (events * likely * unlikely)[:, None])
        try:
            step = np.linalg.solve(information, design.T @ (serious * unlikely - (events - serious) * likely))
        except np.linalg.LinAlgError:
            return None
        weights = weights + step
        if np.abs(step).max() < SMALL_STEP:
            return weights[1:], np.sqrt(np.diag(np.linalg.inv(information)))[1:]
    return None


def _fit_class(patterns: pd.DataFrame) -> pd.DataFrame:
    answers = patterns[FACTORS].to_numpy(dtype=float)
    events, serious = (patterns[c].to_numpy(dtype=float) for c in ("events", "serious_events"))
    exposed, harmed = events @ answers, serious @ answers
    fitted = (0 < harmed) & (harmed < exposed) & (0 < serious.sum() - harmed) & (serious.sum() - harmed < events.sum() - exposed)
    odds = np.full((3, len(FACTORS)), np.nan)
    found = fit_odds(answers[:, fitted], events, serious) if fitted.any() else None
    if found:
        coefficient, error = found
        odds[:, fitted] = np.exp([coefficient, coefficient - 1.96 * error, coefficient + 1.96 * error])
    return pd.DataFrame({"drug_class": patterns["drug_class"].iloc[0], "factor": FACTORS, "events": exposed.astype("int64"),
                         "serious_events": harmed.astype("int64"), "odds_ratio": odds[0], "ci_lower": odds[1], "ci_upper": odds[2]})


def risk_factor_study(patterns: DataFrame) -> DataFrame:
    """Adjusted odds ratio of each factor per drug class, with its 95% interval, from ``risk_patterns``.

    A factor that all or no events have, or that alone tells serious events from
    others, is left out of the fit and gets nulls.
    """
    fits = patterns.groupBy("drug_class").applyInPandas(_fit_class, RESULT)
    return fits.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("odds_ratio", "ci_lower", "ci_upper")})
