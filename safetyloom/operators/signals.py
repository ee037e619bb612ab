"""Signal detection and risk-factor analyses over cleaned events.

All of these reduce the event rows to small keyed aggregates (per drug, per
patient, per pair) before any join, so the work is one pass over the facts
plus joins of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safetyloom.functions.rules import age_band, is_serious, severity_rank, weight_band


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def safety_signals(events: DataFrame, min_cases: int = 3, min_prr: float = 2.0,
                   min_chi_square: float = 4.0, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Disproportionality of every (drug, event type) pair by proportional reporting ratio.

    With ``a`` reports of the pair, ``b`` other reports of the drug, ``c``
    reports of the event type for other drugs and ``d`` all other reports:
    PRR = (a/(a+b)) / (c/(c+d)) and Pearson's chi-square without continuity
    correction.  A pair is a signal when a >= ``min_cases``, PRR >= ``min_prr``
    and chi-square >= ``min_chi_square`` (Evans, Waller and Davis, 2001).
    With ``by`` columns (a period, a country) every group gets its own
    two-by-two tables, counted within the group.  With ``weight`` each input
    row stands for that many reports (rows pre-aggregated upstream).
    """
    by = list(by)
    reports = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    pairs = events.groupBy(*by, "drug_name", "event_type").agg(reports.alias("a"))
    by_drug = pairs.groupBy(*by, "drug_name").agg(F.sum("a").alias("drug_n"))
    by_type = pairs.groupBy(*by, "event_type").agg(F.sum("a").alias("type_n"))
    # by_drug has one row per drug (and group), so the total is a window over
    # a table the size of the drug dimension.
    by_drug = by_drug.withColumn("total_n", F.sum("drug_n").over(Window.partitionBy(*by)))
    t = pairs.join(by_drug, [*by, "drug_name"]).join(by_type, [*by, "event_type"])
    a, n = F.col("a").cast("double"), F.col("total_n").cast("double")
    b = (F.col("drug_n") - F.col("a")).cast("double")
    c = (F.col("type_n") - F.col("a")).cast("double")
    d = n - a - b - c
    prr = F.when(c > 0, (a / (a + b)) / (c / (c + d)))
    denom = (a + b) * (c + d) * (a + c) * (b + d)
    chi = F.when(denom != 0, n * F.pow(a * d - b * c, 2) / denom)
    out = t.select(*by, "drug_name", "event_type", F.col("a").cast("long").alias("a"),
                   b.cast("long").alias("b"), c.cast("long").alias("c"), d.cast("long").alias("d"),
                   prr.alias("prr"), chi.alias("chi_square"))
    flag = ((F.col("a") >= min_cases) & (F.col("prr") >= min_prr) & (F.col("chi_square") >= min_chi_square))
    return out.withColumn("is_signal", F.coalesce(flag, F.lit(False)))


def signal_trend(events: DataFrame, min_cases: int = 3, min_prr: float = 2.0,
                 min_chi_square: float = 4.0) -> DataFrame:
    """Quarterly disproportionality of every (drug, event type) pair, marking the quarter a signal first appears.

    Each calendar quarter of event dates is its own set of two-by-two tables
    (see ``safety_signals``).  ``new_signal`` is true in the earliest quarter
    in which the pair is a signal; the window behind it holds one row per
    quarter of one pair.
    """
    quarterly = events.withColumn("quarter", F.trunc("event_date", "quarter"))
    per_quarter = safety_signals(quarterly, min_cases, min_prr, min_chi_square, by=["quarter"])
    first = F.min(F.when(F.col("is_signal"), F.col("quarter"))).over(Window.partitionBy("drug_name", "event_type"))
    return per_quarter.withColumn("new_signal", F.coalesce(F.col("quarter") == first, F.lit(False)))


def signal_by_country(events: DataFrame, patients: DataFrame, min_cases: int = 3, min_prr: float = 2.0,
                      min_chi_square: float = 4.0) -> DataFrame:
    """Disproportionality of every (drug, event type) pair within each patient country.

    Events are counted per (patient, drug, event type) before the patient
    join, so a patient with a third of all reports is reduced map-side and
    the join moves one row per patient and pair; the country's two-by-two
    tables are then built from those counts (see ``safety_signals``).
    """
    per_patient = events.groupBy("patient_id", "drug_name", "event_type").agg(F.count(F.lit(1)).alias("n"))
    located = per_patient.join(patients.select("patient_id", "country"), "patient_id")
    return safety_signals(located, min_cases, min_prr, min_chi_square, by=["country"], weight="n")


def event_rate_per_prescription(events: DataFrame, prescriptions: DataFrame, drugs: DataFrame) -> DataFrame:
    """Events per prescription for every drug, flagging high-rate, high-volume drugs.

    Each fact is counted per drug before the two are combined, so rows never
    multiply.  A drug is flagged when its rate is above the median rate of
    drugs with a rate and its event count above the median over all drugs.
    """
    ev = events.groupBy("drug_id").agg(F.count(F.lit(1)).alias("event_count"))
    rx = prescriptions.groupBy("drug_id").agg(F.count(F.lit(1)).alias("rx_count"))
    base = (drugs.select("drug_id", "drug_name").join(ev, "drug_id", "left").join(rx, "drug_id", "left")
            .select("drug_id", "drug_name",
                    F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
                    F.coalesce("rx_count", F.lit(0)).cast("long").alias("rx_count")))
    base = base.withColumn("events_per_rx",
                           F.when(F.col("rx_count") > 0, F.col("event_count") / F.col("rx_count")))
    # One row per drug: the medians are windows over the drug dimension.
    everything = Window.partitionBy()
    med_rate = F.median("events_per_rx").over(everything)
    med_events = F.median("event_count").over(everything)
    flag = (F.col("events_per_rx") > med_rate) & (F.col("event_count") > med_events)
    return base.withColumn("high_rate_high_volume", F.coalesce(flag, F.lit(False)))


def top_drugs_by_event_rate(rates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drugs with the most events per prescription."""
    return (rates.filter(F.col("events_per_rx").isNotNull())
            .orderBy(F.desc("events_per_rx"), "drug_name").limit(k)
            .select("drug_name", "event_count", "rx_count", "events_per_rx"))


def _patient_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"),
                                            _count_if(is_serious()).alias("serious_n"))


def demographic_risk(events: DataFrame, clean_patients: DataFrame) -> DataFrame:
    """Serious-event rate by age band, weight band and gender."""
    joined = _patient_counts(events).join(
        clean_patients.select("patient_id", "age", "weight_kg", "gender"), "patient_id")
    banded = joined.select(
        "n", "serious_n",
        age_band("age").alias("age_band"), weight_band("weight_kg").alias("weight_band"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"))
    long = banded.select("n", "serious_n", F.expr(
        "stack(3, 'age_band', age_band, 'weight_band', weight_band, 'gender', gender) as (dimension, band)"))
    return (long.groupBy("dimension", "band")
            .agg(F.sum("n").cast("long").alias("event_count"),
                 F.sum("serious_n").cast("long").alias("serious_count"))
            .withColumn("serious_rate_pct", F.col("serious_count") * 100.0 / F.col("event_count")))


def severity_correlation(events: DataFrame, clean_patients: DataFrame) -> DataFrame:
    """Sample Pearson correlation of age, weight and male gender with severity rank; null if either never varies."""
    features = clean_patients.select("patient_id", F.expr(
        "stack(3, 'age', double(age), 'weight_kg', weight_kg, 'gender_male', double(gender = 'M')) AS (feature, x)")).filter("x IS NOT NULL")
    ranked = events.select("patient_id", severity_rank("severity").cast("double").alias("y")).filter("y IS NOT NULL")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return ranked.join(features, "patient_id").groupBy("feature").agg(
        F.count("*").alias("n"), F.when(varies, F.corr("x", "y")).alias("pearson_r"))


def comorbidity_risk(events: DataFrame, clean_conditions: DataFrame) -> DataFrame:
    """Serious-event rate among patients with each prior condition, against the overall rate.

    An event counts for a condition when its patient was diagnosed on or
    before the event date.  Events are reduced to (patient, date) counts and
    conditions to each patient's first diagnosis per name, so the join holds
    at most one row per patient, event day and condition.
    """
    per_day = events.groupBy("patient_id", "event_date").agg(
        F.count(F.lit(1)).alias("n"), _count_if(is_serious()).alias("serious_n"))
    first_dx = clean_conditions.groupBy("patient_id", "condition_name").agg(
        F.min("diagnosis_date").alias("first_dx"))
    matched = (per_day.join(first_dx, "patient_id").filter(F.col("first_dx") <= F.col("event_date"))
               .select(F.lit(False).alias("is_overall"), "condition_name", "n", "serious_n"))
    overall = per_day.select(F.lit(True).alias("is_overall"), F.lit(None).cast("string").alias("condition_name"),
                             "n", "serious_n")
    grouped = (matched.unionByName(overall).groupBy("is_overall", "condition_name")
               .agg(F.sum("n").cast("long").alias("event_count"),
                    F.sum("serious_n").cast("long").alias("serious_count"))
               .withColumn("rate", F.col("serious_count") * 100.0 / F.col("event_count")))
    # One row per condition name plus the overall row: a bounded window.
    overall_rate = F.max(F.when(F.col("is_overall"), F.col("rate"))).over(Window.partitionBy())
    out = grouped.withColumn("overall_rate_pct", overall_rate).filter(~F.col("is_overall"))
    return out.select("condition_name", "event_count", "serious_count",
                      F.col("rate").alias("serious_rate_pct"), "overall_rate_pct",
                      F.when(F.col("overall_rate_pct") != 0,
                             F.col("rate") / F.col("overall_rate_pct")).alias("rate_ratio"))
