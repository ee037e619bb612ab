"""Safety reports over cleaned adverse events.

Design rule for every report: aggregate the fact rows down to the join key
first (drug_id, patient_id, ...), then join the dimension.  Joins then move
one row per key instead of one row per report, a hot drug or patient is
reduced by map-side partial aggregation, and no dimension has to be
broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safetyloom import AS_OF
from safetyloom.functions.numeric import half_up_ratio
from safetyloom.functions.rules import event_month, is_fatal, is_serious, severity_score, life_stage
from safetyloom.vocab import SEVERITY_LEVELS


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def top_serious_rate_drugs(events: DataFrame, drugs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drugs with the highest share of serious events.

    Rate is ``round(100 * serious / total, 2)``; ties go to the lower drug name.
    """
    per_drug = events.groupBy("drug_id").agg(
        _count_if(is_serious()).alias("serious_event_count"),
        F.count(F.lit(1)).alias("total_event_count"))
    rated = (per_drug.join(drugs.select("drug_id", "drug_name", "drug_class"), "drug_id")
             .withColumn("serious_event_rate_pct",
                         half_up_ratio("serious_event_count", "total_event_count", 2, scale=100)))
    return (rated.orderBy(F.desc("serious_event_rate_pct"), F.asc("drug_name")).limit(k)
            .select("drug_name", "drug_class", "serious_event_count", "total_event_count",
                    "serious_event_rate_pct"))


def drug_safety_summary(events: DataFrame) -> DataFrame:
    """Events, deaths and onset per (drug_name, event_type, severity).

    Keeps ``onset_days_sum`` beside the rounded mean so that rolled-up means
    stay exact (sum of sums over sum of counts).
    """
    return (events.groupBy("drug_name", "event_type", "severity")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 _count_if(is_fatal()).alias("fatal_count"),
                 F.sum("days_to_onset").cast("long").alias("onset_days_sum"))
            .withColumn("avg_days_to_onset", half_up_ratio("onset_days_sum", "event_count", 1)))


def drug_measures(events: DataFrame) -> DataFrame:
    """The named measures per drug: total, serious, mean onset and fatal rate."""
    return (events.groupBy("drug_name")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 _count_if(is_serious()).alias("serious_event_count"),
                 F.sum("days_to_onset").alias("_onset"),
                 _count_if(is_fatal()).alias("_fatal"))
            .select("drug_name", "total_events", "serious_event_count",
                    half_up_ratio("_onset", "total_events", 1).alias("avg_days_to_onset"),
                    half_up_ratio("_fatal", "total_events", 2, scale=100).alias("fatal_rate_pct")))


def monthly_trend(events: DataFrame, drug_name: str) -> DataFrame:
    """Monthly event counts of one drug; months without events are absent."""
    return (events.filter(F.col("drug_name") == drug_name)
            .groupBy(event_month("event_date").alias("event_month"))
            .agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy("event_month"))


def recent_trend(events: DataFrame, drug_name: str, as_of: str = AS_OF, months: int = 6) -> DataFrame:
    """Monthly counts of one drug for event dates in ``(as_of - months, as_of]``."""
    end = F.lit(as_of).cast("date")
    recent = events.filter((F.col("event_date") > F.add_months(end, -months))
                           & (F.col("event_date") <= end))
    return monthly_trend(recent, drug_name)


def top_events_for_class(events: DataFrame, drugs: DataFrame, drug_class: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent event types among drugs of one class."""
    class_drugs = drugs.filter(F.col("drug_class") == drug_class).select("drug_id")
    per = events.groupBy("drug_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    return (per.join(class_drugs, "drug_id", "left_semi")
            .groupBy("event_type").agg(F.sum("n").cast("long").alias("event_count"))
            .orderBy(F.desc("event_count"), "event_type").limit(k))


def fatal_by_class(events: DataFrame, drugs: DataFrame) -> DataFrame:
    """Fatal events per drug class, most first."""
    per = events.filter(is_fatal()).groupBy("drug_id").agg(F.count(F.lit(1)).alias("n"))
    return (per.join(drugs.select("drug_id", "drug_class"), "drug_id")
            .groupBy("drug_class").agg(F.sum("n").cast("long").alias("fatal_event_count"))
            .orderBy(F.desc("fatal_event_count"), "drug_class"))


def onset_by_drug(events: DataFrame, event_type: str) -> DataFrame:
    """Mean days to onset of one event type per drug, fastest first."""
    return (events.filter(F.col("event_type") == event_type).groupBy("drug_name")
            .agg(F.sum("days_to_onset").alias("_onset"), F.count(F.lit(1)).alias("event_count"))
            .select("drug_name", half_up_ratio("_onset", "event_count", 1).alias("avg_days_to_onset"),
                    "event_count")
            .orderBy("avg_days_to_onset", "drug_name"))


def drug_safety_profile(events: DataFrame, drug_name: str) -> DataFrame:
    """Event counts of one drug by severity and outcome, alphabetical."""
    return (events.filter(F.col("drug_name") == drug_name).groupBy("severity", "outcome")
            .agg(F.count(F.lit(1)).alias("event_count")).orderBy("severity", "outcome"))


def _per_patient(events: DataFrame, *extra) -> DataFrame:
    return events.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"), *extra)


def events_by_demographics(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Events by patient country and gender with the mean age per event.

    Counts are taken per patient first, so a patient with many reports is one
    join row; ages are weighted by those counts.
    """
    joined = (_per_patient(events).join(patients.select("patient_id", "country", "gender", "age"),
                                        "patient_id")
              .filter(F.col("gender").isNotNull()))
    return (joined.groupBy("country", "gender")
            .agg(F.sum("n").cast("long").alias("event_count"),
                 F.sum(F.col("n") * F.col("age")).alias("_age_sum"),
                 F.sum(F.when(F.col("age").isNotNull(), F.col("n"))).alias("_aged"))
            .select("country", "gender", "event_count",
                    half_up_ratio("_age_sum", "_aged", 1).alias("avg_age"))
            .orderBy(F.desc("event_count"), F.asc_nulls_first("country"), "gender"))


def events_by_country(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Events per patient country as stored (null is a group), most first."""
    return (_per_patient(events).join(patients.select("patient_id", "country"), "patient_id")
            .groupBy("country").agg(F.sum("n").cast("long").alias("event_count"))
            .orderBy(F.desc("event_count"), F.asc_nulls_first("country")))


def fatal_by_country(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Fatal events per patient country as stored, most first."""
    return (_per_patient(events.filter(is_fatal()))
            .join(patients.select("patient_id", "country"), "patient_id")
            .groupBy("country").agg(F.sum("n").cast("long").alias("fatal_event_count"))
            .orderBy(F.desc("fatal_event_count"), F.asc_nulls_first("country")))


def severity_distribution(events: DataFrame) -> DataFrame:
    """Events per severity level, most first."""
    return (events.groupBy("severity").agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.desc("event_count"), "severity"))


def avg_dosage_by_class(prescriptions: DataFrame, drugs: DataFrame) -> DataFrame:
    """Mean prescribed dose per drug class, highest first.

    Pass raw prescriptions for the figure as stored (sentinel doses included)
    or cleaned ones for the clinical figure.
    """
    per = prescriptions.groupBy("drug_id").agg(F.sum("dosage_mg").alias("_dose"),
                                                F.count("dosage_mg").alias("_doses"))
    return (per.join(drugs.select("drug_id", "drug_class"), "drug_id")
            .groupBy("drug_class").agg(F.sum("_dose").alias("_dose"), F.sum("_doses").alias("_doses"))
            .select("drug_class",
                    F.when(F.col("_doses") > 0, F.round(F.col("_dose") / F.col("_doses"), 1))
                    .alias("avg_dosage_mg"))
            .orderBy(F.desc_nulls_last("avg_dosage_mg"), "drug_class"))


def fatal_rate_by_drug(summary: DataFrame, drugs: DataFrame, drug_class: str) -> DataFrame:
    """Fatal rate of each drug of a class, from the safety summary (ratio of sums)."""
    class_drugs = drugs.filter(F.col("drug_class") == drug_class).select("drug_name")
    return (summary.join(class_drugs, "drug_name", "left_semi").groupBy("drug_name")
            .agg(F.sum("event_count").cast("long").alias("event_count"),
                 F.sum("fatal_count").cast("long").alias("fatal_count"))
            .withColumn("fatal_rate_pct", half_up_ratio("fatal_count", "event_count", 2, scale=100))
            .orderBy(F.desc("fatal_rate_pct"), "drug_name"))


def class_event_rates(events: DataFrame, drugs: DataFrame) -> DataFrame:
    """Counts and within-class shares per drug class, by severity and by outcome."""
    per = (events.groupBy("drug_id", "severity", "outcome").agg(F.count(F.lit(1)).alias("n"))
           .join(drugs.select("drug_id", "drug_class"), "drug_id"))
    long = per.select("drug_class", "n", F.expr(
        "stack(2, 'severity', severity, 'outcome', outcome) as (dimension, value)"))
    counts = long.groupBy("drug_class", "dimension", "value").agg(
        F.sum("n").cast("long").alias("event_count"))
    total = F.sum("event_count").over(Window.partitionBy("drug_class", "dimension"))
    return (counts.withColumn("class_events", total.cast("long"))
            .withColumn("share_pct", F.col("event_count") * 100.0 / F.col("class_events")))


def _share_breakdown(events: DataFrame, column: str) -> DataFrame:
    counts = events.groupBy(column).agg(F.count(F.lit(1)).alias("event_count"))
    # One row per distinct value of a coded column, so the grand total is a
    # window over a bounded handful of rows.
    total = F.sum("event_count").over(Window.partitionBy())
    return (counts.withColumn("share_pct", F.col("event_count") * 100.0 / total)
            .orderBy(F.desc("event_count"), column))


def outcome_breakdown(events: DataFrame) -> DataFrame:
    """Count and share of events per outcome."""
    return _share_breakdown(events, "outcome")


def reporter_breakdown(events: DataFrame) -> DataFrame:
    """Count and share of events per reporter type."""
    return _share_breakdown(events, "reporter_type")


def top_drugs_by_events(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` drugs with the most events."""
    return (events.groupBy("drug_name").agg(F.count(F.lit(1)).alias("total_events"))
            .orderBy(F.desc("total_events"), "drug_name").limit(k))


def top_fatal_event_types(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` event types with the most fatal outcomes."""
    return (events.filter(is_fatal()).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("fatal_count"))
            .orderBy(F.desc("fatal_count"), "event_type").limit(k))


def top_conditions_in_fatal(events: DataFrame, conditions: DataFrame, k: int = 5) -> DataFrame:
    """Conditions most often found alongside fatal events.

    ``patient_count`` counts (fatal event, condition row) pairs per condition
    name.  Both sides are counted per patient before the join, and the pair
    count is the product, so no pair is ever materialised.
    """
    fatal = _per_patient(events.filter(is_fatal())).withColumnRenamed("n", "fatal_n")
    conds = (conditions.filter(F.col("condition_name").isNotNull())
             .groupBy("patient_id", "condition_name").agg(F.count(F.lit(1)).alias("rows_n")))
    return (conds.join(fatal, "patient_id").groupBy("condition_name")
            .agg(F.sum(F.col("fatal_n") * F.col("rows_n")).cast("long").alias("patient_count"))
            .orderBy(F.desc("patient_count"), "condition_name").limit(k))


def severity_trend(events: DataFrame) -> DataFrame:
    """Monthly counts per severity level as columns, with a total."""
    names = {lvl: lvl.replace("-", "_") for lvl in SEVERITY_LEVELS}
    aggs = [_count_if(F.col("severity") == lvl).alias(name) for lvl, name in names.items()]
    out = events.groupBy(event_month("event_date").alias("event_month")).agg(*aggs)
    total = sum((F.col(n) for n in names.values()), F.lit(0)).cast("long")
    return out.withColumn("total", total).orderBy("event_month")


def high_risk_events(raw_events: DataFrame, min_score: float = 2.0) -> DataFrame:
    """Raw reports whose severity scores at least ``min_score``, with ``risk_score``."""
    return (raw_events.withColumn("risk_score", severity_score("severity"))
            .filter(F.col("risk_score") >= min_score))


def high_risk_analysis(raw_events: DataFrame, patients: DataFrame, drugs: DataFrame,
                       prescriptions: DataFrame, min_score: float = 2.0) -> DataFrame:
    """High-risk reports joined to patient, drug and that patient's prescriptions of the drug.

    Inner joins throughout: a report without a matching prescription drops
    out and one with two prescriptions yields two rows.  One ``drug_name``
    (the drug table's) is kept.
    """
    hr = high_risk_events(raw_events, min_score).select(
        "event_id", "patient_id", "drug_id", "severity", "risk_score")
    return (hr.join(patients.select("patient_id", "age", "gender"), "patient_id")
            .join(drugs.select("drug_id", "drug_name", "drug_class"), "drug_id")
            .join(prescriptions.select("patient_id", "drug_id", "rx_id", "dosage_mg"),
                  ["patient_id", "drug_id"])
            .select("event_id", "patient_id", "drug_id", "drug_name", "drug_class", "severity",
                    "rx_id", "dosage_mg", "age", "gender", "risk_score",
                    life_stage("age").alias("age_group")))


def risk_segment_summary(raw_events: DataFrame, patients: DataFrame, drugs: DataFrame,
                         prescriptions: DataFrame, min_score: float = 2.0) -> DataFrame:
    """Rows, severe rows and mean risk of the high-risk analysis per drug class and age group.

    Reports and prescriptions are counted per patient and drug and the counts
    multiplied, so the pairs themselves are never built.
    """
    pair = ["patient_id", "drug_id"]
    events = high_risk_events(raw_events, min_score).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("events"), _count_if(F.col("risk_score") == 3.0).alias("severe"),
        F.sum("risk_score").alias("risk"))
    prescribed = prescriptions.groupBy(*pair).agg(F.count(F.lit(1)).alias("times"))
    total = F.sum(F.col("events") * F.col("times"))
    return (events.join(prescribed, pair).join(patients.select("patient_id", "age"), "patient_id")
            .join(drugs.select("drug_id", "drug_class"), "drug_id")
            .groupBy("drug_class", life_stage("age").alias("age_group"))
            .agg(total.alias("total"), F.sum(F.col("severe") * F.col("times")).alias("severe_count"),
                 (F.sum(F.col("risk") * F.col("times")) / total).alias("avg_risk")))


def categorical_values(events: DataFrame, drugs: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct values of the categorical columns a question interface offers."""
    coded = events.select(F.expr(
        "stack(2, 'severity', severity, 'outcome', outcome) as (column_name, value)")).distinct()
    classes = drugs.select(F.lit("drug_class").alias("column_name"), F.col("drug_class").alias("value"))
    countries = patients.select(F.lit("country").alias("column_name"), F.col("country").alias("value"))
    union = coded.unionByName(classes.distinct()).unionByName(countries.distinct())
    return union.filter(F.col("value").isNotNull()).distinct().orderBy("column_name", "value")


def preview(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows: by ``order`` when given (a top-n sort, no global sort), else any ``n`` rows."""
    return (df.orderBy(*order) if order else df).limit(n)
