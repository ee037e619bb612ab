"""Which drugs can have caused a reaction: timing, known effects of the class, and other drugs taken on the day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom import AS_OF
from safetyloom.functions.dates import strict_date
from safetyloom.operators.narratives import treatment_spans

#: The reaction that a measurement below or above a limit points to.
ABNORMAL = {"potassium_mmol_l": (">", 5.5, "hyperkalemia"), "heart_rate_bpm": ("<", 50.0, "bradycardia"),
            "systolic_mm_hg": ("<", 90.0, "hypotension"), "glucose_mg_dl": ("<", 70.0, "hypoglycemia"),
            "qtc_ms": (">", 500.0, "qt_prolongation")}


def known_effects(drugs: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """(``drug_id``, ``event_type``): the reactions that the class of each drug is known for."""
    listed = drug_classes.select("drug_class", F.explode("event_types").alias("event_type"))
    return drugs.join(listed, "drug_class").select("drug_id", "event_type").distinct()


def possible_causes(reactions: DataFrame, prescriptions: DataFrame, effects: DataFrame) -> DataFrame:
    """``reactions`` with ``causes``: the drugs known for the reaction that the patient took on its day.

    ``reactions`` has ``patient_id``, ``event_type`` and ``event_date``.  All that a patient
    took stands in one row, in spans that do not overlap for a drug, so one join by
    patient is enough and its length is bounded by the calendar.
    """
    known = effects.groupBy("event_type").agg(F.collect_set("drug_id").alias("known"))
    taken = treatment_spans(prescriptions).groupBy("patient_id").agg(F.collect_list(F.struct("drug_id", "since", "until")).alias("taken"))
    found = F.filter("taken", lambda span: F.col("event_date").between(span["since"], span["until"]) & F.array_contains("known", span["drug_id"]))
    causes = F.array_sort(F.array_distinct(F.transform(found, lambda span: span["drug_id"])))
    return reactions.join(taken, "patient_id", "left").join(known, "event_type", "left").select(
        *reactions.columns, F.coalesce(causes, F.array().cast("array<string>")).alias("causes"))


def treatment_course(days: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """``days`` with when the drug was stopped, and when it was last begun again with the same event.

    ``days`` has one row for each day of an event type under a drug, with the number of
    ``others`` that explain it; days with neither these nor a prescription are left out.
    ``treated`` tells whether the patient was ever prescribed the drug.  ``stopped_on`` is
    the latest end of the prescriptions active on the day.  ``restarted_on`` is the latest
    start, after an earlier prescription had ended, of one during which the event type
    occurred.  Days and starts stand on one line for each patient and drug, with at most
    one start for a calendar day.  Restarts are then copied to every event type seen
    there, which can be many rows, so these are dealt out by event type too.
    """
    starts = (prescriptions.filter("drug_id IS NOT NULL AND end_date IS NOT NULL")
              .groupBy("patient_id", "drug_id", F.col("start_date").alias("event_date")).agg(F.max("end_date").alias("until")))
    drug, event = "PARTITION BY patient_id, drug_id ORDER BY event_date", "PARTITION BY patient_id, drug_id, event_type"
    whole = f"{drug} RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    line = days.unionByName(starts, True).withColumns({
        "latest_end": F.expr(f"max(until) OVER ({drug})"), "first_end": F.expr(f"min(until) OVER ({whole})"),
        "types": F.expr(f"collect_set(event_type) OVER ({whole})")})
    line = line.filter("CASE WHEN until IS NULL THEN first_end IS NOT NULL OR others > 0 ELSE event_date > first_end END")
    line = line.withColumn("event_type", F.explode(F.when(F.col("until").isNull(), F.array("event_type")).otherwise(F.col("types"))))
    line = line.repartition("patient_id", "drug_id", "event_type")
    line = line.withColumn("next_seen", F.expr(f"min(CASE WHEN until IS NULL THEN event_date END) OVER ({event} ORDER BY event_date DESC)"))
    line = line.withColumn("restarted_on", F.expr(f"max(CASE WHEN next_seen <= until THEN event_date END) OVER ({event})"))
    return line.filter("until IS NULL").select(*days.columns, F.col("first_end").isNotNull().alias("treated"), "restarted_on",
                                               F.when(F.col("latest_end") >= F.col("event_date"), F.col("latest_end")).alias("stopped_on"))


def assess_causality(events: DataFrame, prescriptions: DataFrame, drugs: DataFrame, drug_classes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """How likely the drug caused each event, from ``Unassessable`` and ``Unlikely`` to ``Certain``.

    An event of a drug that the patient was never prescribed cannot be assessed.
    The event's own prescription started before it was stopped, so a restart after
    that day always belongs to another event.  Prescriptions are looked up for the days
    of an event type under a drug, and the events meet only the days with a finding.
    """
    keys = ["patient_id", "drug_id", "event_type", "event_date"]
    effects = known_effects(drugs, drug_classes)
    own = effects.withColumn("listed", F.lit(True))
    others = F.size(F.filter("causes", lambda drug: ~drug.eqNullSafe(F.col("drug_id"))))
    days = possible_causes(events.select(keys).distinct(), prescriptions, effects).select(*keys, others.cast("long").alias("others"))
    found = treatment_course(days, prescriptions)
    same = "e.patient_id = f.patient_id AND e.drug_id <=> f.drug_id AND e.event_type = f.event_type AND e.event_date = f.event_date"
    judged = events.alias("e").join(found.alias("f"), F.expr(same), "left").select("e.*", "treated", "stopped_on", "restarted_on", "others")
    judged = judged.join(own, ["drug_id", "event_type"], "left")

    def yes(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    judged = judged.withColumns({
        "dechallenge": yes((F.col("stopped_on") <= F.lit(as_of).cast("date")) & F.col("outcome").isin("recovered", "recovering")),
        "class_effect": yes(F.col("listed")), "alternatives": F.coalesce("others", F.lit(0).cast("long"))})
    judged = judged.withColumn("rechallenge", F.col("dechallenge") & yes(F.col("restarted_on") > F.col("stopped_on")))
    alone = F.col("class_effect") & (F.col("alternatives") == 0)
    verdict = (F.when(~yes(F.col("treated")), "Unassessable").when(F.col("stopped_on").isNull(), "Unlikely")
               .when(alone & F.col("rechallenge"), "Certain").when(alone & F.col("dechallenge"), "Probable/Likely").otherwise("Possible"))
    return judged.select("event_id", "patient_id", "drug_id", "event_type", "stopped_on", "dechallenge", "rechallenge", "class_effect",
                         "alternatives", verdict.alias("causality"))


def _reaction(limits: Mapping[str, tuple[str, float, str]]) -> Column:
    found = F.lit(None).cast("string")
    for measure, (side, limit, reaction) in limits.items():
        beyond = F.col("value") > limit if side == ">" else F.col("value") < limit
        found = F.when((F.col("measure") == measure) & beyond, reaction).otherwise(found)
    return F.when(~F.isnan("value"), found)


def unreported_reactions(observations: DataFrame, prescriptions: DataFrame, events: DataFrame, drugs: DataFrame, drug_classes: DataFrame,
                         window_days: int = 30, limits: Mapping[str, tuple[str, float, str]] = ABNORMAL) -> DataFrame:
    """Abnormal measurements with the drugs that could explain them and the days to the nearest report of such a reaction.

    Visits and reports stand on one line of days for each patient and reaction;
    the nearest report is the last before a visit or the first after it.
    """
    abnormal = observations.select("observation_id", "patient_id", strict_date("visit_date").alias("event_date"),
                                   _reaction(limits).alias("event_type"), "value").filter("event_type IS NOT NULL AND event_date IS NOT NULL")
    keys = ["patient_id", "event_type", "event_date"]
    reports = events.select("patient_id", F.lower("event_type").alias("event_type"), "event_date", F.col("event_date").alias("reported"))
    visits = abnormal.select(keys).withColumn("visit", F.lit(True))
    line = visits.unionByName(reports, True).groupBy(keys).agg(F.max("reported").alias("reported"), F.max("visit").alias("visit"))
    over = "OVER (PARTITION BY patient_id, event_type ORDER BY event_date"
    gaps = line.select(*keys, "visit", F.least(
        F.datediff("event_date", F.expr(f"max(reported) {over})")),
        F.datediff(F.expr(f"min(reported) {over} RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"), "event_date")).alias("days_to_report"))
    explained = possible_causes(abnormal, prescriptions, known_effects(drugs, drug_classes))
    return explained.join(gaps.filter("visit"), keys, "left").select(
        "observation_id", "patient_id", F.col("event_date").alias("visit_date"), F.col("event_type").alias("reaction"), "value",
        F.col("causes").alias("suspect_drugs"), "days_to_report",
        F.coalesce(F.col("days_to_report") > window_days, F.lit(True)).alias("unreported"))
