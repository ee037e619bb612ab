"""Patients as cohorts: exposure to interacting drugs, follow-up of treated patients, and safety of treated populations.

Facts are reduced to one row per patient (and class or day) before they meet,
so patients with many events and prescriptions never multiply them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.functions.rules import is_serious

#: Drug classes that should not be taken together.
INTERACTING_CLASSES = [("Anticoagulant", "NSAID"), ("Anticoagulant", "SSRI"), ("Anticoagulant", "Antibiotic"),
                       ("NSAID", "SSRI"), ("NSAID", "ACE Inhibitor")]


def _classes(drugs: DataFrame) -> DataFrame:
    return drugs.filter("drug_class IS NOT NULL").select("drug_id", "drug_class")


def interaction_alerts(prescriptions: DataFrame, events: DataFrame, drugs: DataFrame,
                       pairs: Iterable[tuple[str, str]] = INTERACTING_CLASSES) -> DataFrame:
    """Patients with active prescriptions of both classes of a pair on the same day, and their events on such days.

    Starts and ends of prescriptions are steps up and down on a line of days
    for each patient and pair; between two steps nothing changes, so exposed
    days are counted without listing them.  Steps and events are added up per day
    first: a line has at most one row for each calendar day.
    """
    sides = [(*sorted(p), side, name) for p in {tuple(sorted(p)) for p in pairs} for side, name in enumerate(sorted(p))]
    sides = prescriptions.sparkSession.createDataFrame(sides, "class_a string, class_b string, side int, drug_class string")
    members = _classes(drugs).join(sides, "drug_class")
    line = ["patient_id", "class_a", "class_b"]

    def on(side: int, step: Column) -> Column:
        return F.when(F.col("side") == side, step).otherwise(0)

    steps = prescriptions.select("patient_id", "drug_id", F.explode(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("by")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("by")))).alias("step"))
    steps = steps.join(members, "drug_id").select(*line, "step.day", on(0, F.col("step.by")).alias("a"), on(1, F.col("step.by")).alias("b"))
    seen = events.join(members, "drug_id").select(*line, F.col("event_date").alias("day"), F.lit(1).alias("events"),
                                                  is_serious().cast("int").alias("serious"))
    # Few of these rows share a day, so they are dealt out before they are added up: each task then holds only its share of the days.
    parts = int(prescriptions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = steps.unionByName(seen, True).repartition(parts, *line, "day").groupBy(*line, "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("a", "b", "events", "serious")])
    over = "OVER (PARTITION BY patient_id, class_a, class_b ORDER BY day)"
    states = days.select("*", *[F.expr(f"sum({c}) {over}").alias(f"active_{c}") for c in "ab"], F.expr(f"lead(day) {over}").alias("next"))
    return states.filter("active_a > 0 AND active_b > 0").groupBy(*line).agg(
        F.min("day").alias("first_day"), F.sum(F.datediff("next", "day")).cast("long").alias("exposed_days"),
        F.sum("events").cast("long").alias("events_during"), F.sum("serious").cast("long").alias("serious_during"))


def exposure_study(prescriptions: DataFrame, events: DataFrame, drugs: DataFrame) -> DataFrame:
    """Cases among patients exposed to each drug class against all other treated patients, per event type.

    ``a`` and ``b`` are exposed patients with and without the event since their first
    prescription of the class, ``c`` and ``d`` the others since their first
    prescription of any drug.  The others are counted by subtraction, so only
    patients with an event are joined.
    """
    first = prescriptions.groupBy("patient_id").agg(F.min("start_date").alias("first_any"))
    exposed = prescriptions.join(_classes(drugs), "drug_id").groupBy("patient_id", "drug_class").agg(F.min("start_date").alias("first_class"))
    latest = events.groupBy("patient_id", "event_type").agg(F.max("event_date").alias("latest")).join(first, "patient_id")
    followed = F.count_if(F.col("latest") >= F.col("first_any"))
    cases = latest.join(exposed, "patient_id").groupBy("drug_class", "event_type").agg(
        F.count_if(F.col("latest") >= F.col("first_class")).alias("a"), followed.alias("of_exposed")).filter("a > 0")
    everyone = latest.groupBy("event_type").agg(followed.alias("of_all"))
    sizes = exposed.groupBy("drug_class").agg(F.count("*").alias("exposed"))
    treated = first.count()
    return cases.join(everyone, "event_type").join(sizes, "drug_class").select(
        "drug_class", "event_type", "a", (F.col("exposed") - F.col("a")).alias("b"),
        (F.col("of_all") - F.col("of_exposed")).alias("c"),
        (treated - F.col("exposed") - F.col("of_all") + F.col("of_exposed")).alias("d"))


def odds(study: DataFrame) -> DataFrame:
    """``study`` with the odds ratio of its ``a``, ``b``, ``c`` and ``d``, its 95% interval, and whether that excludes 1."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    known = (a > 0) & (b > 0) & (c > 0) & (d > 0)
    error = F.sqrt(1 / a + 1 / b + 1 / c + 1 / d) * 1.96
    rated = study.withColumn("odds_ratio", F.when(known, a * d / (b * c)))
    bounds = {name: F.when(known, F.exp(F.log("odds_ratio") + sign * error)) for name, sign in (("ci_lower", -1), ("ci_upper", 1))}
    return rated.withColumns(bounds).withColumn("significant", F.coalesce((F.col("ci_lower") > 1) | (F.col("ci_upper") < 1), F.lit(False)))


def study_abstracts(prescriptions: DataFrame, events: DataFrame, drugs: DataFrame) -> DataFrame:
    """A study abstract with its figures for each drug class and event type with a case among the exposed."""
    rated = odds(exposure_study(prescriptions, events, drugs)).withColumns({
        "sample_size": F.col("a") + F.col("b"), "incidence_pct": 100 * F.col("a") / (F.col("a") + F.col("b")),
        "term": F.replace("event_type", F.lit("_"), F.lit(" "))})
    interval = F.coalesce(F.format_string("The odds ratio against other treated patients was %.2f (95%% confidence interval %.2f to %.2f).",
                                          "odds_ratio", "ci_lower", "ci_upper"), F.lit(""))
    results = F.concat(F.format_string("Of %d patients, %d (%.2f%%) had %s. ", "sample_size", "a", "incidence_pct", "term"), F.when(
        F.col("odds_ratio").isNull(), "An odds ratio could not be computed.").otherwise(interval))
    direction = F.when(F.col("odds_ratio") > 1, "more").otherwise("less")
    verdict = F.when(F.col("significant"), F.format_string("%s was associated with %s frequent %s.", "drug_class", direction, "term")).otherwise(
        F.format_string("The data show no association between %s and %s.", "drug_class", "term"))
    parts = {"Background": F.format_string("Reports of %s among patients treated with %s need a comparison with other treated patients.", "term", "drug_class"),
             "Methods": F.format_string("Patients were followed from their first prescription of %s, all others from their first prescription "
                                        "of any drug.", "drug_class"),
             "Results": results, "Conclusions": verdict, "Keywords": F.concat_ws("; ", "drug_class", "term", F.lit("pharmacovigilance"))}
    text = F.concat_ws("\n", *[part for name, body in parts.items() for part in (F.lit(name), body)])
    return rated.select("drug_class", "event_type", "sample_size", F.col("a").alias("cases"), "incidence_pct", "odds_ratio", "ci_lower",
                        "ci_upper", "significant", F.format_string("%s and the risk of %s", "drug_class", "term").alias("title"),
                        text.alias("abstract"))


def treated_population(prescriptions: DataFrame, events: DataFrame, conditions: DataFrame, patients: DataFrame,
                       drugs: DataFrame) -> DataFrame:
    """Treated patients, their doses and conditions, and adverse events, per drug class and country."""
    ill = conditions.groupBy("patient_id").agg(F.count_distinct("condition_name").alias("ill"))
    people = patients.select("patient_id", "country")
    treated = (prescriptions.join(_classes(drugs), "drug_id").groupBy("patient_id", "drug_class")
               .agg(F.count("*").alias("prescriptions"), F.sum("dosage_mg").alias("dose")).withColumn("treated", F.lit(1))
               .join(ill, "patient_id", "left"))
    harmed = (events.join(_classes(drugs), "drug_id").groupBy("patient_id", "drug_class")
              .agg(F.count("*").alias("events"), F.count_if(is_serious()).alias("serious")))
    measures = ["treated", "prescriptions", "dose", "ill", "events", "serious"]
    total = treated.unionByName(harmed, True).join(people, "patient_id").groupBy("drug_class", "country").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])

    def per_patient(value: Column) -> Column:
        return F.when(F.col("treated") > 0, value / F.col("treated"))

    return total.select(
        "drug_class", "country", F.col("treated").cast("long").alias("treated_patients"), F.col("prescriptions").cast("long").alias("prescriptions"),
        F.when(F.col("prescriptions") > 0, F.col("dose") / F.col("prescriptions")).alias("avg_dosage_mg"),
        per_patient(F.col("ill")).alias("conditions_per_patient"), F.col("events").cast("long").alias("events"),
        F.col("serious").cast("long").alias("serious_events"), per_patient(100 * F.col("events")).alias("events_per_100_treated"))
