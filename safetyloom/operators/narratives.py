"""Case reports written from a patient's own records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.functions.rules import is_fatal, is_serious
from safetyloom.operators.severity_model import with_latest_prescription, with_prior_conditions

#: Days to onset up to which a reaction is acute.
ACUTE_DAYS = 14


def treatment_spans(prescriptions: DataFrame) -> DataFrame:
    """Days on which each patient takes each drug, as spans that do not overlap (``since`` and ``until``, both included)."""
    keys = ["patient_id", "drug_id", "drug_name"]
    starts = prescriptions.groupBy(*keys, "start_date").agg(F.max("end_date").alias("end_date"))
    before = "max(end_date) OVER (PARTITION BY patient_id, drug_id, drug_name ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    opened = starts.withColumn("opens", F.coalesce(F.col("start_date") > F.date_add(F.expr(before), 1), F.lit(True)).cast("int"))
    spans = opened.withColumn("span", F.expr("sum(opens) OVER (PARTITION BY patient_id, drug_id, drug_name ORDER BY start_date)"))
    return spans.groupBy(*keys, "span").agg(F.min("start_date").alias("since"), F.max("end_date").alias("until")).drop("span")


def co_medication(events: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """The drugs (``taken``: id and name) that each patient of ``events`` took on each event day."""
    days = events.select("patient_id", "event_date").distinct()
    return days.join(treatment_spans(prescriptions), "patient_id").filter("event_date BETWEEN since AND until").groupBy(
        "patient_id", "event_date").agg(F.collect_set(F.struct("drug_id", "drug_name")).alias("taken"))


def _said(value: Column | str) -> Column:
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit("unknown"))


def _listed(values: str) -> Column:
    return F.when(F.size(values) > 0, F.array_join(values, ", ")).otherwise("none")


def _sections() -> dict[str, list[Column]]:
    """The sections of a narrative; each sentence states one or more facts of the row."""
    def line(text: str, *values: Column) -> Column:
        return F.format_string(text, *values)
    known = F.when(F.col("class_effect"), "a known effect").otherwise("not a known effect")
    return {
        "Patient Information": [line("Age: %s. Gender: %s. Country: %s.", _said("age"), _said("gender"), _said("country")),
                                line("Medical history: %s.", _listed("medical_history"))],
        "Drug Regimen": [line("Drug: %s. Dose in mg: %s. Frequency: %s.", _said("drug_name"), _said("dosage_mg"), _said("frequency")),
                         line("Other drugs taken on the day of the event: %s.", _listed("co_medication"))],
        "Adverse Event Description": [line("Event %s: %s on %s.", _said("event_id"), _said("event_type"), _said("event_date"))],
        "Clinical Assessment": [line("Severity: %s. Onset: %s, %s days after the drug was started.", _said("severity"), _said("onset"),
                                     _said("days_to_onset"))],
        "Causality Assessment": [line("%s is %s of the drug's class.", _said("event_type"), known)],
        "Management and Outcome": [line("Outcome: %s.", _said("outcome"))],
        "Reporter Comments": [line("Reported by: %s.", _said("reporter_type"))],
    }


def case_narratives(events: DataFrame, patients: DataFrame, drugs: DataFrame, drug_classes: DataFrame, prescriptions: DataFrame,
                    conditions: DataFrame) -> DataFrame:
    """A case report for every serious or fatal event, from what the tables hold on the patient; what they lack is ``unknown``."""
    grave = events.filter(is_serious() | is_fatal())
    known = with_prior_conditions(with_latest_prescription(grave, prescriptions), conditions)
    expected = drugs.join(drug_classes, "drug_class").select("drug_id", "event_types")
    taken = F.filter(F.coalesce("taken", F.array().cast("array<struct<drug_id:string,drug_name:string>>")),
                     lambda drug: ~drug["drug_id"].eqNullSafe(F.col("drug_id")))
    facts = (known.join(patients.select("patient_id", "age", "gender", "country"), "patient_id", "left")
             .join(expected, "drug_id", "left")
             .join(co_medication(grave, prescriptions), ["patient_id", "event_date"], "left")
             .withColumns({"onset": F.when(F.col("days_to_onset") <= ACUTE_DAYS, "acute").otherwise("gradual"),
                           "medical_history": F.col("conditions"),
                           "co_medication": F.array_sort(F.array_distinct(F.transform(taken, lambda drug: drug["drug_name"]))),
                           "class_effect": F.coalesce(F.array_contains("event_types", F.col("event_type")), F.lit(False))}))
    text = F.concat_ws("\n", *[part for heading, lines in _sections().items() for part in (F.lit(heading), *lines)])
    return facts.select("event_id", "drug_name", "event_type", "severity", "outcome", "onset", "dosage_mg", "frequency", "medical_history",
                        "co_medication", "class_effect", text.alias("narrative"))
