"""Reviews of what patients are prescribed: doses, contraindications, interactions, and the rates that drug labels state."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom import AS_OF
from safetyloom.operators.cohorts import INTERACTING_CLASSES

#: Classes whose highest dose holds for a whole day, not for one intake.
DAILY_LIMIT = ("Statin", "SSRI", "NSAID", "ACE Inhibitor", "Antidiabetic")
INTAKES = {"twice_daily": 2, "three_times_daily": 3}

#: Conditions with which a drug class should not be taken.
CONTRAINDICATIONS = {
    "Statin": ["chronic_liver_disease"], "SSRI": ["chronic_liver_disease"], "Anticoagulant": ["chronic_liver_disease"],
    "Antibiotic": ["chronic_liver_disease"], "NSAID": ["chronic_kidney_disease"], "Antihistamine": ["chronic_kidney_disease"],
    "Antidiabetic": ["chronic_kidney_disease", "heart_failure"], "Beta-Blocker": ["asthma", "copd"]}


def _by_class(values: Mapping[str, Collection[str]]) -> Column:
    """The ``values`` of a row's ``drug_class``, or an empty array."""
    none = F.array().cast("array<string>")
    if not values:
        return none
    table = F.create_map(*[x for name, found in values.items() for x in (F.lit(name), F.array(*map(F.lit, sorted(found))).cast("array<string>"))])
    return F.coalesce(F.try_element_at(table, F.col("drug_class")), none)


def review_prescriptions(prescriptions: DataFrame, drugs: DataFrame, drug_classes: DataFrame, conditions: DataFrame, as_of: str = AS_OF,
                         contraindications: Mapping[str, Collection[str]] = CONTRAINDICATIONS,
                         interactions: Iterable[tuple[str, str]] = INTERACTING_CLASSES) -> DataFrame:
    """Findings on each prescription that is active on ``as_of``; ``detail`` names the class or condition concerned.

    What a patient has and takes is one row per patient, with no more entries than
    there are drug classes and contraindicated conditions.
    """
    partners: dict[str, set[str]] = {}
    for a, b in interactions:
        partners.setdefault(a, set()).add(b)
        partners.setdefault(b, set()).add(a)
    today = F.lit(as_of).cast("date")
    active = prescriptions.filter((F.col("start_date") <= today) & (F.col("end_date") >= today)).join(
        drugs.filter("drug_class IS NOT NULL").select("drug_id", "drug_class"), "drug_id")
    taken = active.groupBy("patient_id", "drug_class").agg(F.count("*").alias("n")).groupBy("patient_id").agg(
        F.collect_list("drug_class").alias("classes"), F.collect_list(F.when(F.col("n") > 1, F.col("drug_class"))).alias("repeated"))
    relevant = sorted({c for names in contraindications.values() for c in names})
    ill = conditions.filter(F.col("condition_name").isin(relevant)).groupBy("patient_id").agg(F.collect_set("condition_name").alias("ill"))
    rows = (active.join(drug_classes.select("drug_class", "dose_max"), "drug_class", "left")
            .join(taken, "patient_id", "left").join(ill, "patient_id", "left"))

    intakes = F.lit(1)
    for name, times in INTAKES.items():
        intakes = F.when(F.col("frequency") == name, times).otherwise(intakes)
    dose = F.col("dosage_mg") * F.when(F.col("drug_class").isin(*DAILY_LIMIT), intakes).otherwise(1)
    own = F.array("drug_class")
    found = {"dose": F.when(dose > F.col("dose_max"), own),
             "contraindication": F.array_intersect("ill", _by_class(contraindications)),
             "interaction": F.array_intersect("classes", _by_class(partners)),
             "duplicate": F.array_intersect("repeated", own)}

    def findings(kind: str, details: Column) -> Column:
        pairs = F.transform(details, lambda detail: F.struct(F.lit(kind).alias("finding"), detail.alias("detail")))
        return F.coalesce(pairs, F.array().cast("array<struct<finding: string, detail: string>>"))

    listed = F.concat(*[findings(kind, details) for kind, details in found.items()])
    return rows.select("rx_id", "patient_id", "drug_id", F.explode(listed).alias("f")).select(
        "rx_id", "patient_id", "drug_id", "f.finding", "f.detail")


def stated_rates(labels: DataFrame, drugs: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """The rate in per cent that each label states first for a reaction its drug's class is known for."""
    words = F.filter(F.split("event_type", r"[^\p{L}\p{Nd}]+"), lambda word: word != "")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{Nd}])"), F.array_join(words, r"[^\p{L}\p{Nd}]+"), F.lit(r"\s*\(([0-9]+(?:\.[0-9]+)?)%\)"))
    terms = drug_classes.select("drug_class", F.explode(F.array_distinct("event_types")).alias("event_type")).filter(
        F.size(words) > 0).withColumn("pattern", pattern)
    expected = labels.join(drugs.select("drug_id", "drug_class"), "drug_id").join(terms, "drug_class")
    rate = F.expr("regexp_extract(text, pattern, 1)").try_cast("double")
    return expected.select("doc_id", "drug_id", "event_type", rate.alias("stated_pct")).filter("stated_pct IS NOT NULL")


def label_rates(documents: DataFrame, drugs: DataFrame, drug_classes: DataFrame, prescriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Rates stated on drug labels beside those seen among treated patients since their first prescription of the drug."""
    stated = stated_rates(documents.filter("doc_type = 'drug_label'"), drugs, drug_classes)
    since = prescriptions.groupBy("drug_id", "patient_id").agg(F.min("start_date").alias("since"))
    treated = since.groupBy("drug_id").agg(F.count("patient_id").alias("treated_patients"))
    latest = events.groupBy("drug_id", "patient_id", "event_type").agg(F.max("event_date").alias("latest"))
    affected = latest.join(since, ["drug_id", "patient_id"]).filter("latest >= since").groupBy("drug_id", "event_type").agg(
        F.count("*").alias("affected_patients"))
    rates = stated.join(treated, "drug_id", "left").join(affected, ["drug_id", "event_type"], "left").fillna(
        0, ["treated_patients", "affected_patients"])
    observed = F.when(F.col("treated_patients") > 0, 100 * F.col("affected_patients") / F.col("treated_patients"))
    return rates.withColumn("observed_pct", observed).select(
        "doc_id", "drug_id", "event_type", "stated_pct", "treated_patients", "affected_patients", "observed_pct",
        F.coalesce(F.col("observed_pct") > F.col("stated_pct"), F.lit(False)).alias("above_label"))
