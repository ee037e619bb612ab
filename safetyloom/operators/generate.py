"""Synthetic drug-safety tables and documents, generated in parallel from ``spark.range``.

Every random choice is a hash of (seed, table, row id, field), so a draw is
the same whatever the partitioning or the executor that computes it, and a
rerun with the same seed reproduces the tables exactly.  Defects are planted
in about ``defect_rate`` of the rows, one defect per affected row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safetyloom import AS_OF
from safetyloom.operators.cleaning import canonical_country, canonical_gender
from safetyloom.vocab import CONDITION_NAMES, COUNTRIES, FREQUENCIES, OUTCOMES, REPORTER_TYPES, SEVERITY_LEVELS

_SCALE = 1 << 30

#: Shares of the values that the generated tables draw.
SHARES = {
    "severity": dict(zip(SEVERITY_LEVELS, [0.4, 0.35, 0.2, 0.05])),
    "outcome": dict(zip(OUTCOMES, [0.45, 0.25, 0.15, 0.05, 0.1])),
    "frequency": dict(zip(FREQUENCIES, [0.45, 0.3, 0.15, 0.1])),
    "country": {"US": 0.3, "UK": 0.12, "Germany": 0.1, "Japan": 0.1, "France": 0.08, "India": 0.08, "Brazil": 0.06, "Canada": 0.06,
                "Australia": 0.05, "South_Korea": 0.05},
}
MEAN_AGE, AGE_SPREAD = 55, 18
MEAN_ONSET, MEAN_TREATMENT = 14, 180


def draw(seed: int, table: str, field: str, key: Column | None = None) -> Column:
    """A uniform number in [0, 1) fixed by (seed, table, field, row id)."""
    k = F.col("id") if key is None else key
    h = F.xxhash64(F.lit(seed), F.lit(table), F.lit(field), k)
    return F.pmod(h, F.lit(_SCALE)) / float(_SCALE)


def pick(values: list[str], u: Column) -> Column:
    """The element of ``values`` chosen by the uniform ``u``."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def normal(mean: float | Column, spread: float, u: Callable[[str], Column], field: str) -> Column:
    """A normally distributed number, from two uniform draws."""
    return mean + spread * F.sqrt(-2 * F.log(1 - u(f"{field}_distance"))) * F.cos(2 * F.pi() * u(f"{field}_angle"))


def exponential(mean: float, u: Column) -> Column:
    """An exponentially distributed number."""
    return -mean * F.log(1 - u)


def between(lowest: float, value: Column, highest: float) -> Column:
    return F.least(F.greatest(value, F.lit(lowest)), F.lit(highest))


def pick_weighted(values: list[str], weights: list[float], u: Column) -> Column:
    expr, acc = None, 0.0
    total = sum(weights)
    for v, w in zip(values, weights):
        acc += w / total
        expr = F.when(u < acc, F.lit(v)) if expr is None else expr.when(u < acc, F.lit(v))
    return expr.otherwise(F.lit(values[-1]))


def _day(offset: Column) -> Column:
    return F.date_format(F.date_add(F.lit(AS_OF).cast("date"), offset.cast("int")), "yyyy-MM-dd")


def patients(spark: SparkSession, n: int, seed: int = 42, defect_rate: float = 0.05) -> DataFrame:
    u = partial(draw, seed, "patients")
    d = u("defect")
    kind = F.floor(u("defect_kind") * 4)
    man = u("gender") < 0.5
    other = u("spelling") < 0.01
    gender = F.when(man, F.when(other, pick(["male", "M "], u("spelling_kind"))).otherwise("M")).otherwise(
        F.when(other, pick(["female", "f"], u("spelling_kind"))).otherwise("F"))
    country = pick_weighted(list(SHARES["country"]), list(SHARES["country"].values()), u("country"))
    country = F.when(u("country_spelling") < 0.03, F.when(country == "US", pick(["us", "United States"], u("cs_kind"))).when(
        country == "UK", " UK").otherwise(country)).otherwise(country)
    age = F.floor(between(18, normal(MEAN_AGE, AGE_SPREAD, u, "age"), 95)).cast("int")
    weight = F.round(between(40, normal(F.when(man, 75).otherwise(65), 15, u, "weight"), 150), 1)
    enrolled = _day(-F.floor(u("enrolled") * 1095))
    future = _day(365 + F.floor(u("future") * 730))
    bad = d < defect_rate
    return spark.range(n).select(
        F.format_string("PAT-%09d", F.col("id")).alias("patient_id"),
        F.when(bad & (kind == 0), F.lit(None).cast("int")).otherwise(age).alias("age"),
        F.when(bad & (kind == 1), F.lit(None).cast("string")).otherwise(gender).alias("gender"),
        F.when(bad & (kind == 2), F.lit(-1.0)).otherwise(weight).alias("weight_kg"),
        country.alias("country"),
        F.when(bad & (kind == 3), future).otherwise(enrolled).alias("enrollment_date"))


#: Syllables and makers of invented drugs.
_SYLLABLES = ["ba", "cor", "den", "fi", "gal", "hex", "lo", "mir", "nu", "pra", "ris", "sol", "tra", "vel", "xi", "zan"]
_MAKERS = ["Alder Pharma", "Brightwell Labs", "Corvane", "Delmont Health", "Eastry Biotech"]


def _drug_name(number: Column, last: str) -> Column:
    """An invented name of at least four syllables that no other ``number`` has."""
    syllables = F.array(*map(F.lit, _SYLLABLES))
    digits = F.split(F.lpad(F.lower(F.hex(number)), 8, "0"), "")
    name = F.array_join(F.transform(F.filter(digits, lambda d: d != ""), lambda d: F.get(
        syllables, F.conv(d, 16, 10).cast("int"))), "")
    return F.concat(F.initcap(F.regexp_replace(name, f"^({_SYLLABLES[0]}){{0,5}}", "")), F.lit(last))


def drugs(spark: SparkSession, n: int, drug_classes: DataFrame, seed: int = 42) -> DataFrame:
    """``n`` invented drugs, dealt out evenly over the classes."""
    u = partial(draw, seed, "drugs")
    names = [r["drug_class"] for r in drug_classes.select("drug_class").orderBy("drug_class").collect()]
    return spark.range(n).select(
        F.format_string("DRG-%03d", F.col("id") + 1).alias("drug_id"), _drug_name(F.col("id"), "ix").alias("drug_name"),
        F.lower(_drug_name(F.col("id"), "ine")).alias("generic_name"), pick(_MAKERS, u("maker")).alias("manufacturer"),
        F.get(F.array(*map(F.lit, names)), (F.col("id") % len(names)).cast("int")).alias("drug_class"),
        pick_weighted(["oral", "subcutaneous", "intravenous"], [8, 1, 1], u("route")).alias("route"),
        _day(-365 - F.floor(u("approved") * 7300)).alias("approved_date"))


def _indexed(drugs: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Drugs with a 0-based index and their class's event terms (both fixed reference tables)."""
    idx = F.row_number().over(Window.orderBy("drug_id")) - 1
    return (drugs.select("drug_id", "drug_name", "drug_class").withColumn("drug_idx", idx)
            .join(drug_classes.select("drug_class", "event_types", "dose_min", "dose_max"), "drug_class"))


def adverse_events(spark: SparkSession, n: int, n_patients: int, drugs: DataFrame, drug_classes: DataFrame,
                   seed: int = 42, defect_rate: float = 0.05, hot_drug: str = "DRG-017",
                   hot_share: float = 0.1) -> DataFrame:
    """Reports with a hot drug carrying ``hot_share`` of rows, late arrivals, exact copies and planted defects."""
    u = partial(draw, seed, "adverse_events")
    dr = _indexed(drugs, drug_classes)
    n_drugs = dr.count()
    hot_idx = dr.filter(F.col("drug_id") == hot_drug).select("drug_idx").first()
    hot_idx = hot_idx[0] if hot_idx else 0
    drug_idx = F.when(u("hot") < hot_share, F.lit(hot_idx)).otherwise(F.floor(u("drug") * n_drugs)).cast("int")
    base = spark.range(n).select(
        "id", F.format_string("AE-%010d", F.col("id")).alias("event_id"),
        F.format_string("PAT-%09d", F.floor(F.pow(u("patient"), 1.3) * n_patients).cast("long")).alias("patient_id"),
        drug_idx.alias("drug_idx"))
    j = base.join(dr, "drug_idx")
    d, kind = u("defect"), F.floor(u("defect_kind") * 5)
    bad = d < defect_rate
    event_off = -F.floor(u("event_day") * 730)
    late = u("late") < 0.03
    delay_days = F.when(late, 30 + F.floor(u("delay") * 370)).otherwise(F.floor(u("delay") * 5))
    received = (F.to_timestamp(_day(event_off + delay_days)) + F.make_interval(
        hours=F.floor(u("hour") * 24).cast("int"), mins=F.floor(u("minute") * 60).cast("int")))
    severity = pick_weighted(SEVERITY_LEVELS, list(SHARES["severity"].values()), u("severity"))
    severity = F.when(u("sev_case") < 0.02, F.concat(F.upper(severity), F.lit(" "))).otherwise(severity)
    # Most reactions are known for the drug's class; a fifth are any class's.
    terms = [r["term"] for r in drug_classes.select(F.explode("event_types").alias("term")).distinct().orderBy("term").collect()]
    event_type = F.when(u("of_class") < 0.8, F.element_at(
        "event_types", (F.floor(u("term") * F.size("event_types")) + 1).cast("int"))).otherwise(pick(terms, u("any_term")))
    date = F.when(bad & (kind == 2), _day(365 + F.floor(u("future") * 730))).otherwise(_day(event_off))
    date = F.when(u("malformed") < 0.003, pick(["", "2025-13-40", "03/04/2025"], u("bad_form"))).otherwise(date)
    reused = F.format_string("AE-%010d", F.greatest(F.col("id") - 1 - F.floor(u("reuse") * 100), F.lit(0)))
    rows = j.select(
        F.when(bad & (kind == 4), reused).otherwise(F.col("event_id")).alias("event_id"),
        "patient_id", "drug_id", "drug_name", date.alias("event_date"),
        F.when(bad & (kind == 1), F.lit(None).cast("string")).otherwise(event_type).alias("event_type"),
        F.when(bad & (kind == 0), F.lit(None).cast("string")).otherwise(severity).alias("severity"),
        pick_weighted(OUTCOMES, list(SHARES["outcome"].values()), u("outcome")).alias("outcome"),
        pick(REPORTER_TYPES, u("reporter")).alias("reporter_type"),
        F.when(bad & (kind == 3), F.lit(-999)).otherwise(F.greatest(F.floor(exponential(MEAN_ONSET, u("onset"))), F.lit(1)).cast("int"))
        .alias("days_to_onset"),
        received.alias("received_at"), u("copy").alias("_copy"))
    copies = rows.filter(F.col("_copy") < 0.005)
    return rows.unionByName(copies).drop("_copy")


def conditions(spark: SparkSession, n: int, n_patients: int, seed: int = 42, defect_rate: float = 0.05) -> DataFrame:
    u = partial(draw, seed, "conditions")
    d, kind = u("defect"), F.floor(u("defect_kind") * 3)
    bad = d < defect_rate
    name = pick(CONDITION_NAMES, u("name"))
    name = F.when(u("title") < 0.01, F.initcap(F.regexp_replace(name, "_", " "))).otherwise(name)
    reused = F.format_string("CND-%09d", F.greatest(F.col("id") - 1, F.lit(0)))
    return spark.range(n).select(
        F.when(bad & (kind == 2), reused).otherwise(F.format_string("CND-%09d", F.col("id"))).alias("condition_id"),
        F.format_string("PAT-%09d", F.floor(u("patient") * n_patients).cast("long")).alias("patient_id"),
        F.when(bad & (kind == 0), F.lit(None).cast("string")).otherwise(name).alias("condition_name"),
        F.when(bad & (kind == 1), _day(365 + F.floor(u("future") * 1460)))
        .otherwise(_day(-F.floor(u("dx") * 3650))).alias("diagnosis_date"))


def prescriptions(spark: SparkSession, n: int, n_patients: int, drugs: DataFrame, drug_classes: DataFrame,
                  seed: int = 42, defect_rate: float = 0.05) -> DataFrame:
    u = partial(draw, seed, "prescriptions")
    dr = _indexed(drugs, drug_classes)
    n_drugs = dr.count()
    base = spark.range(n).select("id", F.floor(u("drug") * n_drugs).cast("int").alias("drug_idx"))
    j = base.join(dr, "drug_idx")
    d, kind = u("defect"), F.floor(u("defect_kind") * 4)
    bad = d < defect_rate
    start_off = -F.floor(u("start") * 900)
    length = F.floor(between(7, exponential(MEAN_TREATMENT, u("length")), 730))
    dose = F.round(F.col("dose_min") + u("dose") * (F.col("dose_max") - F.col("dose_min")), 1)
    return j.select(
        F.when(bad & (kind == 3), F.format_string("RX-%09d", F.greatest(F.col("id") - 1, F.lit(0))))
        .otherwise(F.format_string("RX-%09d", F.col("id"))).alias("rx_id"),
        F.format_string("PAT-%09d", F.floor(u("patient") * n_patients).cast("long")).alias("patient_id"),
        "drug_id", "drug_name", _day(start_off).alias("start_date"),
        F.when(bad & (kind == 0), _day(start_off - 1 - F.floor(u("neg") * 30)))
        .otherwise(_day(start_off + length)).alias("end_date"),
        F.when(bad & (kind == 1), F.lit(None).cast("double")).when(bad & (kind == 2), F.lit(-100.0))
        .otherwise(dose).alias("dosage_mg"),
        pick_weighted(FREQUENCIES, list(SHARES["frequency"].values()), u("frequency")).alias("frequency"))


def expected_shares(drug_classes: DataFrame) -> list[tuple[str, str, str, float, Column, Column]]:
    """(table, column, value, expected share, the value's test, the test of a valid value) of every distribution drawn above."""
    severity = F.lower(F.trim("severity"))
    readings = {"adverse_events": {"severity": severity, "outcome": F.col("outcome")}, "prescriptions": {"frequency": F.col("frequency")},
                "patients": {"country": canonical_country("country")}}
    checks = [(table, column, value, share, reading == value, reading.isin(*SHARES[column]))
              for table, columns in readings.items() for column, reading in columns.items() for value, share in SHARES[column].items()]
    onset, gender = F.col("days_to_onset"), canonical_gender("gender")
    checks += [("adverse_events", "days_to_onset", f"<{MEAN_ONSET}", 0.632, onset < MEAN_ONSET, onset >= 0),
               ("patients", "age", f"<{MEAN_AGE}", 0.5, F.col("age") < MEAN_AGE, F.col("age").isNotNull())]
    checks += [("patients", "gender", value, 0.5, gender == value, gender.isNotNull()) for value in ("M", "F")]
    names = [r["drug_class"] for r in drug_classes.select("drug_class").collect()]
    return checks + [("drugs", "drug_class", name, 1 / len(names), F.col("drug_class") == name, F.col("drug_class").isNotNull()) for name in names]


def observed_shares(table: DataFrame, name: str, drug_classes: DataFrame) -> DataFrame:
    """Expected and observed shares of the values of generated table ``name``; each is counted in the same pass."""
    checks = [c for c in expected_shares(drug_classes) if c[0] == name]
    counts = [F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(value).alias("value"),
                       F.count("*").alias("table_rows"), F.lit(share).cast("double").alias("expected_share"),
                       F.try_divide(F.count_if(hit & valid), F.count_if(valid)).alias("observed_share"))
              for _, column, value, share, hit, valid in checks]
    return table.agg(F.array(*counts).alias("checks")).select(F.inline("checks"))


_FILLER = ["the", "patient", "was", "observed", "during", "follow", "up", "and", "no", "further", "change",
           "noted", "laboratory", "values", "remained", "within", "expected", "range", "after", "dose",
           "adjusted"]


def _prose(seed: int, table: str, field: str, words: int) -> Column:
    """``words`` filler words chosen by hashed draws, as one sentence."""
    pos = F.sequence(F.lit(1), F.lit(words))
    arr = F.array(*[F.lit(w) for w in _FILLER])
    chosen = F.transform(pos, lambda i: F.element_at(arr, (F.pmod(
        F.xxhash64(F.lit(seed), F.lit(table), F.lit(field), F.col("id"), i), F.lit(len(_FILLER))) + 1).cast("int")))
    return F.concat(F.initcap(F.array_join(chosen, " ")), F.lit("."))


def _term(c: Column) -> Column:
    return F.regexp_replace(c, "_", " ")


def documents(spark: SparkSession, drugs: DataFrame, drug_classes: DataFrame, case_reports: int,
              abstracts: int, seed: int = 42) -> DataFrame:
    """One label per drug, ``case_reports`` case reports and ``abstracts`` study abstracts, sections blank-line separated."""
    dr = _indexed(drugs, drug_classes).join(drugs.select("drug_id", "generic_name", "manufacturer"), "drug_id")
    n_drugs = dr.count()
    sep = F.lit("\n\n")
    labels = dr.withColumn("id", F.col("drug_idx").cast("long")).select(
        F.format_string("LBL-%03d", F.col("drug_idx") + 1).alias("doc_id"), F.lit("drug_label").alias("doc_type"),
        "drug_id",
        F.concat(F.lit("Prescribing information: "), F.col("drug_name"), F.lit(" ("), F.col("generic_name"),
                 F.lit(")")).alias("title"),
        F.concat(F.lit("INDICATIONS. "), F.col("drug_name"), F.lit(" is a member of the "), F.col("drug_class"),
                 F.lit(" class. "), _prose(seed, "label", "ind", 30), sep,
                 F.lit("ADVERSE REACTIONS. "), F.array_join(F.transform("event_types", _term), "; "), F.lit("."), sep,
                 F.lit("DOSAGE. "), F.col("dose_min").cast("string"), F.lit(" to "), F.col("dose_max").cast("string"),
                 F.lit(" mg daily."), sep, F.lit("MANUFACTURER. "), F.col("manufacturer"), F.lit(".")).alias("text"))
    u = partial(draw, seed, "case_report")
    cases = (spark.range(case_reports).withColumn("drug_idx", F.floor(u("drug") * n_drugs).cast("int"))
             .join(dr, "drug_idx"))
    term = _term(F.element_at("event_types", (F.floor(u("term") * F.size("event_types")) + 1).cast("int")))
    age = (18 + F.floor(u("age") * 70)).cast("int")
    conds = F.array_join(F.transform(F.array(pick(CONDITION_NAMES, u("c1")), pick(CONDITION_NAMES, u("c2"))),
                                     _term), ", ")
    cases = cases.select(
        F.format_string("CR-%06d", F.col("id") + 1).alias("doc_id"), F.lit("case_report").alias("doc_type"),
        F.when(u("anonymous") < 0.1, F.lit(None).cast("string")).otherwise(F.col("drug_id")).alias("drug_id"),
        F.concat(F.lit("Case report: "), F.initcap(term), F.lit(" after "), F.col("drug_name")).alias("title"),
        F.concat(F.lit("PATIENT. A "), age.cast("string"), F.lit("-year-old "), pick(["male", "female"], u("sex")),
                 F.lit(" from "), pick(COUNTRIES, u("country")), F.lit(" with a history of "), conds, F.lit("."), sep,
                 F.lit("REGIMEN. "), F.col("drug_name"), F.lit(" daily."), sep,
                 F.lit("EVENT. Onset of "), term, F.lit(" after "), (1 + F.floor(u("onset") * 120)).cast("string"),
                 F.lit(" days. "), _prose(seed, "case", "event", 60)).alias("text"))
    v = partial(draw, seed, "literature")
    lit = (spark.range(abstracts).withColumn("drug_idx", F.floor(v("drug") * n_drugs).cast("int")).join(dr, "drug_idx"))
    lterm = _term(F.element_at("event_types", (F.floor(v("term") * F.size("event_types")) + 1).cast("int")))
    lit = lit.select(
        F.format_string("LIT-%05d", F.col("id") + 1).alias("doc_id"), F.lit("literature").alias("doc_type"),
        F.lit(None).cast("string").alias("drug_id"),
        F.concat(F.lit("Incidence of "), lterm, F.lit(" with "), F.col("drug_class"),
                 F.lit(" therapy: a cohort study")).alias("title"),
        F.concat(F.lit("BACKGROUND. Reports of "), lterm, F.lit(" among users of "), F.col("drug_name"),
                 F.lit(". "), _prose(seed, "lit", "bg", 80), sep, F.lit("RESULTS. "),
                 _prose(seed, "lit", "res", 80)).alias("text"))
    created = F.date_format(F.lit(AS_OF).cast("date"), "yyyy-MM-dd")
    return labels.unionByName(cases).unionByName(lit).withColumn("created_date", created)
