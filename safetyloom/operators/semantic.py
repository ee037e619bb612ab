"""A small semantic layer: named measures and dimensions with synonyms over the declared joins.

A report request names measures, dimensions and filters in words ("deaths and
prescriptions by drug class"); names resolve through synonyms to declared
definitions.  Events, prescriptions and conditions are separate facts: each is
reduced to the join keys and own dimensions of the request first, joined only to the
dimension tables that it uses, and rolled up to the requested dimensions.  The
facts meet there, so none multiplies another.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.functions.numeric import half_up_ratio
from safetyloom.functions.rules import age_band, event_month, event_year, is_fatal, is_serious, life_stage


@dataclass(frozen=True)
class Dimension:
    name: str
    tables: tuple[str, ...]  # "drugs" or "patients", or the facts that hold it themselves
    expr: Column
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Measure:
    name: str
    fact: str
    synonyms: tuple[str, ...] = ()
    partials: tuple[str, ...] = ()
    final: Column | None = None  # from the partials; without them, the measure counts patients


#: The tables that each fact joins, by key.
LINKS = {"events": {"drugs": "drug_id", "patients": "patient_id"}, "prescriptions": {"drugs": "drug_id", "patients": "patient_id"},
         "conditions": {"patients": "patient_id"}}


def _partials() -> dict[str, Column]:
    """Additive partial aggregates the measures are built from."""
    return {
        "_n": F.count(F.lit(1)),
        "_serious": F.count_if(is_serious()),
        "_fatal": F.count_if(is_fatal()),
        "_onset": F.sum("days_to_onset"),
        "_rx": F.count(F.lit(1)),
        "_dose": F.sum("dosage_mg"),
        "_diagnoses": F.count(F.lit(1)),
    }


def _dims() -> list[Dimension]:
    events, drugs, patients = ("events",), ("drugs",), ("patients",)
    return [
        Dimension("drug_name", ("events", "prescriptions"), F.col("drug_name"), ("drug", "medication", "product")),
        Dimension("event_type", events, F.col("event_type"), ("reaction", "adverse_event_type", "event")),
        Dimension("severity", events, F.col("severity"), ("seriousness_level",)),
        Dimension("outcome", events, F.col("outcome"), ("result",)),
        Dimension("reporter_type", events, F.col("reporter_type"), ("reporter", "source")),
        Dimension("event_month", events, event_month("event_date"), ("month",)),
        Dimension("event_year", events, event_year("event_date"), ("year",)),
        Dimension("frequency", ("prescriptions",), F.col("frequency"), ("intake", "dosing_frequency")),
        Dimension("condition_name", ("conditions",), F.col("condition_name"), ("condition", "diagnosis", "comorbidity")),
        Dimension("drug_class", drugs, F.col("drug_class"), ("class", "therapeutic_class")),
        Dimension("route", drugs, F.col("route"), ("administration_route",)),
        Dimension("manufacturer", drugs, F.col("manufacturer"), ("maker", "company")),
        Dimension("country", patients, F.col("country"), ("nation", "patient_country")),
        Dimension("gender", patients, F.col("gender"), ("sex",)),
        Dimension("age_band", patients, age_band("age"), ("age_group_band",)),
        Dimension("life_stage", patients, life_stage("age"), ("age_group",)),
    ]


def _measures() -> list[Measure]:
    n, s, f, o, rx, dose = (F.col(c) for c in ("_n", "_serious", "_fatal", "_onset", "_rx", "_dose"))
    return [
        Measure("total_events", "events", ("events", "event_count", "adverse_events", "number_of_events", "reports"), ("_n",), n),
        Measure("serious_event_count", "events", ("serious_events", "serious"), ("_serious",), s),
        Measure("fatal_event_count", "events", ("deaths", "fatalities", "fatal_events"), ("_fatal",), f),
        Measure("serious_event_rate_pct", "events", ("serious_rate", "serious_event_rate"), ("_n", "_serious"),
                half_up_ratio(s, n, 2, scale=100)),
        Measure("fatal_rate_pct", "events", ("fatal_rate", "death_rate", "mortality"), ("_n", "_fatal"), half_up_ratio(f, n, 2, scale=100)),
        Measure("avg_days_to_onset", "events", ("onset", "mean_onset", "time_to_onset"), ("_n", "_onset"), half_up_ratio(o, n, 1)),
        Measure("patient_count", "events", ("patients", "distinct_patients")),
        Measure("total_prescriptions", "prescriptions", ("prescriptions", "prescription_count"), ("_rx",), rx),
        Measure("avg_dosage_mg", "prescriptions", ("average_dose", "dose", "dosage"), ("_rx", "_dose"), F.when(rx > 0, dose / rx)),
        Measure("treated_patient_count", "prescriptions", ("treated_patients", "patients_treated")),
        Measure("total_conditions", "conditions", ("conditions", "diagnoses", "condition_count"), ("_diagnoses",), F.col("_diagnoses")),
        Measure("diagnosed_patient_count", "conditions", ("diagnosed_patients", "patients_diagnosed")),
    ]


def _key(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


@dataclass
class SemanticModel:
    dimensions: dict[str, Dimension] = field(default_factory=dict)
    measures: dict[str, Measure] = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)

    @classmethod
    def default(cls) -> "SemanticModel":
        m = cls()
        for d in _dims():
            m.dimensions[d.name] = d
            for alias in (d.name,) + d.synonyms:
                m.names[_key(alias)] = d.name
        for x in _measures():
            m.measures[x.name] = x
            for alias in (x.name,) + x.synonyms:
                m.names[_key(alias)] = x.name
        return m

    def resolve(self, name: str, kind: str) -> str:
        target = self.names.get(_key(name))
        pool = self.dimensions if kind == "dimension" else self.measures
        if target not in pool:
            raise ValueError(f"unknown {kind} {name!r}; known: {sorted(pool)}")
        return target


OPS = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
       "<": lambda c, v: c < v, "<=": lambda c, v: c <= v, "in": lambda c, v: c.isin(*v)}


def _fact_report(fact: str, rows: DataFrame, lookups: dict[str, DataFrame], measures: list[Measure], dimensions: list[Dimension],
                 filters: list[tuple[Dimension, str, object]]) -> DataFrame:
    """Partials and patient counts of one fact by ``dimensions``."""
    used = [*dimensions, *[d for d, _, _ in filters]]
    for d in used:
        if fact not in d.tables and not LINKS[fact].keys() & set(d.tables):
            raise ValueError(f"{measures[0].name} has no {d.name}")
    for d, op, value in filters:
        if fact in d.tables:
            rows = rows.filter(OPS[op](d.expr, value))
    joined = {t: key for t, key in LINKS[fact].items()
              if any(t in d.tables for d in used)}
    counts = [m for m in measures if not m.partials]
    keys = sorted({*joined.values(), *(["patient_id"] if counts else [])})
    partials = sorted({p for m in measures for p in m.partials})
    grain = rows.groupBy(*keys, *[d.expr.alias(d.name) for d in dimensions if fact in d.tables]).agg(
        F.count(F.lit(1)).alias("_rows"), *[_partials()[p].alias(p) for p in partials])
    for table, key in joined.items():
        lookup = lookups[table]
        for d, op, value in filters:
            if table in d.tables:
                lookup = lookup.filter(OPS[op](d.expr, value))
        grain = grain.join(lookup.select(key, *[d.expr.alias(d.name) for d in dimensions if table in d.tables]), key)
    return grain.groupBy(*[d.name for d in dimensions]).agg(
        F.sum("_rows").alias("_rows"), *[F.sum(p).alias(p) for p in partials], *[F.count_distinct("patient_id").alias(m.name) for m in counts])


def metric_report(facts: dict[str, DataFrame], drugs: DataFrame, patients: DataFrame, measures: list[str],
                  dimensions: list[str], filters: list[tuple[str, str, object]] = (),
                  model: SemanticModel | None = None) -> DataFrame:
    """Requested measures by requested dimensions over the cleaned ``facts`` (events, prescriptions, conditions), with filters.

    Names may be synonyms.  Filters on a fact's own dimensions apply to its
    rows; filters on drug or patient dimensions restrict that dimension table
    before its join, so they reach the scan and shrink the join.  A measure
    whose fact lacks a requested dimension or filter raises ValueError.
    """
    model = model or SemanticModel.default()
    ms = [model.measures[model.resolve(m, "measure")] for m in measures]
    ds = [model.dimensions[model.resolve(d, "dimension")] for d in dimensions]
    fs = [(model.dimensions[model.resolve(d, "dimension")], op, v) for d, op, v in filters]
    lookups = {"drugs": drugs, "patients": patients}
    reports = [_fact_report(fact, facts[fact], lookups, [m for m in ms if m.fact == fact], ds, fs) for fact in LINKS if any(m.fact == fact for m in ms)]
    together = reduce(lambda a, b: a.unionByName(b, True), reports)
    names = [d.name for d in ds]
    summed = [c for c in together.columns if c not in names]
    total = together.groupBy(*names).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in summed]).filter("_rows > 0")
    return total.select(*names, *[(F.col(m.name) if m.final is None else m.final).alias(m.name) for m in ms])
