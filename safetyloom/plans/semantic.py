"""The question-answering surface: a metric report, SQL views and functions, and answer scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safetyloom.operators import joins as J
from safetyloom.operators import reports as R
from safetyloom.operators import semantic as SEM
from safetyloom.operators.spelling import resolve_terms
from safetyloom.plans import reports
from safetyloom.plans.inputs import clean_conditions, clean_events, clean_patients, clean_prescriptions, raw

DEFAULT_REQUEST = {"measures": ["events", "serious rate", "deaths", "prescriptions", "average dose", "treated patients"],
                   "dimensions": ["class", "country"], "filters": []}


def metric_report(spark: SparkSession, root: str, measures: list[str] | None = None,
                  dimensions: list[str] | None = None, filters: list[tuple[str, str, object]] | None = None
                  ) -> DataFrame:
    """Named measures by named dimensions over cleaned events, prescriptions and conditions, joined to drugs and cleaned patients."""
    req = DEFAULT_REQUEST
    facts = {"events": clean_events(spark, root), "prescriptions": clean_prescriptions(spark, root), "conditions": clean_conditions(spark, root)}
    return SEM.metric_report(facts, raw(spark, root, "drugs"), clean_patients(spark, root),
                             measures or req["measures"], dimensions or req["dimensions"],
                             req["filters"] if filters is None else filters)


def resolve_search_terms(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """The stored value nearest to each filter value that users typed."""
    drugs = raw(spark, root, "drugs")
    columns = {name: drugs for name in ("drug_name", "generic_name", "drug_class", "manufacturer")}
    columns |= {"event_type": clean_events(spark, root), "condition_name": clean_conditions(spark, root)}
    values = [table.select(F.lit(name).alias("column_name"), F.col(name).alias("value")).distinct() for name, table in columns.items()]
    return resolve_terms(raw(spark, root, "search_terms"), reduce(DataFrame.unionByName, values), max_distance)


# The business rules as SQL functions, for analysts and question-answering tools.
SQL_FUNCTIONS = {
    "severity_score": ("s STRING", "DOUBLE",
                       "CASE lower(trim(s)) WHEN 'mild' THEN 1.0D WHEN 'moderate' THEN 2.0D "
                       "WHEN 'severe' THEN 3.0D ELSE 0.0D END"),
    "life_stage": ("age INT", "STRING",
                   "CASE WHEN age IS NULL THEN 'UNKNOWN' WHEN age < 18 THEN 'PEDIATRIC' "
                   "WHEN age < 65 THEN 'ADULT' ELSE 'ELDERLY' END"),
    "age_band": ("age INT", "STRING",
                 "CASE WHEN age IS NULL THEN '65+' WHEN age < 30 THEN 'Under 30' WHEN age < 50 THEN '30-49' "
                 "WHEN age < 65 THEN '50-64' ELSE '65+' END"),
}

SURFACE_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("kind", T.StringType()),
                               T.StructField("definition", T.StringType())])


def sql_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The views of the SQL surface: cleaned and stored tables and their many-to-one relationships."""
    events, patients, drugs = clean_events(spark, root), clean_patients(spark, root), raw(spark, root, "drugs")
    prescriptions, conditions = clean_prescriptions(spark, root), clean_conditions(spark, root)
    return {
        "adverse_events": events,
        "adverse_events_raw": raw(spark, root, "adverse_events"),
        "patients": patients,
        "patients_raw": raw(spark, root, "patients"),
        "drugs": drugs,
        "drug_classes": raw(spark, root, "drug_classes"),
        "prescriptions": prescriptions,
        "prescriptions_raw": raw(spark, root, "prescriptions"),
        "conditions": conditions,
        "conditions_raw": raw(spark, root, "conditions"),
        "events_with_drugs": J.events_with_drugs(events, drugs),
        "events_with_patients": J.events_with_patients(events, patients),
        "prescriptions_with_drugs": J.prescriptions_with_drugs(prescriptions, drugs),
        "prescriptions_with_patients": J.prescriptions_with_patients(prescriptions, patients),
        "conditions_with_patients": J.conditions_with_patients(conditions, patients),
        "summary_with_drugs": J.summary_with_drugs(R.drug_safety_summary(events), drugs),
    }


def register_sql_surface(spark: SparkSession, root: str) -> DataFrame:
    """Register the tables as temporary views and the rules as SQL functions; list what was registered.

    The functions are SQL-bodied, so Catalyst inlines them into the plan and
    they run in generated code like any built-in expression.  Views named
    after a table hold its cleaned form; ``*_raw`` views the table as stored.
    """
    views = sql_views(spark, root)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, (args, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")
    rows = [(n, "view", ", ".join(df.columns)) for n, df in views.items()]
    rows += [(n, "function", f"{n}({a}) RETURNS {r}") for n, (a, r, _) in SQL_FUNCTIONS.items()]
    return spark.createDataFrame(rows, SURFACE_SCHEMA)


# Question set: tier, curated answer (a report job) and a candidate answer as SQL over the surface.
QUESTIONS = {
    "top_serious_rate_drugs": ("core", reports.top_serious_rate_drugs, """
        SELECT d.drug_name, d.drug_class, CAST(sum(CASE WHEN e.severity IN ('severe', 'life-threatening')
               THEN 1 ELSE 0 END) AS BIGINT) AS serious_event_count, count(*) AS total_event_count,
               round(100.0 * sum(CASE WHEN e.severity IN ('severe', 'life-threatening') THEN 1 ELSE 0 END)
                     / count(*), 2) AS serious_event_rate_pct
        FROM adverse_events e JOIN drugs d ON e.drug_id = d.drug_id GROUP BY d.drug_name, d.drug_class
        ORDER BY serious_event_rate_pct DESC, drug_name LIMIT 10"""),
    "monthly_trend": ("core", reports.monthly_trend, """
        SELECT trunc(event_date, 'MM') AS event_month, count(*) AS event_count FROM adverse_events
        WHERE drug_name = 'Tipraix' GROUP BY 1 ORDER BY 1"""),
    "top_events_for_class": ("core", reports.top_events_for_class, """
        SELECT e.event_type, count(*) AS event_count FROM adverse_events e JOIN drugs d ON e.drug_id = d.drug_id
        WHERE d.drug_class = 'SSRI' GROUP BY e.event_type ORDER BY event_count DESC, event_type LIMIT 10"""),
    "fatal_by_class": ("core", reports.fatal_by_class, """
        SELECT d.drug_class, count(*) AS fatal_event_count FROM adverse_events e JOIN drugs d
        ON e.drug_id = d.drug_id WHERE e.outcome = 'fatal' GROUP BY d.drug_class"""),
    "onset_by_drug": ("core", reports.onset_by_drug, """
        SELECT drug_name, round(avg(days_to_onset), 1) AS avg_days_to_onset, count(*) AS event_count
        FROM adverse_events WHERE event_type = 'dizziness' GROUP BY drug_name"""),
    "drug_safety_profile": ("core", reports.drug_safety_profile, """
        SELECT severity, outcome, count(*) AS event_count FROM adverse_events WHERE drug_name = 'Tipraix'
        GROUP BY severity, outcome"""),
    "events_by_demographics": ("core", reports.events_by_demographics, """
        SELECT p.country, p.gender, count(*) AS event_count, round(avg(p.age), 1) AS avg_age
        FROM adverse_events e JOIN patients_raw p ON e.patient_id = p.patient_id WHERE p.gender IS NOT NULL
        GROUP BY p.country, p.gender"""),
    "severity_distribution": ("stretch", reports.severity_distribution, """
        SELECT severity, count(*) AS event_count FROM adverse_events GROUP BY severity"""),
    "events_by_country": ("stretch", reports.events_by_country, """
        SELECT p.country, count(*) AS event_count FROM adverse_events e JOIN patients_raw p
        ON e.patient_id = p.patient_id GROUP BY p.country"""),
    "avg_dosage_by_class": ("stretch", reports.avg_dosage_by_class, """
        SELECT d.drug_class, round(avg(r.dosage_mg), 1) AS avg_dosage_mg FROM prescriptions_raw r
        JOIN drugs d ON r.drug_id = d.drug_id GROUP BY d.drug_class"""),
    "fatal_by_country": ("stretch", reports.fatal_by_country, """
        SELECT p.country, count(*) AS fatal_event_count FROM adverse_events e JOIN patients_raw p
        ON e.patient_id = p.patient_id WHERE e.outcome = 'fatal' GROUP BY p.country"""),
    "top_fatal_event_types": ("stretch", reports.top_fatal_event_types, """
        SELECT event_type, count(*) AS fatal_count FROM adverse_events WHERE outcome = 'fatal'
        GROUP BY event_type ORDER BY fatal_count DESC, event_type LIMIT 10"""),
    "recent_trend": ("stretch", reports.recent_trend, """
        SELECT trunc(event_date, 'MM') AS event_month, count(*) AS event_count FROM adverse_events
        WHERE drug_name = 'Tipraix' AND event_date > add_months(DATE'2026-03-15', -6)
          AND event_date <= DATE'2026-03-15' GROUP BY 1"""),
}

TARGETS = {"core": 0.8, "stretch": 0.6}

SCORE_SCHEMA = T.StructType([T.StructField("question", T.StringType()), T.StructField("tier", T.StringType())])


def _canonical_rows(df: DataFrame, question: str, side: str, digits: int) -> DataFrame:
    """Each row as one JSON text, tagged with question and side.

    Fractional values of any type become doubles rounded to ``digits``, so
    a decimal answer equals a double answer of the same value.
    """
    fractional = (T.DoubleType, T.FloatType, T.DecimalType)
    cols = [F.round(F.col(f.name).cast("double"), digits).alias(f.name) if isinstance(f.dataType, fractional)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(F.lit(question).alias("question"), F.lit(side).alias("side"),
                     F.to_json(F.struct(*cols)).alias("row"))


def score_answers(spark: SparkSession, candidates: dict[str, DataFrame], truths: dict[str, DataFrame],
                  tiers: dict[str, str], targets: dict[str, float] = TARGETS, digits: int = 6) -> DataFrame:
    """Pass rate per tier: a question passes when its candidate equals the truth as a multiset of rows.

    Column names must match in order; values compare exactly, doubles after
    rounding.  All questions are compared in one job: rows become JSON texts,
    are counted per (question, row) on each side, and any count difference
    fails the question.
    """
    union, shape_ok = None, {}
    for q, truth in truths.items():
        cand = candidates.get(q)
        shape_ok[q] = cand is not None and cand.columns == truth.columns
        parts = [_canonical_rows(truth, q, "truth", digits)]
        if shape_ok[q]:
            parts.append(_canonical_rows(cand, q, "candidate", digits))
        for p in parts:
            union = p if union is None else union.unionByName(p)
    diffs = (union.groupBy("question", "row")
             .agg(F.sum(F.when(F.col("side") == "truth", 1).otherwise(0)).alias("t"),
                  F.sum(F.when(F.col("side") == "candidate", 1).otherwise(0)).alias("c"))
             .groupBy("question").agg(F.sum(F.when(F.col("t") != F.col("c"), 1).otherwise(0)).alias("bad")))
    qs = spark.createDataFrame([(q, tiers[q]) for q in truths], SCORE_SCHEMA)
    shapes = spark.createDataFrame([(q, ok) for q, ok in shape_ok.items()], "question string, shape_ok boolean")
    judged = (qs.join(shapes, "question").join(diffs, "question", "left")
              .withColumn("passed", F.col("shape_ok") & (F.coalesce("bad", F.lit(0)) == 0)))
    target = F.create_map(*[F.lit(x) for kv in targets.items() for x in kv])
    return (judged.groupBy("tier").agg(F.count(F.lit(1)).alias("questions"),
                                       F.sum(F.col("passed").cast("int")).cast("long").alias("passed"),
                                       F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("question"))))
                                       .alias("failed_questions"))
            .withColumn("pass_rate", F.col("passed") / F.col("questions"))
            .withColumn("target", F.try_element_at(target, F.col("tier")))
            .withColumn("meets_target", F.col("pass_rate") >= F.col("target")))


def score_question_set(spark: SparkSession, root: str) -> DataFrame:
    """Score the SQL answers of the question set against the curated report jobs."""
    register_sql_surface(spark, root)
    truths = {q: fn(spark, root) for q, (_, fn, _) in QUESTIONS.items()}
    candidates = {q: spark.sql(sql) for q, (_, _, sql) in QUESTIONS.items()}
    return score_answers(spark, candidates, truths, {q: t for q, (t, _, _) in QUESTIONS.items()})
