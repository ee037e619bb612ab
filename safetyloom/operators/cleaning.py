"""Validation, normalisation and de-duplication of the raw tables.

Each cleaner applies row-level rules first and de-duplicates afterwards, so a
broken copy of a report never displaces a valid one.  Cleaners that drop rows
can also return the dropped rows with the rule they failed, so kept plus
quarantined always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom import AS_OF
from safetyloom.functions.dates import strict_date
from safetyloom.functions.text import normalise_term
from safetyloom.operators.dedupe import keep_first, resolve_repeats, split_repeated
from safetyloom.sources.tables import FILE_COL, ROW_COL
from safetyloom.vocab import COUNTRIES, COUNTRY_ALIASES, GENDER_ALIASES, GENDERS

EVENT_COLUMNS = ["event_id", "patient_id", "drug_id", "drug_name", "event_date", "event_type",
                 "severity", "outcome", "reporter_type", "days_to_onset", "received_at"]

# Tie-breaking order among valid reports sharing an event_id: first received,
# then the smallest report content.
EVENT_WINNER_ORDER = ["received_at", "patient_id", "drug_id", "event_type", "severity", "outcome",
                      "reporter_type", "days_to_onset"]

EVENT_RULES = ["severity_missing", "event_type_missing", "invalid_event_date", "future_event_date",
               "negative_onset"]

DUPLICATE_RULE = "duplicate_id"


def _position_cols(df: DataFrame) -> list[str]:
    return [c for c in (FILE_COL, ROW_COL) if c in df.columns]


def _first_failed(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check (a check fails when false or null), else null."""
    expr = None
    for name, ok in reversed(checks):
        failed = F.coalesce(~ok, F.lit(True))
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def tag_adverse_events(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Normalise raw reports and name the first rule each one fails (``failed_rule``).

    severity is trimmed and lower-cased, event_type trimmed, event_date parsed
    strictly into ``event_day``.  Rules, in order: severity present, event type
    present, valid date, not after ``as_of``, non-negative onset.
    """
    severity = F.lower(F.trim("severity"))
    event_type = F.trim("event_type")
    day = strict_date("event_date")
    checks = [
        ("severity_missing", severity.isNotNull() & (severity != "")),
        ("event_type_missing", event_type.isNotNull() & (event_type != "")),
        ("invalid_event_date", day.isNotNull()),
        ("future_event_date", day <= F.lit(as_of).cast("date")),
        ("negative_onset", F.col("days_to_onset") >= 0),
    ]
    return (raw.withColumns({"severity": severity, "event_type": event_type, "event_day": day})
               .withColumn("failed_rule", _first_failed(checks)))


def split_adverse_events(raw: DataFrame, as_of: str = AS_OF, both: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cleaned events and the quarantined raw rows with ``failed_rule``.

    A valid report that loses the per-event_id contest is quarantined as
    ``duplicate_id``.  Needs the stored row position (``_file``, ``_row``) to
    tell exact copies apart; without it only the cleaned side is exact.  With
    ``both``, for jobs that write both sides, ``raw`` is read less often.
    """
    tagged = tag_adverse_events(raw, as_of)
    pos = _position_cols(raw)
    single, repeated = split_repeated(tagged.filter(F.col("failed_rule").isNull()), ["event_id"], reused=both)
    winners = keep_first(repeated.drop("failed_rule"), ["event_id"], EVENT_WINNER_ORDER + pos)
    clean = single.drop("failed_rule").unionByName(winners).select(*[F.col("event_day").alias("event_date") if c == "event_date" else F.col(c)
                             for c in EVENT_COLUMNS])
    rejected = tagged.filter(F.col("failed_rule").isNotNull())
    if pos:
        losers = (repeated.join(winners.select(*pos), pos, "left_anti")
                          .withColumn("failed_rule", F.lit(DUPLICATE_RULE)))
        rejected = rejected.unionByName(losers)
    quarantine = rejected.select(*EVENT_COLUMNS, "failed_rule")
    return clean, quarantine


def clean_adverse_events(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The cleaned event table every report reads.

    Drops reports with a missing severity or event type, an invalid or future
    event date, or negative onset; then keeps one report per event_id: the
    earliest received, ties broken by content, so exact copies collapse.
    event_date becomes a DATE.
    """
    return split_adverse_events(raw, as_of)[0]


def _lookup(key: Column, pairs: dict[str, str]) -> Column:
    table = F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
    return F.try_element_at(table, key)


def canonical_country(col: Column | str) -> Column:
    """Stored country code of a country spelling, or null.

    The value is trimmed and compared case-insensitively with spaces read as
    underscores; ``United States`` and ``United Kingdom`` map to US and UK.
    """
    c = F.col(col) if isinstance(col, str) else col
    pairs = {code.lower(): code for code in COUNTRIES}
    pairs.update({alias: code for alias, code in COUNTRY_ALIASES.items()})
    return _lookup(F.replace(F.lower(F.trim(c)), F.lit(" "), F.lit("_")), pairs)


def canonical_gender(col: Column | str) -> Column:
    """M or F for m/male/f/female in any case with surrounding blanks, else null."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = {code.lower(): code for code in GENDERS}
    pairs.update(GENDER_ALIASES)
    return _lookup(F.lower(F.trim(c)), pairs)


def clean_patients(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Clean patients without dropping any row, so joins lose no events.

    Non-positive weight and invalid or future enrolment dates become null;
    gender and country spellings map to their stored codes (unknown ones to
    null); age is kept as stored.
    """
    enrolled = strict_date("enrollment_date")
    return raw.select(
        "patient_id", "age",
        canonical_gender("gender").alias("gender"),
        F.when(F.col("weight_kg") > 0, F.col("weight_kg")).alias("weight_kg"),
        canonical_country("country").alias("country"),
        F.when(enrolled <= F.lit(as_of).cast("date"), enrolled).alias("enrollment_date"),
    )


def _stored_order(df: DataFrame) -> list[str]:
    pos = _position_cols(df)
    if len(pos) != 2:
        raise ValueError("stored row order needed: read the table with with_position=True")
    return pos


def tag_conditions(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Raw diagnoses, values unchanged, with the first rule each one fails (``failed_rule``)."""
    name, day = normalise_term("condition_name"), strict_date("diagnosis_date")
    return raw.withColumn("failed_rule", _first_failed([
        ("condition_name_missing", name.isNotNull() & (name != "")),
        ("invalid_diagnosis_date", day.isNotNull()),
        ("future_diagnosis_date", day <= F.lit(as_of).cast("date"))]))


def tag_prescriptions(raw: DataFrame) -> DataFrame:
    """Raw prescriptions, values unchanged, with the first rule each one fails (``failed_rule``)."""
    start, end = strict_date("start_date"), strict_date("end_date")
    return raw.withColumn("failed_rule", _first_failed([
        ("invalid_dosage", F.col("dosage_mg") > 0),
        ("invalid_start_date", start.isNotNull()),
        ("invalid_end_date", end.isNotNull()),
        ("end_before_start", end >= start)]))


def split_valid(tagged: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows that pass every rule, as those whose ``key`` occurs once and those whose ``key`` repeats.

    A job that writes both the cleaned table and the dropped rows passes this to both,
    so that the table is searched for repeated keys only once.
    """
    return split_repeated(tagged.filter(F.col("failed_rule").isNull()).drop("failed_rule"), [key], reused=True)


def _first_valid(tagged: DataFrame, key: str, valid: tuple[DataFrame, DataFrame] | None) -> DataFrame:
    passed = tagged.filter(F.col("failed_rule").isNull()).drop("failed_rule")
    return resolve_repeats(passed, [key], _stored_order(tagged), valid)


def dropped_rows(tagged: DataFrame, key: str, valid: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The rows that cleaning leaves out, with ``failed_rule``: those that fail a rule and later rows of a repeated ``key``.

    Rows are told apart by their stored position, so exact copies count one by
    one.  Only keys and positions are shuffled to find the row that was kept.
    ``valid`` is the result of ``split_valid`` where it is at hand.
    """
    pos = _stored_order(tagged)
    _, repeated = valid or split_valid(tagged, key)
    kept = keep_first(repeated.select(key, *pos), [key], pos).select(*pos)
    later = repeated.join(kept, pos, "left_anti").withColumn("failed_rule", F.lit(DUPLICATE_RULE))
    return tagged.filter(F.col("failed_rule").isNotNull()).unionByName(later).drop(*pos)


def clean_conditions(raw: DataFrame, as_of: str = AS_OF, valid: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Valid diagnoses, one row per condition_id (the first in stored row order).

    Names are normalised to lower case with underscores; rows with no name or
    an invalid or future diagnosis date are dropped.  ``valid`` is the result of
    ``split_valid`` where it is at hand.
    """
    return _first_valid(tag_conditions(raw, as_of), "condition_id", valid).select(
        "condition_id", "patient_id", normalise_term("condition_name").alias("condition_name"),
        strict_date("diagnosis_date").alias("diagnosis_date"))


def clean_prescriptions(raw: DataFrame, valid: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Valid prescriptions, one row per rx_id (the first in stored row order).

    Drops null or non-positive doses, invalid dates and an end before the
    start; an end date in the future is valid.  ``valid`` is the result of
    ``split_valid`` where it is at hand.
    """
    return _first_valid(tag_prescriptions(raw), "rx_id", valid).select(
        "rx_id", "patient_id", "drug_id", "drug_name", strict_date("start_date").alias("start_date"),
        strict_date("end_date").alias("end_date"), "dosage_mg", "frequency")
