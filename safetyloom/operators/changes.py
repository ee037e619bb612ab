"""Change-data capture over the patient change feed: snapshots, diffs, upserts and history.

Changes are ordered by ``(changed_at, change_id)``, never by arrival, so a
late change lands where it belongs.  Latest-change-per-patient is a
pre-aggregating ``max`` of a struct, so a patient who changes very often is
reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.operators.dedupe import keep_last
from safetyloom.operators.ordered import with_neighbours

ATTRIBUTES = ["age", "gender", "weight_kg", "country"]
CHANGE_ORDER = ["changed_at", "change_id"]


def _ts(value: str) -> Column:
    """A time in UTC, whatever the session's time zone."""
    return F.lit(datetime.fromisoformat(value).replace(tzinfo=timezone.utc))


def snapshot_at(changes: DataFrame, at: str | None) -> DataFrame:
    """Patients as they stood at ``at`` (all changes when null): latest change wins, deletes absent."""
    upto = changes if at is None else changes.filter(F.col("changed_at") <= _ts(at))
    latest = keep_last(upto.select("patient_id", *CHANGE_ORDER, "op", *ATTRIBUTES), ["patient_id"], CHANGE_ORDER)
    return latest.filter(F.col("op") != "delete").select("patient_id", *ATTRIBUTES)


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def change_feed(changes: DataFrame, old_at: str, new_at: str) -> DataFrame:
    """Insert, delete and update rows between the snapshots at ``old_at`` and ``new_at``.

    Both snapshots hold one row per patient, so the full outer join moves one
    row per patient and side.  Nulls compare equal to nulls.
    """
    old = snapshot_at(changes, old_at).select(
        "patient_id", F.lit(True).alias("_old"), *[F.col(a).alias(f"old_{a}") for a in ATTRIBUTES])
    new = snapshot_at(changes, new_at).select(
        "patient_id", F.lit(True).alias("_new"), *[F.col(a).alias(f"new_{a}") for a in ATTRIBUTES])
    j = old.join(new, "patient_id", "full")
    same = F.lit(True)
    for a in ATTRIBUTES:
        same = same & _same(f"old_{a}", f"new_{a}")
    kind = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
            .when(~same, "update"))
    cols = [c for a in ATTRIBUTES for c in (f"old_{a}", f"new_{a}")]
    return (j.withColumn("change_type", kind).filter(F.col("change_type").isNotNull())
            .select("patient_id", "change_type", *cols))


def merge_changes(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Type-1 upsert of the change feed onto the patient table.

    The latest change per patient (by ``changed_at``, ``change_id``) decides:
    a delete removes the patient, an insert or update replaces the four
    attributes (nulls included) and keeps the stored enrolment date.  The
    result depends only on the latest change, so replaying the feed is
    harmless and a late, older update cannot revive a deleted patient.
    """
    latest = keep_last(changes.select("patient_id", *CHANGE_ORDER, "op", *ATTRIBUTES),
                       ["patient_id"], CHANGE_ORDER)
    latest = latest.select("patient_id", F.col("op").alias("_op"),
                           *[F.col(a).alias(f"_c_{a}") for a in ATTRIBUTES])
    base = patients.select("patient_id", *ATTRIBUTES, "enrollment_date")
    j = base.join(latest, "patient_id", "full")
    changed = F.col("_op").isNotNull()
    merged = j.filter(F.coalesce(F.col("_op") != "delete", F.lit(True))).select(
        "patient_id",
        *[F.when(changed, F.col(f"_c_{a}")).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES],
        "enrollment_date")
    return merged


def scd2_history(changes: DataFrame) -> DataFrame:
    """Half-open validity intervals ``[valid_from, valid_to)`` of each patient's demographics.

    Because an ignored change always repeats the open version, a non-delete
    change opens a version exactly when the change before it (in
    ``(changed_at, change_id)`` order) is missing, a delete, or holds other
    values.  Kept versions and deletes are the interval boundaries; each
    version ends at the next boundary.  Both steps look one row back or
    ahead within a patient, computed per patient and day (see
    ``ordered.with_neighbours``), so a patient with a third of all changes
    is not sorted in one task.
    """
    day = F.to_date("changed_at")
    base = changes.select("patient_id", *CHANGE_ORDER, "op", *ATTRIBUTES)
    marked = with_neighbours(base, ["patient_id"], CHANGE_ORDER, ["op", *ATTRIBUTES], day, -1, "_prev_")
    repeats = F.lit(True)
    for a in ATTRIBUTES:
        repeats = repeats & F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
    prev_op = F.col("_prev_op")
    is_delete = F.col("op") == "delete"
    opens = ~is_delete & (prev_op.isNull() | (prev_op == "delete") | ~repeats)
    bounds = marked.filter(F.when(is_delete, True).otherwise(opens)).select(base.columns)
    ends = with_neighbours(bounds, ["patient_id"], CHANGE_ORDER, ["changed_at"], day, 1, "_next_")
    versions = ends.withColumn("valid_to", F.col("_next_changed_at")).filter(F.col("op") != "delete")
    return versions.select("patient_id", *ATTRIBUTES, F.col("changed_at").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def state_at(history: DataFrame, at: str | None) -> DataFrame:
    """The version of each patient valid at ``at`` (the current one when null)."""
    if at is None:
        hit = F.col("is_current")
    else:
        t = _ts(at)
        hit = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.filter(hit).select("patient_id", *ATTRIBUTES, "valid_from")


def audit_demographics(events: DataFrame, history: DataFrame) -> DataFrame:
    """Each event with the patient's demographics at midnight (UTC) of its day, and whether they have changed since.

    A version that covers no midnight can never be asked for.  The others become
    half-open spans of days, so that a patient has at most one for each calendar
    day, however often the demographics change.
    """
    def first_midnight(time: str) -> Column:
        micros, day = f"unix_micros({time})", 86_400_000_000
        return F.expr(f"CAST(({micros} + pmod(-{micros}, {day})) DIV {day} AS INT)")

    version = F.struct(*ATTRIBUTES)
    spans = history.select("patient_id", first_midnight("valid_from").alias("day"), F.struct(
        first_midnight("valid_to").alias("until"), version.alias("version")).alias("opened")).filter("opened.until IS NULL OR day < opened.until")
    days = events.select("patient_id", F.unix_date("event_date").alias("day"), F.lit(True).alias("asked")).distinct()
    placed = spans.unionByName(days, True).withColumn(
        "open", F.expr("last(opened, true) OVER (PARTITION BY patient_id ORDER BY day)")).filter("asked")
    valid = placed.filter("open.until IS NULL OR day < open.until").select(
        "patient_id", F.date_from_unix_date("day").alias("event_date"), F.col("open.version").alias("version"))
    current = history.filter("is_current").select("patient_id", version.alias("current"))
    status = (F.when(F.col("version").isNull(), "unknown").when(F.col("current").isNull(), "removed")
              .when(F.col("version").eqNullSafe(F.col("current")), "unchanged").otherwise("changed"))
    return events.join(valid, ["patient_id", "event_date"], "left").join(current, "patient_id", "left").select(
        "event_id", "patient_id", "event_date", *[F.col(f"version.{a}").alias(a) for a in ATTRIBUTES], status.alias("status"))
