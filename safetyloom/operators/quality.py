"""Data-quality audits, rule expectations, column profiles and key discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetyloom import AS_OF
from safetyloom.functions.dates import strict_date
from safetyloom.functions.numeric import half_up_ratio
from safetyloom.operators.cleaning import EVENT_COLUMNS, EVENT_WINNER_ORDER
from safetyloom.operators.dedupe import keep_first
from safetyloom.sources.tables import FILE_COL, ROW_COL


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _stack(pairs: list[tuple[str, str]], name_col: str, value_col: str) -> F.Column:
    body = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return F.expr(f"stack({len(pairs)}, {body}) as ({name_col}, {value_col})")


def dirty_event_audit(raw_events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Counts of three defect kinds in raw reports, with the share of all rows.

    One pass over the table: null severity, a valid event date after
    ``as_of`` (unparseable dates are not future), and negative onset.
    """
    day = strict_date("event_date")
    agg = raw_events.agg(
        _count_if(F.col("severity").isNull()).alias("null_severity"),
        _count_if(day > F.lit(as_of).cast("date")).alias("future_event_date"),
        _count_if(F.col("days_to_onset") < 0).alias("negative_onset"),
        F.count(F.lit(1)).alias("total_rows"))
    checks = ["null_severity", "future_event_date", "negative_onset"]
    long = agg.select("total_rows", _stack([(c, c) for c in checks], "check_name", "bad_rows"))
    return long.select("check_name", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
                       "total_rows", half_up_ratio("bad_rows", "total_rows", 2, scale=100).alias("pct_bad"))


EXPECTATIONS = ["severity_present", "event_type_present", "valid_date", "not_future",
                "onset_non_negative", "first_of_id"]


def judge_expectations(raw_events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every raw report with ``failed_rules``: the names of all expectations it fails.

    A rule fails when its test is false or null.  ``first_of_id`` fails when an
    earlier report with the same event_id passes every other rule; "earlier"
    uses the cleaning order (received_at, then content, then stored
    position), so the rows that fail nothing are exactly the cleaned events.
    The winner per event_id is found by a pre-aggregating ``min`` and joined
    back, so a heavily repeated id never lands whole in one task.
    """
    sev = F.lower(F.trim("severity"))
    et = F.trim("event_type")
    day = strict_date("event_date")
    base = raw_events.select(
        "*",
        (sev.isNotNull() & (sev != "")).alias("_severity_present"),
        (et.isNotNull() & (et != "")).alias("_event_type_present"),
        day.isNotNull().alias("_valid_date"),
        F.coalesce(day <= F.lit(as_of).cast("date"), F.lit(False)).alias("_not_future"),
        F.coalesce(F.col("days_to_onset") >= 0, F.lit(False)).alias("_onset_non_negative"),
        sev.alias("_sev"), et.alias("_et"))
    others = ["_severity_present", "_event_type_present", "_valid_date", "_not_future", "_onset_non_negative"]
    passes = F.lit(True)
    for c in others:
        passes = passes & F.col(c)
    pos = [c for c in (FILE_COL, ROW_COL) if c in raw_events.columns]
    order = [F.col("received_at"), F.col("patient_id"), F.col("drug_id"), F.col("_et"), F.col("_sev"),
             F.col("outcome"), F.col("reporter_type"), F.col("days_to_onset")] + [F.col(c) for c in pos]
    arrival = F.struct(F.col("received_at"), *[F.col(c) for c in pos])
    keyed = (base.withColumn("_key", F.struct(*order)).withColumn("_arrival", arrival)
             .withColumn("_passes", passes))
    winners = (keyed.filter("_passes").groupBy("event_id")
               .agg(F.min("_key").alias("_winner_key"))
               .select("event_id", "_winner_key",
                       F.struct(F.col("_winner_key.received_at"),
                                *[F.col(f"_winner_key.{c}") for c in pos]).alias("_winner_arrival")))
    judged = keyed.join(winners, "event_id", "left")
    # A passing row is first only if it is the winner; any other row only if
    # it arrived before the winner (stored position breaks equal arrival times).
    first = (F.col("_winner_key").isNull()
             | F.when(F.col("_passes"), F.col("_key") == F.col("_winner_key"))
                .otherwise(F.col("_arrival") < F.col("_winner_arrival")))
    flags = [(name, F.col(f"_{name}")) for name in EXPECTATIONS[:-1]] + [("first_of_id", first)]
    failed = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in flags]), lambda x: x.isNotNull())
    return judged.select(*[c for c in raw_events.columns if c not in pos], *pos, failed.alias("failed_rules"))


def expectation_counts(judged: DataFrame) -> DataFrame:
    """Failed rows per expectation and the number of rows that fail none."""
    aggs = [_count_if(F.array_contains("failed_rules", r)).alias(r) for r in EXPECTATIONS]
    agg = judged.agg(*aggs, _count_if(F.size("failed_rules") == 0).alias("kept_rows"))
    return agg.select(_stack([(r, r) for r in EXPECTATIONS], "rule_name", "failed_rows"),
                      F.col("kept_rows")).select(
        "rule_name", F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, rows, nulls, distinct non-null values, minimum and maximum as text.

    Each column is read by itself and reduced to its distinct values with their counts.
    """
    out = None
    for f in df.schema.fields:
        values = df.groupBy(F.col(f"`{f.name}`").alias("v")).agg(F.count(F.lit(1)).alias("n"))
        ordered = f.dataType.typeName() not in ("array", "map", "struct", "binary")
        low, high = (F.min("v"), F.max("v")) if ordered else (F.lit(None), F.lit(None))
        column = values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                            F.count("v").alias("distinct_count"), low.cast("string").alias("min_value"),
                            high.cast("string").alias("max_value"))
        column = column.select(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                               F.lit(f.dataType.simpleString()).alias("data_type"), "*")
        out = column if out is None else out.unionByName(column)
    return out


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per (table, column)."""
    out = None
    for name, df in tables.items():
        p = profile_table(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def discover_relationships(links: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Cardinality, containment and orphans of declared child -> parent key links.

    ``links`` holds (child label, child table, child column, parent label,
    parent table, parent column).  Each side is first reduced to counts per
    key value, so the join compares distinct values, not rows.
    """
    out = None
    for child_label, child, ccol, parent_label, parent, pcol in links:
        c = (child.filter(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("v"))
             .agg(F.count(F.lit(1)).alias("child_n")))
        p = (parent.filter(F.col(pcol).isNotNull()).groupBy(F.col(pcol).alias("v"))
             .agg(F.count(F.lit(1)).alias("parent_n")))
        j = c.join(p, "v", "full")
        row = j.agg(
            F.coalesce(F.sum("child_n"), F.lit(0)).cast("long").alias("child_rows"),
            F.count("child_n").alias("child_distinct"),
            F.count("parent_n").alias("parent_distinct"),
            F.coalesce(F.sum(F.when(F.col("parent_n").isNull(), F.col("child_n"))), F.lit(0)).cast("long")
            .alias("orphan_rows"),
            F.coalesce(F.max(F.when(F.col("parent_n").isNotNull(), F.col("child_n"))), F.lit(0)).cast("long")
            .alias("max_children_per_parent"),
            F.coalesce(F.max("parent_n") <= 1, F.lit(True)).alias("parent_unique"))
        row = row.select(F.lit(child_label).alias("child"), F.lit(parent_label).alias("parent"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def late_report_audit(first_arrivals: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Per vendor and arrival month, the reports that reached us more than ``max_delay_days`` after the event.

    Input is one row per report (its first arrival).  The delay is whole
    calendar days from the event date to the arrival date; a report without
    a valid ISO event date counts in ``reports`` but not in
    ``dated_reports``.  ``late_pct`` is the late share of dated reports in
    percent, two decimals rounded half up.  A single aggregation, combined
    map-side, so a vendor sending a third of the feed costs no more than its
    share of the scan.
    """
    arrival = F.to_date("received_at")
    rows = first_arrivals.select("vendor", F.trunc(arrival, "month").alias("arrival_month"),
                                 F.datediff(arrival, strict_date("event_date")).alias("delay"))
    return (rows.groupBy("vendor", "arrival_month")
            .agg(F.count(F.lit(1)).alias("reports"), F.count("delay").alias("dated_reports"),
                 _count_if(F.col("delay") > max_delay_days).alias("late_reports"),
                 F.max("delay").alias("max_delay_days"))
            .select("vendor", "arrival_month", "reports", "dated_reports", "late_reports",
                    half_up_ratio("late_reports", "dated_reports", 2, 100).alias("late_pct"),
                    "max_delay_days"))
