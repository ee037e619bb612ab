"""Three ways to take in vendor fields that appear after the report schema was fixed.

Twelve vendors feed one bronze table and each may start sending a field the
others do not (a lot number, a reporter country, a nested reporter object).
The known report fields are always typed the same way; the modes differ only
in where the unexpected fields go:

* ``rescue`` keeps them as one JSON object in ``rescued_data`` (the table
  schema never changes);
* ``evolve`` widens the table: each extra field name seen in the data (up to
  a limit, most frequent first) becomes a string column, null where a
  payload lacks it (objects and arrays keep their JSON text); fields beyond
  the limit stay in ``rescued_data``;
* ``split`` writes one folder per vendor, each row carrying its extra fields
  as a ``map<string,string>`` in ``extra_fields``, so one vendor's new fields
  never touch another vendor's files.

Payloads that are not JSON objects are rejected in every mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetyloom.functions.numeric import half_up_ratio
from safetyloom.streaming.vendor import (KNOWN_FIELDS, PARSED_COLUMNS, TEXT_FIELDS, days_to_onset, parse_vendor_reports,
                                         payload_fields)

MODES = ("rescue", "evolve", "split")
BASE_COLUMNS = [c for c in PARSED_COLUMNS if c != "rescued_data"]


def _payload_map(raw: DataFrame) -> DataFrame:
    return raw.select("ingest_id", "vendor", "received_at", "payload",
                      payload_fields().alias("_m"))


def _typed(m: DataFrame) -> list[F.Column]:
    def value(key: str) -> F.Column:
        return F.try_element_at(F.col("_m"), F.lit(key))
    return ["ingest_id", "vendor", "received_at",
            *[F.try_variant_get(value(k), "$", "string").alias(k) for k in TEXT_FIELDS],
            days_to_onset(value("days_to_onset")).alias("days_to_onset")]


def _extras() -> F.Column:
    """Fields outside the known report fields, each value as text."""
    rest = F.map_filter(F.col("_m"), lambda k, v: ~k.isin(*KNOWN_FIELDS))
    return F.transform_values(rest, lambda k, v: F.try_variant_get(v, "$", "string"))


def _column_names(extra: list[str]) -> dict[str, str]:
    """Column name per extra field; a name equal to a taken one up to case gets a numbered suffix."""
    taken = {c.lower() for c in PARSED_COLUMNS} | {"extra_fields"}
    names = {}
    for key in extra:
        name, n = key, 1
        while name.lower() in taken:
            n += 1
            name = f"{key}_{n}"
        taken.add(name.lower())
        names[key] = name
    return names


def ingest_with_drift(raw: DataFrame, mode: str = "evolve", extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed vendor rows in the chosen ``mode`` and the rejected payloads.

    ``evolve`` and ``split`` keep every field that a vendor adds in the map
    ``extra_fields``, so the table's columns do not depend on the data.  Fields
    named in ``extra`` become columns of their own instead.  ``rescue`` keeps
    the added fields as one JSON text.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if mode == "rescue":
        return parse_vendor_reports(raw)
    m = _payload_map(raw)
    ok = m.filter(F.col("_m").isNotNull())
    rejected = m.filter(F.col("_m").isNull()).select("ingest_id", "vendor", "received_at", "payload")
    own = [F.try_variant_get(F.try_element_at(F.col("_m"), F.lit(key)), "$", "string").alias(name)
           for key, name in _column_names(list(extra)).items()]
    rest = F.map_filter(_extras(), lambda k, v: ~k.isin(*extra)) if extra else _extras()
    rows = ok.select(*_typed(ok), *own, rest.alias("extra_fields"))
    return rows.withColumn("extra_fields", F.when(F.size("extra_fields") > 0, F.col("extra_fields"))), rejected


def write_split(rows: DataFrame, path: str) -> None:
    """Write ``split`` rows with one sub-folder per vendor.

    Rows are range-partitioned on (vendor, hash of ingest id), so each task
    writes into one or a few vendor folders and a vendor holding a third of
    the feed is split over as many tasks as its share of the rows needs.
    """
    (rows.repartitionByRange("vendor", F.xxhash64("ingest_id"))
     .write.mode("overwrite").partitionBy("vendor").parquet(path))


def drift_report(raw: DataFrame) -> DataFrame:
    """Per vendor, arrival month and extra field: how many valid payloads carried it, out of how many, and when first.

    One scan: each payload is exploded into its extra field names plus one
    null marker, so the same aggregate yields per-field counts and the
    month's total (the marker rows); a vendor sending a third of the feed is
    reduced by partial aggregation before the shuffle.  ``share_pct`` is the
    field's share of the month's valid payloads in percent, two decimals
    rounded half up.
    """
    extras = F.filter(F.map_keys("_m"), lambda k: ~k.isin(*KNOWN_FIELDS))
    names = F.concat(F.array(F.lit(None).cast("string")), extras)
    counted = (_payload_map(raw).filter(F.col("_m").isNotNull())
               .select("vendor", F.trunc(F.to_date("received_at"), "month").alias("arrival_month"), "received_at",
                       F.explode(names).alias("field_name"))
               .groupBy("vendor", "arrival_month", "field_name")
               .agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_seen_at")))
    totals = counted.filter(F.col("field_name").isNull()).select("vendor", "arrival_month",
                                                                F.col("n").alias("payloads"))
    fields = counted.filter(F.col("field_name").isNotNull())
    return (fields.join(totals, ["vendor", "arrival_month"])
            .select("vendor", "arrival_month", "field_name", F.col("n").alias("payloads_with_field"), "payloads",
                    half_up_ratio("n", "payloads", 2, 100).alias("share_pct"), "first_seen_at"))
