"""The adverse-event stream: bronze rows, silver events and gold daily tables, one batch at a time.

Every micro-batch passes through three layers.  Bronze keeps its rows as they
came; silver is made from the written bronze rows, gold from the written silver
rows.  All tables only ever grow (``BatchTables``), so a batch writes about as much
as it received, however old the reports are that arrive in it:

* silver holds each report that became the winner of its event_id, with what it
  ``replaced``; a row that a later batch replaced is left out when silver is read
* gold holds by how much a batch changed each daily figure; reading adds them up

No event-time watermark gates validity, so a future-dated or malformed report is simply
quarantined and never holds back the reports behind it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safetyloom import AS_OF
from safetyloom.functions.rules import is_fatal, is_serious
from safetyloom.operators.cleaning import EVENT_COLUMNS, EVENT_WINNER_ORDER, tag_adverse_events
from safetyloom.operators.dedupe import resolve_repeats
from safetyloom.sources.tables import FILE_COL
from safetyloom.streaming.batches import REPLACING, BatchTables, present, winners
from safetyloom.streaming.hours import ClosingTime, OperatingHours

SILVER_COLUMNS = ["event_id", "patient_id", "drug_id", "drug_name", "drug_class", "event_date", "event_type",
                  "severity", "outcome", "reporter_type", "days_to_onset", "received_at", "age", "gender",
                  "country"]

BRONZE_COLUMNS = EVENT_COLUMNS + ["source_file", "ingested_at"]


def bronze_frame(stream: DataFrame) -> DataFrame:
    """Raw rows unchanged plus the file they came from and the ingest time."""
    return stream.select(*EVENT_COLUMNS, F.col(FILE_COL).alias("source_file"),
                         F.current_timestamp().alias("ingested_at"))


def run_bronze(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append the stream to the bronze Parquet table until all available input is in."""
    query = (bronze_frame(stream).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
    query.awaitTermination()


def active_rx_deltas(clean_prescriptions: DataFrame) -> DataFrame:
    """Per drug and day, the change in active prescriptions: +1 on the start day, -1 after the end day.

    Pre-aggregated to one row per (drug, day), so its size is bounded by
    drugs times calendar days whatever the number of prescriptions.
    """
    starts = clean_prescriptions.select("drug_id", F.col("start_date").alias("day"), F.lit(1).alias("delta"))
    ends = clean_prescriptions.select("drug_id", F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("delta"))
    return starts.unionByName(ends).groupBy("drug_id", "day").agg(F.sum("delta").cast("long").alias("delta"))


def active_rx_on(pairs: DataFrame, deltas: DataFrame) -> DataFrame:
    """``active_rx`` for each (event_date, drug_id) pair: prescriptions with start <= day <= end.

    The query days join the delta sequence as zero steps; a running sum per
    drug over days then gives the active count on every day, and the query
    days are picked out again.  The window holds one row per drug and day.
    """
    probes = pairs.select("drug_id", F.col("event_date").alias("day"), F.lit(0).cast("long").alias("delta"),
                          F.lit(True).alias("probe"))
    steps = deltas.select("drug_id", "day", "delta", F.lit(False).alias("probe"))
    merged = (probes.unionByName(steps).groupBy("drug_id", "day")
              .agg(F.sum("delta").alias("delta"), F.max("probe").alias("probe")))
    running = F.sum("delta").over(Window.partitionBy("drug_id").orderBy("day"))
    return (merged.withColumn("active_rx", running.cast("long")).filter("probe")
            .select(F.col("day").alias("event_date"), "drug_id", "active_rx"))


def _one() -> Column:
    return F.lit(1)


def _alert() -> Column:
    return is_serious() | is_fatal()


# Daily figures of the gold tables: the keys, and what one event adds to each.
GOLD = {
    "gold_daily_severity": (["event_date", "severity"], {"event_count": _one}),
    "gold_daily_drug_rates": (["event_date", "drug_id"], {"event_count": _one}),
    "gold_high_risk_patients": (["event_date", "patient_id"], {"serious_events": is_serious, "fatal_events": is_fatal}),
}

# What a replaced event is remembered by: enough to take it out of silver and of every daily figure.
_REPLACED = ["event_date", "drug_id", "patient_id", "severity", "outcome", "received_at"]
_ORDER = [*EVENT_WINNER_ORDER, "drug_name", "event_date"]


def changed_figures(accepted: DataFrame, keys: list[str], figures: dict[str, Callable[[], Column]]) -> DataFrame:
    """By how much the silver rows of a batch change ``figures``: new events count up, the ones they replaced down."""
    new = accepted.select(*_REPLACED, F.lit(1).alias("sign"))
    old = accepted.filter(REPLACING).select(*[F.col(f"replaced.{c}") for c in _REPLACED], F.lit(-1).alias("sign"))
    both = new.unionByName(old).withColumn("received_day", F.to_date("received_at"))
    return both.groupBy(*keys).agg(*[F.sum(F.coalesce(each().cast("int"), F.lit(0)) * F.col("sign")).cast("long").alias(name)
                                     for name, each in figures.items()])


class EventPipeline:
    """All layers below one folder; ``process`` takes one batch of the stream through them.

    With a ``clock`` (a function that returns the present time, with its time zone), nothing is
    processed or written outside ``hours``, nor in the last ``margin`` before closing,
    which leaves a write that has begun the time to end.
    """

    def __init__(self, spark: SparkSession, out: str, patients: DataFrame, drugs: DataFrame, rx_deltas: DataFrame,
                 as_of: str = AS_OF, clock: Callable[[], dt.datetime] | None = None,
                 hours: OperatingHours = OperatingHours(), margin: dt.timedelta = dt.timedelta(minutes=5)):
        self.patients, self.drugs, self.rx_deltas, self.as_of = patients, drugs, rx_deltas, as_of
        self.closing = ClosingTime(clock, hours, margin)
        self.tables = BatchTables(spark, out, self.closing)

    def _enrich(self, events: DataFrame) -> DataFrame:
        pts = self.patients.select("patient_id", "age", "gender", "country")
        drugs = self.drugs.select("drug_id", "drug_class")
        return events.join(pts, "patient_id", "left").join(drugs, "drug_id", "left").select(*SILVER_COLUMNS, "replaced")

    def silver(self) -> DataFrame | None:
        """The present winner of every event_id, with the batch that brought it."""
        accepted = self.tables.read("silver_events")
        return None if accepted is None else present(accepted, "event_id")

    def _winners(self, valid: DataFrame) -> DataFrame:
        """The reports of a batch that win their event_id, also against earlier batches, with what they replace."""
        fresh = resolve_repeats(valid.withColumn("event_date", F.col("event_day")).select(*EVENT_COLUMNS), ["event_id"], _ORDER)
        return winners(fresh, self.silver(), "event_id", _ORDER, _REPLACED)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take one batch of raw reports through all layers."""
        if batch_id <= self.tables.last():
            return
        write = self.tables.write
        bronze = write("bronze_events", bronze_frame(batch), batch_id)
        tagged = tag_adverse_events(bronze, self.as_of)
        rejected = write("quarantine", tagged.filter("failed_rule IS NOT NULL").select(*EVENT_COLUMNS, "failed_rule"), batch_id)
        accepted = write("silver_events", self._enrich(self._winners(tagged.filter("failed_rule IS NULL"))), batch_id)
        for name, (keys, figures) in GOLD.items():
            write(name, changed_figures(accepted, keys, figures), batch_id)
        day = F.to_date("received_at").alias("received_day")
        kept = changed_figures(accepted, ["received_day"], {"accepted": _one, "alerts": _alert})
        write("received_reports", bronze.groupBy(day).agg(F.count("*").alias("received")).unionByName(
            rejected.groupBy(day).agg(F.count("*").alias("rejected")), True).unionByName(kept, True), batch_id)
        self.tables.log(batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> bool:
        """Process what has arrived; False if the service closed before the end.  The next run goes on from there."""
        if self.closing.reached():
            return False
        query = (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not self.closing.stopped:
                raise
        return not self.closing.stopped

    def _figures(self, name: str) -> DataFrame:
        keys, figures = GOLD[name]
        total = self.tables.read(name).groupBy(*keys).agg(*[F.sum(f).cast("long").alias(f) for f in figures])
        return total.filter(F.greatest(*figures, F.lit(0)) > 0)

    def daily_severity(self) -> DataFrame:
        """Daily silver events per severity."""
        return self._figures("gold_daily_severity")

    def daily_drug_rates(self) -> DataFrame:
        """Daily silver events per drug, over the prescriptions of the drug active on the day."""
        counts = self._figures("gold_daily_drug_rates")
        active = active_rx_on(counts.select("event_date", "drug_id"), self.rx_deltas)
        return (counts.join(active, ["event_date", "drug_id"], "left")
                .select("event_date", "drug_id", "event_count", F.coalesce("active_rx", F.lit(0)).cast("long").alias("active_rx"))
                .withColumn("events_per_active_rx", F.when(F.col("active_rx") > 0, F.col("event_count") / F.col("active_rx"))))

    def high_risk_patients(self) -> DataFrame:
        """Patients per day with a serious or fatal silver event."""
        return self._figures("gold_high_risk_patients").withColumn("any_fatal", F.col("fatal_events") > 0)

    def received_reports(self) -> DataFrame:
        """What became of the reports received on each day: rejected, lost to another report of the same event, or accepted."""
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("received", "rejected", "accepted", "alerts")]
        days = self.tables.read("received_reports").groupBy("received_day").agg(*sums)
        return days.select("received_day", "received", "rejected", (F.col("received") - F.col("rejected") - F.col("accepted")).alias(
            "duplicates"), "accepted", "alerts")
