"""Operating hours of the report stream: when a report may be processed and the nightly backlog.

The stream runs only while the service is open (06:00 to 22:00 local time by
default).  Reports that arrive while it is closed wait for the next opening;
the stream's checkpoint makes the first run after opening pick up exactly
the reports that arrived in between.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.streaming.batches import BatchTables


@dataclass(frozen=True)
class OperatingHours:
    time_zone: str = "UTC"
    open_hour: int = 6
    close_hour: int = 22

    def is_open(self, now: dt.datetime) -> bool:
        """Whether the service is open at ``now`` (a timezone-aware time)."""
        local = now.astimezone(ZoneInfo(self.time_zone))
        return self.open_hour <= local.hour < self.close_hour

    def local(self, ts: Column) -> Column:
        return F.from_utc_timestamp(ts, self.time_zone)

    def in_blackout(self, ts: Column) -> Column:
        h = F.hour(self.local(ts))
        return (h < self.open_hour) | (h >= self.close_hour)

    def release_local(self, ts: Column) -> Column:
        """Local wall time of the next opening at or after ``ts`` (``ts`` itself when open)."""
        local = self.local(ts)
        day = F.to_date(local)
        opening_day = F.when(F.hour(local) >= self.close_hour, F.date_add(day, 1)).otherwise(day)
        opening = F.make_timestamp_ntz(F.year(opening_day), F.month(opening_day), F.dayofmonth(opening_day),
                                       F.lit(self.open_hour), F.lit(0), F.lit(0))
        return F.when(self.in_blackout(ts), opening.cast("timestamp")).otherwise(local)

    def release(self, ts: Column) -> Column:
        """The instant (UTC) at which a report that arrived at ``ts`` may be processed."""
        return F.when(self.in_blackout(ts), F.to_utc_timestamp(self.release_local(ts), self.time_zone)).otherwise(ts)


class ServiceClosed(Exception):
    """Raised by work that would run past closing time."""


class ClosingTime:
    """Call it before each step of some work: raises ``ServiceClosed`` when the service is closed or closes within ``margin``.

    Without a clock the service is always open.
    """

    def __init__(self, clock: Callable[[], dt.datetime] | None, hours: OperatingHours, margin: dt.timedelta):
        self.clock, self.hours, self.margin, self.stopped = clock, hours, margin, False

    def reached(self) -> bool:
        now = self.clock() if self.clock else None
        self.stopped = now is not None and not (self.hours.is_open(now) and self.hours.is_open(now + self.margin))
        return self.stopped

    def __call__(self) -> None:
        if self.reached():
            raise ServiceClosed


def _minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def blackout_backlog(reports: DataFrame, hours: OperatingHours = OperatingHours(),
                     retention_days: int = 7) -> DataFrame:
    """Per opening that releases blackout arrivals: the night, backlog size and the longest wait."""
    blackout = reports.filter(hours.in_blackout(F.col("received_at"))).select(
        "received_at", hours.release(F.col("received_at")).alias("release_at"),
        F.to_date(hours.release_local(F.col("received_at"))).alias("night"))
    per = blackout.groupBy("release_at", "night").agg(
        F.count(F.lit(1)).alias("backlog"),
        F.max(_minutes_between(F.col("release_at"), F.col("received_at"))).alias("longest_wait_minutes"))
    return per.select("night", "backlog", "longest_wait_minutes",
                      (F.col("longest_wait_minutes") > retention_days * 1440.0).alias("over_retention"))


def with_release(reports: DataFrame, hours: OperatingHours = OperatingHours()) -> DataFrame:
    """``reports`` with the time from which each may be processed (``process_at``) and how long it waits for it."""
    arrived = F.col("received_at")
    return reports.withColumns({"in_blackout": hours.in_blackout(arrived), "process_at": hours.release(arrived),
                                "wait_minutes": _minutes_between(hours.release(arrived), arrived)})


class AdmittedByClock:
    """Processes arriving reports in small steps, each begun only while the service is open.

    A step takes the reports that arrived after those of the last one, over a span of at most ``step`` and never
    past the present time.  Where the steps have got to is written with their results, so
    that the next run, after closing time or any other stop, goes on from there.
    """

    def __init__(self, tables: BatchTables, clock: Callable[[], dt.datetime], step: dt.timedelta):
        self.tables, self.clock, self.step = tables, clock, step

    def run(self, reports: DataFrame, process: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
        """Write the tables that ``process`` makes of each step's reports, until none are left or the service closes."""
        done = self.tables.read("admitted")
        upto = done.agg(F.max("upto")).first()[0] if done is not None else None
        if upto is None:
            first = reports.agg(F.min("received_at")).first()[0]
            if first is None:
                return
            upto = first - dt.timedelta(microseconds=1)
        while True:
            now = self.clock().astimezone(dt.timezone.utc).replace(tzinfo=None)
            end = min(upto + self.step, now)
            if end <= upto:
                return
            batch = self.tables.last() + 1
            arrived = reports.filter((F.col("received_at") > upto) & (F.col("received_at") <= end))
            try:
                for name, rows in process(arrived).items():
                    self.tables.write(name, rows.withColumn("tick", F.lit(now)), batch)
                self.tables.write("admitted", arrived.sparkSession.createDataFrame([(end,)], "upto timestamp"), batch)
                self.tables.log(batch)
            except ServiceClosed:
                return
            upto = end
