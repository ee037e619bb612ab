"""Late corrections of study observations, merged into a table that is laid out for queries by study, site and visit date.

Every stored value remembers the correction that set it.  Corrections may
therefore come in any order and in any number of runs: an older one never
overwrites a newer value, and one that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.operators.layout import clustered
from safetyloom.streaming.batches import BatchTables

KEY = "observation_id"
LAYOUT = ["study_id", "site_id", "visit_date"]
AMENDED = ["site_id", "visit_date", "value"]
COLUMNS = [KEY, "study_id", "site_id", "patient_id", "visit_date", "measure", "value", "recorded_at", "last_corrected_at"]


def uncorrected(observations: DataFrame) -> DataFrame:
    """``observations`` as rows of a corrected table that no correction has reached yet."""
    return observations.withColumns({"last_corrected_at": F.lit(None).cast("timestamp"), **{
        f"{c}_set_by": F.lit(None).cast("struct<corrected_at: timestamp, correction_id: bigint>") for c in AMENDED}})


def _summary(corrections: DataFrame) -> DataFrame:
    """All that the corrections of one observation come to, in one row."""
    amends = F.col("op") == "amend"

    def last(name: str) -> Column:
        by = F.struct("corrected_at", "correction_id")
        return F.max(F.when(amends & F.col(name).isNotNull(), F.struct(by.alias("by"), F.col(name).alias("to")))).alias(f"new_{name}")

    return corrections.filter("op IN ('amend', 'retract')").groupBy(KEY).agg(
        F.bool_or(F.col("op") == "retract").alias("retracted"), F.max(F.when(amends, F.col("corrected_at"))).alias("amended_at"),
        *[last(c) for c in AMENDED])


def _newer(name: str) -> Column:
    by = F.col(f"new_{name}.by")
    return by.isNotNull() & (F.col(f"{name}_set_by").isNull() | (by > F.col(f"{name}_set_by")))


def merge_corrections(table: DataFrame, corrections: DataFrame) -> DataFrame:
    """``table`` (rows as of ``uncorrected``) with ``corrections`` applied; retracted observations are gone."""
    met = table.join(_summary(corrections), KEY, "left").filter("retracted IS NOT TRUE")
    values = {c: F.when(_newer(c), F.col(f"new_{c}.to")).otherwise(F.col(c)) for c in AMENDED}
    origins = {f"{c}_set_by": F.when(_newer(c), F.col(f"new_{c}.by")).otherwise(F.col(f"{c}_set_by")) for c in AMENDED}
    latest = {"last_corrected_at": F.greatest("last_corrected_at", "amended_at")}
    return met.withColumns(values | origins | latest).select(table.columns)


class ObservationTable:
    """A table of corrected observations below ``out``, made of evenly sized files sorted by study, site and visit date.

    A run writes the files that hold corrected observations anew and then lists
    the files that are valid from now on; the others stay as they are.  A run that
    is stopped leaves the earlier table in place and can be repeated.
    """

    def __init__(self, tables: BatchTables, rows_per_file: int = 2_000_000):
        self.tables, self.rows_per_file = tables, rows_per_file

    def _files(self, batch: int) -> list[str]:
        """Files of the table after ``batch``, relative to its folder: as many as any reader of the table has to list."""
        path = f"{self.tables.out}/files/batch={batch}"
        return [r["file"] for r in self.tables.spark.read.schema("file string").parquet(path).collect()]

    def _read(self, files: list[str], schema) -> DataFrame:
        return self.tables.spark.read.schema(schema).parquet(*[f"{self.tables.out}/observations/{f}" for f in files])

    def _replace(self, rows: DataFrame, kept: list[str], batch: int) -> None:
        total = rows.count()
        written = self.tables.write("observations", clustered(rows, LAYOUT, self.rows_per_file, total), batch)
        fresh = [f"batch={batch}/{path.rsplit('/', 1)[1]}" for path in written.inputFiles()]
        listed = self.tables.spark.createDataFrame([(f,) for f in kept + fresh], "file string")
        self.tables.write("files", listed.coalesce(1), batch)
        self.tables.log(batch)

    def create(self, observations: DataFrame) -> None:
        """Write the table from ``observations``, unless there is one."""
        if self.tables.last() < 0:
            self._replace(uncorrected(observations), [], 0)

    def rows(self) -> DataFrame:
        """The whole table, with the correction that set each value."""
        last = self.tables.last()
        files = self._files(last)
        return self._read(files, self.tables.spark.read.parquet(f"{self.tables.out}/observations/{files[0]}").schema)

    def correct(self, corrections: DataFrame) -> int:
        """Apply ``corrections`` and return the number of files that they touched."""
        table, last = self.rows(), self.tables.last()
        changes = F.col("retracted") | F.coalesce(F.col("amended_at") > F.col("last_corrected_at"), F.col("amended_at").isNotNull())
        for name in AMENDED:
            changes = changes | _newer(name)
        place = F.array_join(F.slice(F.split("_metadata.file_path", "/"), -2, 2), "/")
        stamps = table.select(KEY, "last_corrected_at", *[f"{c}_set_by" for c in AMENDED], place.alias("file"))
        touched = {r["file"] for r in stamps.join(_summary(corrections), KEY).filter(changes).select("file").distinct().collect()}
        if touched:
            kept = [f for f in self._files(last) if f not in touched]
            self._replace(merge_corrections(self._read(sorted(touched), table.schema), corrections), kept, last + 1)
        return len(touched)
