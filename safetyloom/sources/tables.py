"""Declared schemas and readers of the raw drug-safety tables.

Raw tables are read with an explicit schema so that a drifting file never
changes a job's types silently.  Dates stay ISO strings in the raw layer;
cleaning turns them into DATE columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "drugs": _schema(("drug_id", S), ("drug_name", S), ("generic_name", S), ("manufacturer", S),
                     ("drug_class", S), ("route", S), ("approved_date", S)),
    "drug_classes": _schema(("drug_class", S), ("event_types", T.ArrayType(S)),
                            ("dose_min", D), ("dose_max", D)),
    "patients": _schema(("patient_id", S), ("age", I), ("gender", S), ("weight_kg", D),
                        ("country", S), ("enrollment_date", S)),
    "adverse_events": _schema(("event_id", S), ("patient_id", S), ("drug_id", S), ("drug_name", S),
                              ("event_date", S), ("event_type", S), ("severity", S), ("outcome", S),
                              ("reporter_type", S), ("days_to_onset", I), ("received_at", TS)),
    "conditions": _schema(("condition_id", S), ("patient_id", S), ("condition_name", S),
                          ("diagnosis_date", S)),
    "prescriptions": _schema(("rx_id", S), ("patient_id", S), ("drug_id", S), ("drug_name", S),
                             ("start_date", S), ("end_date", S), ("dosage_mg", D), ("frequency", S)),
    "patient_changes": _schema(("change_id", T.LongType()), ("patient_id", S), ("op", S),
                               ("changed_at", TS), ("age", I), ("gender", S), ("weight_kg", D),
                               ("country", S)),
    "vendor_reports": _schema(("ingest_id", T.LongType()), ("vendor", S), ("received_at", TS),
                              ("payload", S)),
    "safety_documents": _schema(("doc_id", S), ("doc_type", S), ("drug_id", S), ("title", S),
                                ("text", S), ("created_date", S)),
    "observations": _schema(("observation_id", T.LongType()), ("study_id", S), ("site_id", S), ("patient_id", S),
                            ("visit_date", S), ("measure", S), ("value", D), ("recorded_at", TS)),
    "observation_corrections": _schema(("correction_id", T.LongType()), ("observation_id", T.LongType()), ("op", S),
                                       ("corrected_at", TS), ("site_id", S), ("visit_date", S), ("value", D)),
    "search_terms": _schema(("term_id", T.LongType()), ("column_name", S), ("term", S), ("asked_at", TS)),
}

# Clinical studies and what the users of the question interface typed are no tables of the monitoring service itself.
RAW_TABLES = [name for name in SCHEMAS if name not in ("observations", "observation_corrections", "search_terms")]

# Column names of the stored row position added by ``read_table(..., with_position=True)``.
FILE_COL, ROW_COL = "_file", "_row"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, with_position: bool = False) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    ``with_position`` adds the source file and the row's index inside it, which
    together give the stored row order that "first stored row wins" rules use.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                       F.col("_metadata.row_index").alias(ROW_COL))
    return df


def load_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A table registered in the catalog, by database and name."""
    return spark.table(f"`{database}`.`{name}`")


class SafetyTables:
    """Lazy bundle of the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str, with_position: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, with_position)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
