"""Standard inputs of the jobs: raw tables and their cleaned forms, built lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safetyloom import AS_OF
from safetyloom.operators import cleaning
from safetyloom.session import new_run_dir
from safetyloom.sources.tables import read_table
from safetyloom.sources.writer import write_and_read


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def clean_events(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Cleaned adverse events (see ``cleaning.clean_adverse_events``)."""
    return cleaning.clean_adverse_events(read_table(spark, root, "adverse_events", with_position=True), as_of)


def clean_patients(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return cleaning.clean_patients(read_table(spark, root, "patients"), as_of)


def clean_conditions(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return cleaning.clean_conditions(read_table(spark, root, "conditions", with_position=True), as_of)


def clean_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_prescriptions(read_table(spark, root, "prescriptions", with_position=True))


def written(spark: SparkSession, cleaned: DataFrame, job: str) -> DataFrame:
    """A cleaned table written once to the work folder, for a job that reads it several times and would clean it each time."""
    return write_and_read(spark, cleaned, f"{new_run_dir(spark, job)}/cleaned")
