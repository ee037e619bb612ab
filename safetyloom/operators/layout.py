"""Physical layout of large tables: skew measurement and sorted, evenly sized rewrites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_value(column: str) -> Column:
    """The candidate partition value of a raw event row as text.

    ``event_month`` is the first seven characters (yyyy-MM) of the raw
    event_date string; any other name is that column cast to text.
    """
    if column == "event_month":
        return F.substring(F.col("event_date"), 1, 7)
    return F.col(column).cast("string")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per candidate partition value; null is a value of its own."""
    return df.groupBy(partition_value(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def partition_skew(df: DataFrame, column: str = "drug_id") -> DataFrame:
    """Rows per value of ``column`` and their ratio to the median count over all values.

    The counts are one row per distinct value; their exact median (mean of
    the middle two for an even number) is a single number computed by one
    aggregate and applied as a literal.
    """
    counts = value_counts(df, column)
    median = counts.agg(F.median("row_count").alias("m")).first()["m"]
    ratio = (F.col("row_count") / F.lit(float(median))) if median else F.lit(None).cast("double")
    return counts.select("value", "row_count", ratio.alias("ratio_to_median"))


def clustered(df: DataFrame, keys: list[str], rows_per_file: int, total_rows: int) -> DataFrame:
    """``df`` range-partitioned and sorted by ``keys`` into about ``rows_per_file`` rows per partition.

    A hash of the whole row is the last range key, so that even the rows of
    one combination of ``keys`` are split over several partitions when they
    are many.
    """
    parts = max(1, math.ceil(total_rows / max(1, rows_per_file)))
    return df.repartitionByRange(parts, *keys, F.xxhash64(*df.columns)).sortWithinPartitions(*keys)
