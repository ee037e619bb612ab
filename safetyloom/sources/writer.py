"""Writing tables to the shared work folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` (overwrite by default)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written copy, which also cuts the lineage."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def register_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Point catalog table ``database.name`` at the Parquet files in ``path``.

    The files are the table; re-registering replaces only the catalog entry,
    so publishing a new version is a metadata switch.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
