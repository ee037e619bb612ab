"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safetyloom.session import new_run_dir

#: Characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def id_bucket(column: Column, buckets: int) -> Column:
    """Stable bucket of an id: the CRC-32 of its decimal text modulo ``buckets``; an id that is null has none."""
    return F.crc32(column.cast("string").cast("binary")) % buckets


def materialise(spark: SparkSession, frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the shared work folder and read back.

    Later steps read the written copy, so a lost executor never repeats what came before it.
    """
    path = new_run_dir(spark, job)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def schema_with(frame: DataFrame, **added: str) -> T.StructType:
    """The schema of ``frame`` followed by the columns ``added`` (name and type); those it already has are replaced."""
    new = T.StructType([T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added.items()])
    kept = [f for f in frame.schema.fields if f.name not in new.names]
    return T.StructType(kept + list(new.fields))


def sample_by_key(frame: DataFrame, key: str, most: int) -> DataFrame:
    """The rows of ``frame`` whose ``key`` is among the ``most`` keys of lowest hash; independent of order and layout."""
    chosen = frame.filter(F.col(key).isNotNull()).select(key).distinct().orderBy(F.xxhash64(key), key).limit(most)
    return frame.join(F.broadcast(chosen), key)


def lower_letters(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it was."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
