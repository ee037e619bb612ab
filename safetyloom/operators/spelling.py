"""Matches what users type with the nearest stored value, slips and all.

Two strings that at most ``k`` inserted, deleted or replaced characters tell apart
turn into the same string when at most ``k`` characters are deleted from each.  Terms and
stored values meet in a join on these shortened forms, and only those that
meet are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.functions.text import comparable


def _one_deleted(forms: Column) -> Column:
    """``forms`` and each of them without any one character."""
    def shorter(form: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.length(form)),
                           lambda at: F.concat(F.substring(form, F.lit(1), at), F.substring(form, at + 2, F.length(form))))
    return F.array_distinct(F.flatten(F.transform(forms, shorter)))


def _shortened(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` once for each form of ``word`` with up to ``most`` characters deleted."""
    forms = F.array("word")
    for _ in range(most):
        forms = _one_deleted(forms)
    return rows.withColumn("form", F.explode(forms))


def resolve_terms(terms: DataFrame, values: DataFrame, max_distance: int = 2) -> DataFrame:
    """``terms`` (``term_id``, ``column_name``, ``term``) with the stored value of their column that is nearest.

    ``values`` has ``column_name`` and ``value``.  Adds ``value`` (the first by code points of those at the smallest
    ``distance``), ``distance`` and ``candidates`` (their number).  Terms further than ``max_distance`` from every
    value have null, null and 0; so do terms of unknown columns and terms without letters or digits.  Each distinct spelling
    is looked up once, and only if a stored value of about its length exists.
    """
    stored = values.select("column_name", "value", comparable("value").alias("word")).filter("word <> ''").distinct()
    longest = stored.groupBy("column_name").agg(F.max(F.length("word")).alias("longest"))
    typed = terms.select("column_name", comparable("term").alias("word")).filter("word <> ''").distinct()
    typed = typed.join(longest, "column_name").filter(F.length("word") <= F.col("longest") + max_distance).drop("longest")
    words = _shortened(stored.select("column_name", "word").distinct(), max_distance).withColumnRenamed("word", "near")
    close = _shortened(typed, max_distance).join(words, ["column_name", "form"]).select("column_name", "word", "near").distinct()
    close = close.withColumn("distance", F.levenshtein("word", "near", max_distance)).filter("distance >= 0")
    found = close.join(stored.withColumnRenamed("word", "near"), ["column_name", "near"]).groupBy("column_name", "word", "distance").agg(
        F.min("value").alias("value"), F.count("*").alias("candidates"))
    best = found.groupBy("column_name", "word").agg(F.min(F.struct("distance", "value", "candidates")).alias("best"))
    return terms.withColumn("word", comparable("term")).join(best, ["column_name", "word"], "left").select(
        "term_id", "column_name", "term", "best.value", "best.distance", F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"))
