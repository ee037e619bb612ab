"""Normalisation of free-form terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_term(col: Column | str) -> Column:
    """Trim, lower-case and turn every run of non-alphanumerics into one underscore.

    ``'C. difficile history'`` becomes ``'c_difficile_history'``; ``' UK'`` becomes ``'uk'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(F.trim(c)), r"[^a-z0-9]+", "_")


def normalise_words(col: Column | str) -> Column:
    """Lower-case and turn every run of non-alphanumerics into one space, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", " "))


def comparable(value: Column | str) -> Column:
    """Lower case, with every run of characters other than letters and digits as one space, and none at the ends."""
    c = F.col(value) if isinstance(value, str) else value
    return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]+", " "))
