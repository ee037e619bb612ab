"""Business rules of drug-safety reporting as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from safetyloom.vocab import FATAL_OUTCOME, SERIOUS_SEVERITIES


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalise_severity(col: Column | str) -> Column:
    """Trimmed, lower-case severity."""
    return F.lower(F.regexp_replace(_c(col), r"^\s+|\s+$", ""))


def severity_score(col: Column | str, life_threatening_score: float = 0.0) -> Column:
    """Risk score of a severity, ignoring case and surrounding blanks.

    mild 1.0, moderate 2.0, severe 3.0; life-threatening scores
    ``life_threatening_score`` (0.0 by default, as the legacy risk job scored
    it); null and anything else 0.0.
    """
    s = normalise_severity(col)
    return (F.when(s == "mild", 1.0).when(s == "moderate", 2.0).when(s == "severe", 3.0)
            .when(s == "life-threatening", float(life_threatening_score)).otherwise(0.0))


def severity_rank(col: Column | str) -> Column:
    """Ordinal rank of a cleaned severity: mild 1 .. life-threatening 4, else null."""
    s = _c(col)
    return (F.when(s == "mild", 1).when(s == "moderate", 2).when(s == "severe", 3)
            .when(s == "life-threatening", 4))


def is_serious(col: Column | str = "severity") -> Column:
    """Severity is severe or life-threatening (on cleaned severities)."""
    return _c(col).isin(*SERIOUS_SEVERITIES)


def is_fatal(col: Column | str = "outcome") -> Column:
    """Outcome is fatal."""
    return _c(col) == FATAL_OUTCOME


def life_stage(age: Column | str) -> Column:
    """UNKNOWN for null age, PEDIATRIC under 18, ADULT under 65, else ELDERLY."""
    a = _c(age)
    return (F.when(a.isNull(), "UNKNOWN").when(a < 18, "PEDIATRIC").when(a < 65, "ADULT")
            .otherwise("ELDERLY"))


def age_band(age: Column | str, null_label: str = "65+") -> Column:
    """Reporting age band: Under 30, 30-49, 50-64, 65+; null age goes to ``null_label``."""
    a = _c(age)
    return (F.when(a.isNull(), null_label).when(a < 30, "Under 30").when(a < 50, "30-49")
            .when(a < 65, "50-64").otherwise("65+"))


def weight_band(weight: Column | str, null_label: str = "unknown") -> Column:
    """Weight band in kg: <60, 60-79, 80-99, 100+; null weight goes to ``null_label``."""
    w = _c(weight)
    return (F.when(w.isNull(), null_label).when(w < 60, "<60").when(w < 80, "60-79")
            .when(w < 100, "80-99").otherwise("100+"))


def event_year(col: Column | str) -> Column:
    """Reporting year of a DATE."""
    return F.year(_c(col))


def event_month(col: Column | str) -> Column:
    """First day of the reporting month of a DATE."""
    return F.trunc(_c(col), "month")
