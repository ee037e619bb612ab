"""Column expressions: business rules, date parsing, exact rounding, text normalisation.

Everything here builds native Spark expressions, so rules stay inside
whole-stage code generation instead of running as Python UDFs.
"""

from safetyloom.functions.dates import strict_date
from safetyloom.functions.rules import (
    age_band,
    event_month,
    event_year,
    is_fatal,
    is_serious,
    life_stage,
    normalise_severity,
    severity_rank,
    severity_score,
    weight_band,
)
from safetyloom.functions.text import comparable, normalise_term, normalise_words

__all__ = [
    "strict_date", "age_band", "event_month", "event_year",
    "is_fatal", "is_serious", "life_stage", "normalise_severity", "severity_rank",
    "severity_score", "weight_band", "normalise_term", "normalise_words", "comparable",
]
