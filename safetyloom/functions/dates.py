"""Strict ISO date parsing that never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(col: Column | str) -> Column:
    """A ``yyyy-MM-dd`` string as DATE; null unless it is exactly that form and a real calendar day.

    The pattern check rejects forms that a cast would accept (``2024-3-5``, ``2024``,
    trailing time parts), and the length check a line break at the end.  The cast
    then costs far less than parsing by a date format.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when((F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))
