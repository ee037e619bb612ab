"""Previous and next rows within a key, without gathering a whole key into one task.

A window partitioned by the key alone sorts every row of a key in one task:
a patient holding a third of all changes becomes one task over a third of
the data.  Here the ordered windows are partitioned by the key and a bucket
of the ordering (the day of a timestamp), so a hot key spreads over as many
tasks as it has buckets.  Only the first or last row of a bucket needs a
value from another bucket; those edge rows form a table with one row per
(key, bucket), whose own window per key holds at most one row per bucket
(bounded by the calendar, not by the data), and the carried values join
back on (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET, _POS, _CNT = "_nb_bucket", "_nb_pos", "_nb_cnt"


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                    bucket: Column, step: int, prefix: str) -> DataFrame:
    """``df`` plus ``prefix + c`` for each ``c`` in ``cols``: its value on the previous (``step=-1``)
    or next (``step=1``) row in ``order`` within ``keys``, null at the key's edge.

    ``bucket`` must not decrease along ``order`` within a key, nulls first
    (the day of the leading timestamp qualifies).  Equal to ``lag``/``lead``
    over ``Window.partitionBy(*keys).orderBy(*order)``.
    """
    if step not in (-1, 1):
        raise ValueError("step must be -1 or 1")
    keys, order, cols = list(keys), list(order), list(cols)
    shift = F.lag if step < 0 else F.lead
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    d = df.withColumn(_BUCKET, bucket)
    d = d.select("*", F.row_number().over(inner).alias(_POS),
                 F.count(F.lit(1)).over(Window.partitionBy(*keys, _BUCKET)).alias(_CNT),
                 *[shift(c).over(inner).alias(prefix + c) for c in cols])
    # The bucket's last row feeds the next bucket's first row (step -1); its
    # first row feeds the previous bucket's last row (step 1).
    gives = F.col(_POS) == F.col(_CNT) if step < 0 else F.col(_POS) == 1
    takes = F.col(_POS) == 1 if step < 0 else F.col(_POS) == F.col(_CNT)
    per_key = Window.partitionBy(*keys).orderBy(_BUCKET)
    edges = d.filter(gives).select(*keys, _BUCKET, *cols)
    carry = edges.select(*[F.col(k).alias(f"_ck_{k}") for k in keys + [_BUCKET]],
                         *[shift(c).over(per_key).alias(f"_cv_{c}") for c in cols])
    on = [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in keys + [_BUCKET]]
    joined = d.join(carry, on, "left")
    joined = joined.withColumns({prefix + c: F.when(takes, F.col(f"_cv_{c}")).otherwise(F.col(prefix + c))
                                 for c in cols})
    return joined.drop(_BUCKET, _POS, _CNT, *[f"_ck_{k}" for k in keys + [_BUCKET]], *[f"_cv_{c}" for c in cols])
