"""Keep one row per key by an ordering, with map-side pre-aggregation.

The winner of each key is the minimum of a struct whose leading fields are the
ordering columns.  Spark evaluates ``min`` as a partial aggregate before the
shuffle, so a key that holds a large share of all rows is reduced inside each
map task instead of being gathered into one reducer, as a window with
``row_number`` would do.

In a large table of which few keys repeat, ``resolve_repeats`` first sets those
rows apart, so that all others are neither sorted nor shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetyloom.session import new_run_dir
from safetyloom.sources.writer import write_and_read

_PACK = "_winner"
_CODE = "_key_code"

#: Up to this many repeated keys are sent to every executor, 8 bytes each before they are indexed.
MAX_REPEATED = 4_000_000


def repeated_codes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The 64-bit hashes of ``keys`` that occur more than once.

    Few keys repeat, so counting before the shuffle would keep nearly every key of a
    file in memory.  The hashes are dealt to a fixed number of tasks first, and each
    task holds only its share.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.select(F.xxhash64(*keys).alias(_CODE)).repartition(parts, _CODE)
    return dealt.groupBy(_CODE).agg(F.count("*").alias("n")).filter("n > 1").select(_CODE)


def split_repeated(df: DataFrame, keys: Sequence[str], most: int = MAX_REPEATED, reused: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``keys`` occur once, and all rows whose ``keys`` repeat.

    Keys are counted by a 64-bit hash, and the hashes that repeat are written to the
    work folder at once.  Two keys with one hash count as repeated, so the second
    part may hold single rows too.  With more than ``most`` repeated keys it holds
    every row.  For a job that uses the second part several times, ``reused`` writes
    these few rows as well, so that each use does not read all of ``df`` again.
    """
    run = new_run_dir(df.sparkSession, "repeated_keys")
    repeated = write_and_read(df.sparkSession, repeated_codes(df, keys), f"{run}/codes")
    if repeated.count() > most:
        return df.filter(F.lit(False)), df
    repeated, code = F.broadcast(repeated), F.xxhash64(*keys)
    single, rows = (df.join(repeated, code == F.col(_CODE), how) for how in ("left_anti", "left_semi"))
    return single, write_and_read(df.sparkSession, rows, f"{run}/rows") if reused else rows


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    Columns not in ``order`` break remaining ties, so the result is
    deterministic; the output keeps the input's column order.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    winners = df.groupBy(*keys).agg(F.min(packed).alias(_PACK))
    return winners.select(*[F.col(c) if c in keys else F.col(f"{_PACK}.{c}").alias(c)
                            for c in df.columns])


def resolve_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str], parts: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The rows of ``keep_first`` for a large table of which few ``keys`` repeat.

    ``parts`` is the result of ``split_repeated`` where it is at hand.
    """
    single, repeated = parts or split_repeated(df, keys)
    return single.unionByName(keep_first(repeated, keys, order))


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple (pre-aggregated like ``keep_first``)."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    winners = df.groupBy(*keys).agg(F.max(packed).alias(_PACK))
    return winners.select(*[F.col(c) if c in keys else F.col(f"{_PACK}.{c}").alias(c)
                            for c in df.columns])
