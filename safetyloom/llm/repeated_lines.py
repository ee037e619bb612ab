"""Removes lines that many documents share, with built-in SQL functions only.

Lines are exploded with their positions and compared by a hash of their
normalised form.  Only hashes and positions are shuffled; a document's text
is put together again from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.llm.columns import lower_letters

_BLANKS = " \t\n\x0b\f\r"
#: The most widespread lines, which are looked up by broadcast; no other line can hold more than this fraction of all lines.
WIDESPREAD = 1_000


def line_key(line: Column) -> Column:
    """What counts as the same line: without white space at both ends, and with A to Z in lower case."""
    return lower_letters(F.btrim(line, F.lit(_BLANKS)))


def _hashes(prefix: str, *values: Column) -> list[Column]:
    """Two independent hashes of ``values``, 128 bits together, so that chance never makes two of them equal."""
    return [F.xxhash64(*values).alias(f"{prefix}1"), F.xxhash64(F.lit(prefix), *values).alias(f"{prefix}2")]


def _keyed_lines(text: Column, shortest: int) -> Column:
    """(``at``, ``key``) of the lines whose key has ``shortest`` characters or more."""
    keyed = F.transform(F.split(text, "\n"), lambda line, at: F.struct(at.alias("at"), line_key(line).alias("key")))
    return F.filter(keyed, lambda line: F.length(line["key"]) >= shortest)


def _without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped``; each line is visited once."""
    lines = F.split(text, "\n")
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    both = F.struct(lines.alias("lines"), staying.alias("staying"))
    return F.transform(F.array(both), lambda b: F.array_join(F.transform(b["staying"], lambda at: b["lines"][at]), "\n"))[0]


def drop_shared_lines(documents: DataFrame, id_column: str = "doc_id", text: str = "text", most_documents: int = 9,
                      shortest: int = 1) -> DataFrame:
    """``documents`` without the lines that more than ``most_documents`` of them hold.

    Lines are what ``\\n`` separates, and are equal if their ``line_key`` is.
    Such a line goes everywhere, its first occurrence included; lines whose
    key has fewer than ``shortest`` characters stay.  Every row counts as a
    document of its own, repeated rows and null ids too, and a line counts
    once for each document however often it stands there.  A null text is
    read as an empty one, which has one empty line.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of these
    names are replaced, all others stay as they are.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    keys = F.array_distinct(F.transform(_keyed_lines(whole, shortest), lambda line: line["key"]))
    shared = (documents.select(F.explode(keys).alias("key")).select(*_hashes("h", F.col("key")))
              .groupBy("h1", "h2").agg(F.count("*").alias("n")).filter(F.col("n") > most_documents))
    widespread = shared.orderBy(F.desc("n"), "h1", "h2").limit(WIDESPREAD).select("h1", "h2", F.lit(True).alias("known"))

    # The hashes of a document are taken before its lines are exploded, once for all of them.
    rows = documents.select(*_hashes("d", F.col(id_column), whole), _keyed_lines(whole, shortest).alias("lines"))
    rows = rows.select("d1", "d2", F.explode("lines").alias("line")).select("d1", "d2", F.col("line.at").alias("at"), *_hashes("h", F.col("line.key")))
    rows = rows.join(F.broadcast(widespread), ["h1", "h2"], "left")
    # Lines already known to go are dealt by document instead, so that no line fills a partition.
    sought = rows.select("d1", "d2", "at", "known", F.when(F.col("known"), F.col("d1")).otherwise(F.col("h1")).alias("h1"),
                         F.when(F.col("known"), F.col("d2")).otherwise(F.col("h2")).alias("h2"))
    found = sought.join(shared.select("h1", "h2", F.lit(True).alias("listed")), ["h1", "h2"], "left")
    dropped = (found.filter("known OR listed").groupBy("d1", "d2")
               .agg(F.collect_set("at").alias("dropped")))

    named = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    marked = documents.select(F.struct(*named).alias("row"), *_hashes("d", F.col(id_column), whole)).join(dropped, ["d1", "d2"], "left")
    body = F.coalesce(F.col("row")[text], F.lit(""))
    kept = F.when(F.col("dropped").isNull(), body).otherwise(_without_lines(body, F.col("dropped")))
    return marked.select(*[kept.alias(c) if c == text else F.col("row")[c].alias(c) for c in named],
                         (F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


#: Shared lines of ``documents``, as ``drop_shared_lines`` removes them from ten documents on.
SHARED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS place
    FROM documents),
keyed AS (
    SELECT doc_id, place, line, translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (shared.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""
