"""Connected components of a graph of any size, by repeated joins on written edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetyloom.llm.columns import materialise


def _largest_first(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(hubs, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smallest_last(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    hubs = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(hubs, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        hubs.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (``node``, ``root``) for every node of ``edges`` (``a``, ``b``, both integers), where root is the
    smallest node that it reaches.

    Each step turns the graph into stars around ever smaller nodes, keeps its
    components, and is written before the next one reads it.  The steps end
    when the edges no longer change; their number grows with the logarithm of
    the longest path.  Self-links and nulls are ignored; no edges give no rows.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    links = materialise(spark, links.filter("a > b").distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state["n"] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        before = state
        links = materialise(spark, _smallest_last(_largest_first(links).distinct()).distinct(), "components")
