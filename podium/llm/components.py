"""Connected components of a large graph, by alternating star contractions.

Each round points every node's larger neighbours, then its smaller ones, at the least node it
knows, until the edges form stars around each component's least node. The work is joins and
partial aggregates only, so a node with very many neighbours is combined before the shuffle, and
each round's edges are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import stored


def _star(edges: DataFrame, least: DataFrame) -> DataFrame:
    return (edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a != b"))


def _contracted(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (a, b) with a > b."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = _star(both.where("b > a"), least).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    return (_star(large, least).union(least.select("a", "least"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the least of its component, from edges
    (a long, b long). Loops and repeated edges do no harm; no edges give an empty table."""
    edges = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, edges.select(mark).first()
    while before != now:
        edges = stored(_contracted(edges), "links")
        before, now = now, edges.select(mark).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
