"""Connected components of a large graph, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.llm.storage import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on the smallest."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = _smallest(larger)
    moved = larger.join(smallest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node that it can reach.

    Returns ``(node, root)`` with a row for each node that has a link to another one;
    links may repeat and run either way. The rounds of alternating stars end after a
    number of steps that grows with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, edges = state, stored(_round(edges))
    roots = edges.select("b").distinct()
    return edges.union(roots.select("b", "b")).toDF("node", "root")
