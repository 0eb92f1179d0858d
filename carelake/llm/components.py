"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.scratch import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for all nodes of ``links`` (long columns ``a``
    and ``b``); the component is its smallest node.

    Each round hangs every node's larger neighbours, and then its smaller ones,
    on its smallest neighbour, until all components are stars. The number of
    rounds grows with the logarithm of the longest chain. Minima are combined
    before they are shuffled, so a node with very many links is no bottleneck.
    Each round is stored as a table, whose size tells Spark how to join it and how
    many tasks it needs.
    """
    scratch, turn, state = Scratch(links.sparkSession, "components"), 0, None
    edges = scratch.keep(_downward(links.select("a", "b")), "0")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a")
        turn += 1
        edges = scratch.keep(_downward(hung.select("b", "least").toDF("a", "b").union(least.toDF("a", "b"))), f"{turn}")
        scratch.drop(f"{turn - 1}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
        state = now


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
