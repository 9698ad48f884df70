"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import store


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type. Returns ``node`` and
    ``component``, the least node of its component, which has no row of its own. Each round
    hangs a node's larger neighbours, then its smaller ones, on the least node in reach;
    the rounds grow with the logarithm of the longest path. No list of neighbours is ever
    built, so a node may have any number of them.
    """
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("next > node").select(F.col("next").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = store(smaller.union(least.toDF("a", "b")).distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("node", "component")
