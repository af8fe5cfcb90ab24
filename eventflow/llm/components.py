"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component): every node of ``links`` (a, b) with the smallest node it reaches.

    Every round links each node's larger neighbours, then its smaller ones, to the smallest
    neighbour, until nothing changes. The rounds grow with the logarithm of the longest path,
    and a node with very many links is combined before it is shuffled.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .where("node != to").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("to"), F.col("node")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = (both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .union(edges).where("node != to"))
        # Keep each node's link to its smallest neighbour, and link its other neighbours to that one.
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(least, "node")
        edges = stored(small.select("node", F.col("low").alias("to"))
                       .union(small.where("to != low").select(F.col("to"), F.col("low"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("to").alias("component")).union(roots)
