"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.stored import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``low``, the smallest of a and all its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest.hint("merge"), "a").withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to, for the nodes of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The graph
    shrinks to one star for each component in a few rounds even when it holds
    long chains. Each round writes its edges to the scratch folder. A node with
    very many neighbours is aggregated before the shuffle, and its join rows can
    be split, as the other side has one row for each node. Joins are merge joins:
    edges take little room in files but much as a broadcast table on the driver.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _with_smallest(larger.distinct())
        smaller = smaller.select("a", F.col("low").alias("b")).union(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = stored(smaller.where("a != b").distinct(), "edges")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
