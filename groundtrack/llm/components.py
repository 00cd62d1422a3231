"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtrack.llm import tables


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it can reach, for the nodes of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Each
    round about halves the depth of a component, and edges never outnumber
    those of the input. Each round's edges are kept on shared storage.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = tables.stage(edges, "edges")
    before = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = tables.stage(smaller.where("a <> b").distinct(), "edges")
        after = _fingerprint(edges)
        if after == before:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
