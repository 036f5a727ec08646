"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilens.llm.tables import stored


def _lowest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step on edges ``(u, v)`` with ``u > v``: neighbours are linked to the least node they share."""
    if both_ways:
        ways = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return ways.join(least, "u").where("v > u and v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u")
    return moved.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that has a link.

    Alternates large-star and small-star steps until every node points straight
    at its component's smallest one, which takes a few steps even for long
    chains.  Minima are pre-aggregated, so a node with very many links is no
    burden to one task.  ``links`` has two columns of ids; self-links are ignored.
    """
    a, b = links.columns
    edges = links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    while True:
        edges = stored(_lowest(_lowest(edges, True), False), "component-links")
        # done once every node has one link and none of their targets has a link of its own
        ends = edges.select("u", F.lit(1).alias("links"), F.lit(0).alias("targets")).union(edges.select("v", F.lit(0), F.lit(1)))
        open_nodes = ends.groupBy("u").agg(F.sum("links").alias("links"), F.max("targets").alias("targets")).where("links + targets > 1")
        if open_nodes.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
