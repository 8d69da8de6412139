"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.llm.tables import written


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each directed edge ``(node, other)`` with the smallest node in the closed neighbourhood of ``node``."""
    smallest = edges.groupBy(F.col("node").alias("centre")).agg(F.min("other").alias("least"))
    return edges.join(smallest, F.col("node") == F.col("centre")).withColumn("least", F.least("node", "least"))


def _contracted(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; edges point from the larger node to the smaller."""
    both = edges.union(edges.select("other", "node"))
    large = _with_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    near = _with_smallest(large.filter("node > other").distinct())
    small = near.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return small.filter("node > other").distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b``; returns ``node, root`` with the smallest node of its component.

    Nodes that are their own root are left out.  Every step contracts stars
    with aggregates and joins; only the number of edges and a checksum reach
    the caller, which stops when a step changes nothing.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    seen = None
    while True:
        edges = written(_contracted(edges), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select("node", F.col("other").alias("root"))
        seen = state
