"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``group`` (least node of the component) for every node of ``links`` (``a``, ``b``).

    Two steps alternate until nothing changes.  First each node hands its larger neighbours to the least node it
    knows, then its smaller ones.  Both leave the components as they are and end in stars around the least nodes.
    Only the least neighbour of a node is aggregated, so a hub costs no more memory than any node."""
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        edges = small.checkpoint()
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("group")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("group")).distinct())
        before = state
