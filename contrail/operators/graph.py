"""Breadth-first search over a directed edge table, and reachability reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortest_hops(edges: DataFrame, source: str) -> DataFrame:
    """Hop count and one shortest path from ``source`` for every node of ``edges``
    (columns ``src``, ``dst``).

    Level by level: the frontier joins the edges, nodes already reached are
    removed with an anti-join, and each new node keeps the smallest
    ``path + [predecessor]``.  Since every frontier path is already the smallest
    shortest path to its node, that minimum is the smallest shortest path, element
    by element.  Each level checkpoints its new nodes alone, which cuts the lineage,
    and only the emptiness of the new frontier returns to the driver.

    ``path`` lists the nodes from the source up to, not including, the node;
    unreachable nodes get null hops and path."""
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()) \
        .distinct().checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    empty_path = F.array().cast("array<string>")
    reached = nodes.where(F.col("node") == source).select(
        "node", F.lit(0).alias("hops"), empty_path.alias("path")).checkpoint(eager=True)
    frontier = reached
    level = 0
    while True:
        level += 1
        step = frontier.join(edges, frontier["node"] == edges["src"]).select(
            edges["dst"].alias("node"), F.concat(frontier["path"], F.array(frontier["node"])).alias("path"))
        new = (step.join(reached, "node", "left_anti")
               .groupBy("node").agg(F.min("path").alias("path"))
               .select("node", F.lit(level).alias("hops"), "path")
               .checkpoint(eager=True))
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        frontier = new
    return nodes.join(reached, "node", "left").select("node", F.col("hops").cast("int"), "path")


def route_report(paths: DataFrame, destinations: DataFrame) -> DataFrame:
    """For each destination (column ``destination``), how it is reached from the
    search source: unknown (not a node), unreachable, same, direct or connecting,
    with the route (path plus node, joined by '-').  Nodes match ignoring case;
    when several nodes fold to one destination the nearest, then smallest, wins."""
    folded = paths.withColumn("destination", F.upper("node"))
    best = folded.groupBy("destination").agg(
        F.min_by(F.struct("node", "hops", "path"),
                 F.struct(F.col("hops").isNull(), F.col("hops"), F.col("node"))).alias("m"))
    joined = destinations.select("destination").distinct().join(best, "destination", "left")
    hops = F.col("m.hops")
    status = (F.when(F.col("m").isNull(), "unknown")
              .when(hops.isNull(), "unreachable")
              .when(hops == 0, "same")
              .when(hops == 1, "direct")
              .otherwise("connecting"))
    route = F.when(hops.isNotNull(), F.array_join(F.concat(F.col("m.path"), F.array(F.col("m.node"))), "-"))
    return joined.select("destination", status.alias("status"), hops.cast("int").alias("hops"),
                         route.alias("route"))


def busiest_source(edges: DataFrame, key: str = "src", weight: str | None = None) -> str | None:
    """The key with the largest total ``weight`` (or most rows), ties by smallest
    key; only that one value comes to the driver."""
    total = F.sum(weight) if weight else F.count(F.lit(1))
    row = (edges.groupBy(key).agg(total.alias("n"))
           .orderBy(F.col("n").desc(), F.col(key).asc()).first())
    return None if row is None else row[key]


def pagerank(edges: DataFrame, weight: str, damping: float = 0.85, accuracy: float = 1e-5) -> DataFrame:
    """``node`` and ``rank``: the share of time that a random traveller spends at each node of ``edges``.

    The traveller follows an edge in proportion to ``weight``, and with probability 1 - ``damping``, or where no edge
    leaves, goes to any node.  Steps repeat until no rank can be off by more than ``accuracy`` of itself: what is still
    to come is at most damping / (1 - damping) times the last change."""
    total = edges.groupBy("src").agg(F.sum(weight).alias("total"))
    links = edges.join(total, "src").select("src", "dst", (F.col(weight) / F.col("total")).alias("share")).checkpoint()
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct().checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / max(n, 1)).alias("rank"))
    while n:
        arrived = links.join(ranks, F.col("src") == F.col("node")).groupBy("dst").agg(
            F.sum(F.col("share") * F.col("rank")).alias("arrived"))
        moved = ranks.join(arrived, F.col("node") == F.col("dst"), "left").select(
            "node", F.col("rank").alias("before"), F.coalesce("arrived", F.lit(0.0)).alias("arrived")).checkpoint()
        stranded = 1.0 - moved.agg(F.sum("arrived")).first()[0]
        rank = (1 - damping) / n + damping * (F.col("arrived") + stranded / n)
        change = moved.agg(F.sum(F.abs(rank - F.col("before")))).first()[0]
        ranks = moved.select("node", rank.alias("rank"))
        if change * damping / (1 - damping) <= accuracy * (1 - damping) / n:
            break
    return ranks
