"""Iterative graph closures as DataFrame loops.

Each round is a join and an aggregate over the whole edge set; only a row
count per round reaches the driver.  Lineage is cut every round with a
reliable ``checkpoint()`` into the session's checkpoint folder, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    raise RuntimeError("set spark.checkpoint.dir (SparkContext.setCheckpointDir) to run graph loops")


def _flat(links: DataFrame) -> bool:
    """Whether every node hangs on one label, and no label hangs on another."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    uses = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return uses.where("hangs > 1 or (hangs > 0 and holds > 0)").isEmpty()


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of an undirected graph given as links between two nodes.

    Returns (node, label) for every linked node; label is the smallest node of
    its component.  Each round hangs every node's larger neighbours, then its
    smaller ones, onto the smallest node in sight, so trees flatten and the
    rounds grow with the logarithm of the longest chain, not its length.
    """
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    links = _cut(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _flat(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        links = _cut(smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
    return (links.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()))


def connected_components(edges: DataFrame, node: str = "node", via: str = "via") -> DataFrame:
    """Components of a bipartite graph given as (node, via) pairs.

    Returns (node, label) for every node, where label is the smallest node of
    the component (struct ordering, NULL fields first).  Nodes link when they
    share a ``via`` value.
    """
    pairs = _cut(edges.select(F.col(node).alias("node"), F.col(via).alias("via")).distinct())
    hubs = pairs.groupBy("via").agg(F.min("node").alias("hub"))
    linked = link_components(pairs.join(hubs, "via"), "node", "hub")
    return (pairs.select("node").distinct().join(linked, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def hop_distances(edges: DataFrame, src: str = "origin", dst: str = "destination") -> DataFrame:
    """Fewest directed hops between every ordered pair of distinct reachable
    nodes: breadth-first search from all sources at once."""
    e = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                  .where(F.col("a") != F.col("b")).distinct())
    frontier = e.select(F.col("a").alias("s"), F.col("b").alias("t"), F.lit(1).alias("hops"))
    visited = _cut(frontier)
    frontier = visited
    hops = 1
    while True:
        hops += 1
        step = (frontier.join(e, frontier["t"] == e["a"])
                        .select(frontier["s"].alias("s"), e["b"].alias("t"))
                        .where(F.col("s") != F.col("t")).distinct())
        step = step.join(visited.select("s", "t"), ["s", "t"], "left_anti")
        step = _cut(step.select("s", "t", F.lit(hops).alias("hops")))
        if step.count() == 0:
            break
        visited = _cut(visited.unionByName(step))
        frontier = step
    return visited.select(F.col("s").alias(src), F.col("t").alias(dst), F.col("hops").cast("int"))
