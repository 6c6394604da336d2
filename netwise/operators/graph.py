"""Connected groups and load order on edge tables, in a few joins each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netwise.operators.hierarchy import cut


def _follow(hops: DataFrame) -> DataFrame:
    """Where repeated hops lead: (node, root). Every pass doubles the hops taken."""
    while True:
        onward = hops.select(F.col("node").alias("root"), F.col("root").alias("next"))
        further = cut(hops.join(onward, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        hops = further.select("node", "root")
        if further.where("moved").isEmpty():
            return hops


def connected(edges: DataFrame) -> DataFrame:
    """Groups of nodes that undirected edges (a, b) connect: (node, group_id).

    ``group_id`` is the group's smallest node; nodes without an edge to another
    node are absent. Every node hops to its smallest neighbour, hops are
    followed to their end, and the ends become the nodes of a smaller graph,
    until no edge is left. At least half of the nodes go each time, so about
    log(n) rounds do. A node with very many edges is only ever aggregated.
    """
    links = cut(edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct())
    found = None
    while found is None or not links.isEmpty():
        roots = _follow(cut(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))))
        if found is None:
            found = roots
        else:
            later = roots.select(F.col("node").alias("root"), F.col("root").alias("end"))
            found = cut(found.join(later, "root", "left").select("node", F.coalesce("end", "root").alias("root")))
        ends = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_end"))
        links = cut(links.join(ends("a"), "a").join(ends("b"), "b").where("a_end != b_end").select(
            F.col("a_end").alias("a"), F.col("b_end").alias("b")
        ).distinct())
    return found.withColumnRenamed("root", "group_id")


def load_waves(needs: DataFrame) -> DataFrame:
    """When each node can be loaded, given what it ``needs`` (node, needed): (node, wave).

    Nodes that need nothing are absent: they come first, in wave 0. A node's
    wave is one more than the latest of those it needs, and null when it is on
    a cycle or needs, directly or through others, a node on one. Each round
    drops needs that the wave before has met, so there are as many rounds as
    waves, over fewer and fewer rows.
    """
    open_needs = cut(needs.select("node", "needed").distinct())
    left, wave, found = open_needs.count(), 0, []
    while left:
        wave += 1
        blocked = open_needs.select(F.col("node").alias("needed")).distinct()
        still = cut(open_needs.join(blocked, "needed", "left_semi").select("node", "needed"))
        now = still.count()
        stuck = now == left  # no need was met: cycles and what waits for them are left
        free = open_needs if stuck else open_needs.join(still.select("node").distinct(), "node", "left_anti")
        found.append(free.select("node").distinct().withColumn("wave", F.lit(None if stuck else wave).cast("int")))
        if len(found) == 20:  # keeps the plan of a deep order small
            found = [cut(_union(found))]
        open_needs, left = still, 0 if stuck else now
    return _union(found) if found else needs.select("node", F.lit(None).cast("int").alias("wave")).limit(0)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out
