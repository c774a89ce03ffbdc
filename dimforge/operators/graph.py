"""Connected components over an edge list, as DataFrame joins and aggregations.

Groups are linked without emitting all pairs inside a group: every member of a
group is linked to the group's smallest member (a star), which is enough for the
components to be the same.  Components are found by alternating two steps until the
edges stop changing: the large-star step links every larger neighbour of a node to the
smallest node around it, the small-star step links every smaller neighbour and the node
itself to that smallest node.  The number of rounds grows with the logarithm of the
longest path, not with its length, so there is no limit on rounds.  Each round is
checkpointed, so lineage stays short and a lost executor only repeats one round; a node
with very many neighbours is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Edges (src, dst) linking every node of a group to the group's smallest node."""
    m = memberships.select(F.col(node).alias("src"), F.col(group).alias("_g")).where(
        F.col("_g").isNotNull()).distinct()
    hub = m.groupBy("_g").agg(F.min("src").alias("dst"))
    return m.join(hub, "_g").where(F.col("src") != F.col("dst")).select("src", "dst")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low"))
    return both.join(low, "src").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` must point from the larger node to the smaller one."""
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(low, "src").where(F.col("dst") != F.col("low")).select(
        F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(low.withColumnRenamed("low", "dst")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(src, dst) where dst is the smallest node of src's component; the smallest nodes
    themselves have no row."""
    edges = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    before = None
    while True:
        # Lazy: the aggregation below is the action that writes the checkpoint.
        edges = edges.checkpoint(eager=False)
        digest = F.xxhash64("src", "dst").cast("decimal(20,0)")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())
        if now == before or now[0] == 0:
            return edges
        before = now
        edges = _small_star(_large_star(edges))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of the node's component.
    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``."""
    stars = component_stars(edges).withColumnRenamed("src", "node")
    return nodes.select("node").distinct().join(stars, "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component"))


def clusters(memberships: Sequence[DataFrame], node: str) -> DataFrame:
    """Components of the graph where nodes sharing any group value are linked.
    Each membership frame has columns ``node`` and ``group``."""
    edges = None
    nodes = None
    for m in memberships:
        e = star_edges(m, node, "group")
        edges = e if edges is None else edges.unionByName(e)
        n = m.select(F.col(node).alias("node"))
        nodes = n if nodes is None else nodes.unionByName(n)
    return connected_components(nodes, edges)
