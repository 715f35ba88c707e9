"""Connected components by alternating star contraction.

Every round links each node's larger neighbours to its smallest neighbour, then
each node's smaller neighbours to the smallest of them. Long chains halve from
round to round, so the number of rounds follows the logarithm of the longest
path. The loop ends when a round changes no edge; there is no other limit.
Groups of related nodes should be linked as stars (every member to one member)
rather than as all pairs, which keeps the edge list linear in the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: A node with more than one in so many of all edges is heavy.
HEAVY = 1024


def star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Link every member of a group to the group's smallest member: (src, dst) both ways."""
    hub = members.groupBy(group_col).agg(F.min(node_col).alias("_hub"))
    one = members.join(hub, group_col).select(F.col(node_col).alias("src"), F.col("_hub").alias("dst"))
    one = one.filter(F.col("src") != F.col("dst"))
    return one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _with_lowest(edges: DataFrame, lowest: DataFrame, count: int) -> DataFrame:
    """Edges with ``m`` of their first node, from ``lowest`` (src, m, n: that node's edges out of ``count``).

    Edges of heavy nodes meet it where they are, so no task gets all edges of one.
    """
    # Fewer than 2 * HEAVY nodes can have that many edges each, whatever the data.
    heavy = lowest.filter(F.col("n") > max(count // HEAVY, HEAVY)).select("src", F.col("m").alias("heavy_m"))
    tagged = edges.join(F.broadcast(heavy), "src", "left")
    light = tagged.filter("heavy_m IS NULL").join(lowest, "src").select("src", "dst", "m")
    return light.unionByName(tagged.filter("heavy_m IS NOT NULL").select("src", "dst", F.col("heavy_m").alias("m")))


def _contract(edges: DataFrame, count: int) -> DataFrame:
    """One round over ``count`` edges (src > dst)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("m"), F.count("*").alias("n"))
    large = _with_lowest(both.filter("dst > src"), lowest, count).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    large = materialize(large.distinct())
    lowest = large.groupBy("src").agg(F.min("dst").alias("m"), F.count("*").alias("n"))
    moved = _with_lowest(large, lowest, count).filter("dst <> m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(lowest.select("src", F.col("m").alias("dst"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, component) for each node that has an edge and isn't its component's smallest node itself.

    ``edges`` has ``src`` and ``dst`` in any direction; loops and repeats do no harm.
    """
    now = materialize(
        edges.filter("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    state = None
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.xxhash64("dst", "src").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        state = seen
        now = materialize(_contract(now, seen[0]))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    ``nodes`` has ``node``; ``edges`` has ``src`` and ``dst``.
    """
    return (
        nodes.select("node")
        .distinct()
        .join(component_roots(edges), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
