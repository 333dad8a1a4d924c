"""Connected components of very large graphs, and groups of visitors linked by shared booking keys.

Components are found by alternating two local steps until no edge changes. The large-star step links
every greater neighbour of a node to the node's least neighbour; the small-star step does the same
for the smaller neighbours. Both keep the components as they are, and the graph turns into one star
around the least node of each component after a number of steps that grows with the logarithm of the
graph's size, not with the length of its chains. A node's neighbours are only ever reduced by `min`
and joined back, never gathered; the neighbours of a very large star are a skewed join key, which
adaptive execution splits. Each step's edges are checkpointed to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.session import shared_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """`node`, `component`: the least node reachable from each node that occurs in `edges`.

    An edge from a node to itself keeps a node without other edges in the result. The rounds join by merging,
    since a broadcast in each round would pile up in the driver's memory.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    alone = pairs.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = pairs.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    links = links.distinct().checkpoint()
    state = _fingerprint(links)
    while state[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            break
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return stars.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least.hint("merge"), "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least).distinct()


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Edge count and a combined hash of all edges; equal only when no edge changed."""
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def connected_groups(edges: DataFrame, node: str = "clientID", link: str = "purchase_key") -> DataFrame:
    """One row per node with at least one edge: its group id (least node id reachable) and group size.

    Each link value joins its nodes to the least of them, which keeps the groups and needs one edge
    per row instead of one per pair of nodes.
    """
    edges = edges.select(F.col(node).alias("node"), F.col(link).alias("link"))
    centres = edges.groupBy("link").agg(F.min("node").alias("centre"))
    groups = connected_components(edges.join(centres, "link"), "node", "centre")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias(node), F.col("component").alias("group_id"), "group_size"
    )
