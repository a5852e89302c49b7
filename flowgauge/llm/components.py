"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.tables import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.bit_xor(F.xxhash64("root", "node"))).first())


def connected_groups(edges: DataFrame) -> DataFrame:
    """For every node that an edge (`node`, `root`) touches, except the smallest of its group: that smallest node as `root`.

    Each round links all larger neighbours of a node to its smallest one, then each node's own smaller neighbours
    to the smallest of them.  Groups turn into stars in a number of rounds that grows with the logarithm of
    their size.  A round is one stored table, and stops when nothing changed.
    """
    def towards_smallest(edges: DataFrame) -> DataFrame:
        """Edges (node, root) regrouped by `node`: each root and the node itself now lead to the smallest root."""
        smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
        moved = (edges.join(smallest, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root")))
        return moved.unionByName(smallest.select("node", F.col("least").alias("root")))

    edges = stored(edges.select("node", "root").filter("node > root").distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        smallest = (edges.select(F.col("root").alias("node"), "root")
                    .unionByName(edges).groupBy("node").agg(F.min("root").alias("least")))
        spread = (edges.withColumnsRenamed({"node": "larger", "root": "node"}).join(smallest, "node")
                  .select(F.col("larger").alias("node"), F.col("least").alias("root")))
        edges = stored(towards_smallest(spread.distinct()).distinct(), "links")
    return edges
