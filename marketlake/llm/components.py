"""Distributed connected components over an edge table.

Each round every node is merged into its smallest neighbour, if that is
smaller; merges are followed to their end, each step twice as far as the one
before, and the edges are rewritten between the merged nodes. A node that two
rounds leave as it is has taken in another, so the nodes halve every two rounds,
and a chain of any order needs steps in the logarithm of its length. Hubs cost no more than other nodes: the smallest neighbour is a
partial aggregate, and edges meet their nodes in joins that adaptive execution
can split. Every round is stored in the shared checkpoint folder, so a lost
executor never repeats the rounds before it, and nothing is sent to the driver
but the number of edges left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored


def _follow(nodes: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by the node it was merged into, if any."""
    step = merged.toDF("_from", "_to")
    joined = nodes.join(step, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")


def _ends(parent: DataFrame) -> DataFrame:
    """(u, v) with ``v`` moved to the last node that its merges lead to."""
    while True:
        ahead = _follow(parent.withColumn("before", F.col("v")), parent, "v")
        jumped = stored(ahead.select("u", "v", (F.col("v") != F.col("before")).alias("moved")), "merged")
        parent = jumped.select("u", "v")
        if jumped.filter("moved").isEmpty():
            return parent


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node reachable. Edges with a null end, loops,
    repeated and reversed edges have no effect; nodes without edges are left out.
    """
    left = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v")
    left = stored(left.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    found = None
    while not left.isEmpty():
        both = left.union(left.select("v", "u"))
        parent = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("v")), "parents")
        merged = _ends(parent)
        if found is None:
            found = merged.toDF("node", "component")
        else:
            found = stored(_follow(found, merged, "component"), "components")
        moved = _follow(_follow(left, merged, "u"), merged, "v").filter("u <> v")
        left = stored(moved.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    if found is None:
        return left.toDF("node", "component")
    return found
