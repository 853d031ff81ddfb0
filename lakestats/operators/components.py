"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakestats.session import write_stored


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("node > neighbour").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = edges.union(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    least = both.groupBy("node").agg(F.min("neighbour").alias("least"))
    return _distinct(both.where("neighbour > node").join(least, "node").select(
        F.col("neighbour").alias("node"), F.least("least", "node").alias("neighbour")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    moved = edges.join(least, "node").select(F.col("neighbour").alias("node"),
                                             F.col("least").alias("neighbour"))
    return _distinct(moved.union(least.withColumnRenamed("least", "neighbour")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge, the component being its
    smallest node.

    ``edges`` has two columns of one orderable type; direction, repetition and
    loops do not matter. Each round lets the nodes of a neighbourhood hook onto
    the smallest of them, from above and from below, so the number of rounds
    grows with the logarithm of the longest path, in any order of ids. It ends
    when a round changes no edge. Each round is stored under the shared folder,
    so a lost executor costs one round.
    """
    a, b = edges.columns
    nodes = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("neighbour"))
    current, before = nodes.distinct(), None
    while True:
        current = write_stored(current if before is None else _small_star(_large_star(current)), "components")
        after = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "neighbour"))).first()
        if before == after:
            break
        before = after
    # Now every node but the smallest has one edge, to the smallest.
    return (current.groupBy("node").agg(F.min("neighbour").alias("component"))
            .union(current.select(F.col("neighbour"), F.col("neighbour")))
            .groupBy("node").agg(F.min("component").alias("component")))
