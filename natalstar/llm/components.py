"""Connected components by alternating star contractions.

Every round reconnects each node to the smallest node it can see, first among its
larger neighbours, then among its smaller ones, until only stars are left. The
number of rounds grows with the logarithm of the longest chain. No neighbour list
is ever gathered: a round needs minima per node and joins on the node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstar.llm.storage import forget, saved_at


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with ``edges`` (``a``, ``b``: long).

    Returns ``node`` and ``root``, the smallest node of its component, for every node
    but the roots themselves. Loops, repeated edges and edges with a NULL end are
    ignored; without edges the result is empty.
    """
    current = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, path = saved_at(current, "edges")
    before = _state(current)
    while before[0]:
        following, new_path = saved_at(_small_star(_large_star(current)), "edges")
        forget(current, path)
        current, path, after = following, new_path, _state(following)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to the smallest node it sees."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct()
