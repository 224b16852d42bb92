"""Connected components of a large graph, by alternating star contractions.

Every round moves edges towards the smallest node of their neighbourhood until each component is a
star around its smallest node. Rounds grow with the logarithm of a component's width. Edges never
multiply: a round writes at most as many as it read. Node minima combine before the shuffle, and a
hub's edges meet its minimum in a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fermata.llm.tables import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every linked node: ``root`` is the smallest node of its component.

    Null ends and self-links count for nothing; without links the result is empty.
    """
    edges = written(_downward(links.select(F.col(a).alias("node"), F.col(b).alias("root"))), "links")
    before = _state(edges)
    while before[0]:
        edges = written(_small_star(_large_star(edges)), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.where("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("root"), F.col("node")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    larger = edges.select(F.col("root").alias("node"), F.col("node").alias("far"))
    return _downward(larger.join(least, "node").select(F.col("far").alias("node"), F.col("least").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return _downward(moved.union(least.select("node", F.col("least").alias("root"))))


def _state(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
