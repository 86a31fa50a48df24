"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import written


def _with_smallest(edges: DataFrame) -> DataFrame:
    """(node, other, smallest): every edge with the smallest of the node and its neighbours.

    The minimum is pre-aggregated and joined back, so a node with very many
    neighbours never has to sit in one task.
    """
    smallest = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    return edges.join(smallest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "other").union(edges.select("other", "node"))
    return (
        _with_smallest(both)
        .where("other > node")
        .select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Every edge of the input points from a node to a smaller one."""
    linked = _with_smallest(edges)
    moved = linked.where("other != smallest").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
    own = linked.select("node", F.col("smallest").alias("other"))
    return moved.union(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two integer columns) that is not a root.

    Alternates large-star and small-star steps until each component is a star
    around its smallest node.  Self-loops, repeated edges and both directions
    of an edge are allowed; NULL ends are ignored.  Each step is stored in the
    shared work folder, so neither lineage nor driver memory grows.
    """
    a, b = edges.columns
    stars = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    stars, state = written(stars.distinct(), "edges"), None
    while True:
        before = state
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return stars.toDF("node", "root")
        stars = written(_small_star(_large_star(stars)), "edges")
