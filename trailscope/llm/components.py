"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.llm.storage import stored


def _toward_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node around it.

    With ``larger`` the neighbours above the node are moved, else the node
    itself and those below it.
    """
    if larger:
        around = edges.union(edges.select("b", "a"))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    if larger:
        moved = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (around.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.where("a <> low")))
    return moved.distinct()


def connected_components(edges: DataFrame, stored: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    ``edges`` has the columns ``a`` and ``b``, both long; edges from a node to
    itself are ignored.  Each pass ties nodes to smaller ones (the alternating
    large-star and small-star steps of Kiveris et al.), until the edges form
    stars and a pass changes nothing.  Passes grow with the logarithm of the
    longest path.  Each is written to the shared folder, by ``stored``.
    """
    edges = stored(edges.where("a <> b").select("a", "b"), "edges")
    state = None
    while True:
        edges = stored(_toward_minimum(_toward_minimum(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
