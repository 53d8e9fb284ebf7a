"""Connected components of a graph given as pairs of ids, computed in shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize


def _attach_to_least(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the least id known around that node."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _attach_smaller(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the least of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``); ``component`` is
    the least id that can be reached. Nodes without edges to others don't appear.

    Both steps turn edges towards the least id and never lose a connection; when nothing
    changes any more, each component is a star around its least id. The number of rounds grows
    with the logarithm of the longest path.
    """
    state = None
    edges = edges.where(F.col("a") != F.col("b")).select("a", "b")
    while True:
        edges = materialize(_attach_smaller(_attach_to_least(edges)).where(F.col("a") != F.col("b")).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
