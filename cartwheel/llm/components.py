"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours of ``src`` with the smallest of them and of itself."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_min")).withColumn("_min", F.least("src", "_min"))
    joined = edges.join(smallest, "src")
    moved = joined.where(F.col("dst") > F.col("src")) if larger_only else joined
    moved = moved.select(F.col("dst").alias("src"), F.col("_min").alias("dst"))
    if not larger_only:
        moved = moved.unionByName(smallest.select("src", F.col("_min").alias("dst")))
    return moved.where(F.col("src") != F.col("dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    ``links`` has integer columns ``a`` and ``b`` in any direction. Nodes of no
    link but their own are left out. Alternating star contraction: every round
    moves edges towards the smallest neighbour, first from the larger side,
    then from the smaller, until each node hangs on its root. The number of
    rounds grows with the logarithm of the longest path.
    """
    edges = checkpoint(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        edges = checkpoint(_to_smallest(_to_smallest(both, larger_only=True), larger_only=False))
        reached = edges.agg(F.count(F.lit(1)), F.sum("dst"), F.sum(F.xxhash64("src", "dst") % 1_000_003)).first()
        if reached == state:
            roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(roots)
        state = reached
