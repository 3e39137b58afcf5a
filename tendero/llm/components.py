"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.storage import saved


def _towards_least(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the least node of its neighbourhood."""
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
                .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges``, whose two columns are the ends of links.

    ``root`` is the least node that can be reached.  The star method is used:
    every round hangs neighbours under the least node near them, so even long
    chains collapse in a number of rounds that grows with the logarithm of
    the graph.  Each round is written to the shared folder.  Links with a
    null end and links of a node to itself say nothing and are dropped, so
    such nodes get no row unless another link names them.
    """
    a, b = edges.columns
    now = saved(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = saved(_among_smaller(_towards_least(now)), "components")
    roots = now.select("b").distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
