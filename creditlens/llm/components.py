"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return both.withColumn("m", least).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    least = down.withColumn("m", F.min("b").over(Window.partitionBy("a")))
    linked = least.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return linked.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``: long) to the least node it is connected with.

    Alternates the two star steps, each a shuffle by node, until nothing changes; the number
    of rounds grows with the logarithm of the longest path. Returns ``node`` and ``root``;
    least nodes themselves have no row.
    """
    state, before = stored(_small_star(edges), "links"), None
    while True:
        now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, before = stored(_small_star(_large_star(state)), "links"), now
