"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

# A round writes no more files than it has so many links for, but one for each core.
LINKS_PER_FILE = 250_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them (edges have a > b)."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that has an edge and is not its component's smallest.

    ``edges`` has two long columns ``a`` and ``b``. Neighbours are reduced to their minimum
    before they are shuffled, so a node with very many edges costs no more than others.
    """
    current = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = stored(current, "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # a round never adds links
        files = max(edges.sparkSession.sparkContext.defaultParallelism, -(-state[0] // LINKS_PER_FILE))
        current = stored(_small_star(_large_star(current)).coalesce(files), "links")
