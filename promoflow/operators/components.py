"""Connected components of a graph given by its edges, in few rounds whatever its shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoflow.storage import written_table


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest neighbour (or to itself, if smaller)."""
    around = _both_ways(edges)
    smallest = around.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    larger = around.where(F.col("dst") > F.col("src")).join(smallest, "src")
    return larger.select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    smallest = down.groupBy("src").agg(F.min("dst").alias("low"))
    moved = down.join(smallest, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(smallest.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has an edge.

    ``edges`` has ``src`` and ``dst`` of one ordered type; null ends, loops and repeated edges
    are ignored. Alternating star contractions run until nothing changes, which takes a number of
    rounds that grows with the logarithm of the longest path. A node with very many neighbours is
    reduced map-side, and its join can be split by adaptive execution.
    """
    edges = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    edges, before = written_table(edges, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = written_table(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("dst").alias("node")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
