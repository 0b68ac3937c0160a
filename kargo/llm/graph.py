"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kargo.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``); the root is the component's smallest node.

    Each pass points the larger neighbours of every node, then the smaller
    ones, at its smallest neighbour.  The passes end when every node points at
    a root; their number grows with the logarithm of the longest chain.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written first, so that the join can split a node with very many neighbours.
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = materialize(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        inner = new.select(F.col("b").alias("a")).distinct().join(new.select("a").distinct(), "a", "left_semi")
        several = new.groupBy("a").count().where("count > 1")
        edges = new
        if inner.isEmpty() and several.isEmpty():
            roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
