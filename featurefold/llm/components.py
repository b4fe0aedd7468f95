"""Connected components of a graph that does not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns a, b) the least node it is connected to, its root.

    Each round links the neighbours of a node to the least among them, first the larger ones, then
    the smaller ones, until every node hangs on its root directly. The number of rounds grows with
    the logarithm of the number of nodes. Each round is written to the shared folder. Loops and
    repeated edges are harmless. Roots are part of the result; an empty graph gives an empty one.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = written(larger.distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(smaller.union(least).distinct(), "links")
        roots = edges.select(F.col("b").alias("a")).distinct()
        # A node that hangs on two roots still has to bring them together.
        if edges.groupBy("a").count().where("count > 1").isEmpty() and edges.join(roots, "a", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("a", "a"))
