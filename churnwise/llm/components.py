"""Connected components of a large graph, by alternating star contraction.

Each round points the larger neighbours of every node at its smallest one
(large star), then the smaller ones (small star). Stars remain: every node
next to the smallest node of its component. No component is gathered in one
place, and the number of rounds grows with the logarithm of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.workspace import Workspace


def _towards_smallest(links: DataFrame, least_of: DataFrame) -> DataFrame:
    """Replace links (a, b) by (b, smallest neighbour of a)."""
    return (
        links.join(least_of, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .where("a > b")
    )


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of ``links`` (a, b): node, component."""
    links = work.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = work.store(_towards_smallest(both.where("b > a"), least).distinct())
        # All links now lead from a larger to a smaller node.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = work.store(
            _towards_smallest(large, least).union(least.select("a", F.col("least").alias("b"))).distinct()
        )
        work.drop(links)
        work.drop(large)
        links = small
        # Done when every node has one link and none leads on from its end.
        nodes = links.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        ends = links.select(F.col("b").alias("a")).distinct().withColumn("end", F.lit(True))
        if nodes.join(ends, "a", "left").where("n > 1 OR end").isEmpty():
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
