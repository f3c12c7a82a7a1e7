"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravtab.session import store_table


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node
    that it can reach.

    Each round every node points to its smallest neighbour and links are drawn
    between what their ends point to, until none is left. The number of nodes
    falls by half or more in a round. Every round is stored, so a lost
    executor costs one round at most.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels, edges = None, store_table(both.where("a <> b").distinct(), "links")
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while not edges.isEmpty():
        points = store_table(edges.groupBy("a").agg(F.min("b").alias("b"))
                             .select(F.col("a").alias("_from"), F.least("a", "b").alias("_to")), "points")
        if labels is None:
            labels = points.select(F.col("_from").alias("node"), F.col("_to").alias("component"))
        else:
            labels = (labels.join(points, F.col("component") == F.col("_from"), "left")
                      .select("node", F.coalesce("_to", "component").alias("component")))
        labels = store_table(labels, "labels")
        ends = points.select(F.col("_from").alias("b"), F.col("_to").alias("_b"))
        edges = store_table(edges.join(points, F.col("a") == F.col("_from")).select("_to", "b")
                            .join(ends, "b").select(F.col("_to").alias("a"), F.col("_b").alias("b"))
                            .where("a <> b").distinct(), "links")
    return labels
