"""Bodies of the initial-condition clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravtab.functions.columns import STATE


def merge_bodies(cluster_bodies: DataFrame) -> DataFrame:
    """One body per (cluster_id, id): each column the largest non-null value
    among the repeated rows of that key (NULL only if all are NULL)."""
    return cluster_bodies.groupBy("cluster_id", "id").agg(
        *[F.max(c).alias(c) for c in STATE])


def capped_bodies(bodies: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` smallest body ids of every cluster, a repeatable trial subset.

    A window ranks ids inside each cluster; the cap is the feature here, a
    quick-trial load, and the choice by id makes it deterministic.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("cluster_id").orderBy("id")
    return (bodies.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n).drop("_rank"))
