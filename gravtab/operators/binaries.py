"""Histories of bound pairs: when they formed and parted, and how their orbits changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ("run_id", "id", "id_other")


def pair_histories(bound: DataFrame, bodies: DataFrame) -> DataFrame:
    """One row per unbroken series of snapshots in which a pair is bound.

    ``bound`` has run_id, t, id, id_other and the semi-major axis a; ``bodies``
    has run_id, t, id of every body whose state is fully known. Snapshots that
    lack one of the two bodies neither continue nor end a series. t_before and
    t_after are the nearest times at which the pair was seen unbound, NULL if
    there are none.

    Only pairs that are bound at some time are followed, each in a window of
    its own, so the work grows with binaries and snapshots, not with all pairs.
    """
    followed = bound.select(*PAIR).distinct()
    seen = (followed.join(bodies.select("run_id", "t", "id"), ["run_id", "id"])
            .join(bodies.select("run_id", "t", F.col("id").alias("id_other")), ["run_id", "t", "id_other"]))
    marked = (seen.join(bound.select(*PAIR, "t", "a", F.lit(True).alias("bound")), [*PAIR, "t"], "left")
              .withColumn("bound", F.coalesce("bound", F.lit(False))))
    order = Window.partitionBy(*PAIR).orderBy("t")
    starts = F.col("bound") & ~F.coalesce(F.lag("bound").over(order), F.lit(False))
    series = (marked.withColumns({"starts": starts.cast("int"), "t_before": F.lag("t").over(order),
                                  "t_after": F.lead("t").over(order)})
              .withColumn("series", F.sum("starts").over(order)).where("bound"))
    return series.groupBy(*PAIR, "series").agg(
        F.min("t").alias("t_first"), F.max("t").alias("t_last"), F.count(F.lit(1)).alias("n_snapshots"),
        F.min_by("a", "t").alias("a_first"), F.max_by("a", "t").alias("a_last"),
        F.min_by("t_before", "t").alias("t_before"), F.max_by("t_after", "t").alias("t_after")).drop("series")
