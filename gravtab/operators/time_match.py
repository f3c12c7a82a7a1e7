"""Tracks compared at times of their own: each state meets the nearest ones
of another run, and a cubic through those gives the state in between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION, VELOCITY, all_not_null

MOTION = (*POSITION, *VELOCITY)
# Smaller errors are rounding.
LEAST_ERROR = 1e-12


def between(before: Column, after: Column, t: Column, axis: str) -> tuple[Column, Column]:
    """Position and velocity at time ``t`` on the cubic that meets position and
    velocity of both neighbours."""
    span = after["t"] - before["t"]
    s = (t - before["t"]) / span
    p0, p1 = before[axis], after[axis]
    v0, v1 = before["v" + axis] * span, after["v" + axis] * span
    # p0 + s v0 + s^2 b + s^3 c
    b, c = 3 * (p1 - p0) - 2 * v0 - v1, 2 * (p0 - p1) + v0 + v1
    return p0 + s * (v0 + s * (b + s * c)), (v0 + s * (2 * b + 3 * s * c)) / span


def matched_states(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """run_a, run_b, t, id, same, and x..vz of both runs (those of b with the
    prefix ``r_``), for every state of a that b covers.

    ``pairs`` has run_a and run_b. ``same`` tells whether b has a state at
    exactly t. Otherwise the nearest states of the same body before and after
    give it; without both there is no row. States with a NULL among t, x..vz
    are left out.

    Both runs' states of a body are merged in time order, one body of one pair
    at a time, so no task holds a whole run.
    """
    usable = states.where(all_not_null(("t", *MOTION))).select("run_id", "t", "id", F.struct("t", *MOTION).alias("s"))
    sides = [pairs.select("run_a", "run_b", F.col(run).alias("run_id")).join(usable, "run_id")
             .select("run_a", "run_b", "id", "t", *[(F.col("s") if run == side else F.lit(None)).alias(name)
                                                    for side, name in (("run_a", "a"), ("run_b", "b"))])
             for run in ("run_a", "run_b")]
    track = Window.partitionBy("run_a", "run_b", "id")

    def nearest(order: Column) -> Column:
        so_far = track.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("b", ignorenulls=True).over(so_far)

    found = (sides[0].unionByName(sides[1])
             .withColumn("before", nearest(F.col("t").asc())).withColumn("after", nearest(F.col("t").desc()))
             .where("a is not null and before is not null and after is not null"))
    before, after, t = F.col("before"), F.col("after"), F.col("t")
    same = before["t"] == t
    columns = []
    for axis in POSITION:
        position, velocity = between(before, after, t, axis)
        columns += [F.when(same, before[axis]).otherwise(position).alias("r_" + axis),
                    F.when(same, before["v" + axis]).otherwise(velocity).alias("r_v" + axis)]
    return found.select("run_a", "run_b", "t", "id", same.alias("same"), *[F.col("a")[c].alias(c) for c in MOTION],
                        *columns)


def track_errors(matched: DataFrame) -> DataFrame:
    """Per pair of runs: numbers of matched times and states, and root mean
    square differences of position and velocity."""
    def square(axes: tuple[str, ...]) -> Column:
        return sum((F.pow(F.col(c) - F.col("r_" + c), 2) for c in axes), F.lit(0.0))

    def root(mean: Column) -> Column:
        return F.when(F.sqrt(mean) < LEAST_ERROR, 0.0).otherwise(F.sqrt(mean))

    # Bodies of one time are added up first; times are then counted as rows.
    by_time = (matched.select("run_a", "run_b", "t", "same", square(POSITION).alias("pos"), square(VELOCITY).alias("vel"))
               .groupBy("run_a", "run_b", "t")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("same").alias("n_same"), F.sum("pos").alias("pos"),
                    F.sum("vel").alias("vel"), F.sum(F.when(F.col("same"), F.col("pos"))).alias("pos_same")))
    total = {c: F.sum(c) for c in ("n", "n_same", "pos", "vel", "pos_same")}
    return by_time.groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n_times"), total["n"].alias("n_matched"), total["n_same"].alias("n_same"),
        root(total["pos"] / total["n"]).alias("rmse_pos"), root(total["vel"] / total["n"]).alias("rmse_vel"),
        root(F.try_divide(total["pos_same"], total["n_same"])).alias("rmse_same"))
