"""Ordered per-run series: drift against a first value, numbering, output cadence.

Per-run first values are taken with an aggregation (min over a (time, value)
struct) and joined back, not with a window over the whole run, so a run with
a very long series is reduced in parallel. Windows are used only on tables of
one row per snapshot or per log line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION


def relative_drift(series: DataFrame, group: Sequence[str], order: str, value: str,
                   first_name: str = "e0", drift_name: str = "de") -> DataFrame:
    """Add the value at the smallest ``order`` of each group and the relative
    drift (value - first) / first; NULL when either is NULL or first is 0."""
    group = list(group)
    first = series.groupBy(*group).agg(
        F.min(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("_f"))
    first = first.select(*group, F.col("_f.v").alias(first_name))
    v0 = F.col(first_name)
    drift = F.when(v0 != 0, (F.col(value) - v0) / v0)
    return series.join(first, on=group).withColumn(drift_name, drift)


def sequence_number(rows: DataFrame, group: Sequence[str], order: str,
                    name: str = "idx") -> DataFrame:
    """1, 2, ... in ascending ``order`` within each group (one row per order value)."""
    w = Window.partitionBy(*group).orderBy(order)
    return rows.withColumn(name, F.row_number().over(w).cast("bigint"))


def cadence_keep(times: DataFrame, group: Sequence[str], time: str, interval: float) -> DataFrame:
    """Thin each group's distinct times by the output rule of a time-stepping loop.

    The loop keeps a time t when ``next <= t`` and then advances ``next`` by
    the interval once, starting from next = t0 + interval (t0 = first time,
    never kept). Closed form without a loop: with thresholds
    P_k = t0 + interval added k times (the same floating-point additions as
    the loop, taken as a running sum in time order), c_s = number of
    thresholds <= t_s, the kept count after the s-th later time is
    k_s = s + min(0, min_{j<=s}(c_j - j)), and t_s is kept when k_s > k_{s-1}.
    Only thresholds P_1..P_N are needed (N = number of later times), since
    k_s <= s. Output: group, time, seq (1, 2, ... over kept times).
    """
    group = list(group)
    w_order = Window.partitionBy(*group).orderBy(time)
    run = w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.lit(float(interval))
    t = (times.select(*group, time).distinct()
         .withColumn("_s", F.row_number().over(w_order) - 1))
    # Running sum of [t0, w, w, ...] in time order: P_s on the row of index s.
    t = t.withColumn("_p", F.sum(F.when(F.col("_s") == 0, F.col(time)).otherwise(step)).over(run))
    later = t.where(F.col("_s") > 0)
    marks = later.select(*group, F.col("_p").alias("_v"), F.lit(0).alias("_kind"),
                         F.lit(None).cast("long").alias("_s"))
    obs = later.select(*group, F.col(time).alias("_v"), F.lit(1).alias("_kind"), "_s")
    both = marks.unionByName(obs)
    # Thresholds sort before times of the same value (P <= t counts).
    w_val = Window.partitionBy(*group).orderBy("_v", "_kind", "_s").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = both.withColumn("_c", F.sum(1 - F.col("_kind")).over(w_val)).where(F.col("_kind") == 1)
    w_s = Window.partitionBy(*group).orderBy("_s")
    slack = F.min(F.col("_c") - F.col("_s")).over(w_s.rowsBetween(Window.unboundedPreceding, 0))
    counted = counted.withColumn("_k", F.col("_s") + F.least(F.lit(0), slack))
    counted = counted.withColumn("_kprev", F.coalesce(F.lag("_k").over(w_s), F.lit(0)))
    kept = counted.where(F.col("_k") > F.col("_kprev"))
    return kept.select(*group, F.col("_v").alias(time), F.col("_k").cast("bigint").alias("seq"))


def path_length(states: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Per group: states used, first and last order value, and the summed
    distance between consecutive positions (0 for one state)."""
    group = list(group)
    b = states.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    w = Window.partitionBy(*group).orderBy(order)
    step = [F.col(a) - F.lag(a).over(w) for a in POSITION]
    b = b.withColumn("_step", F.sqrt(step[0] * step[0] + step[1] * step[1] + step[2] * step[2]))
    return b.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_states"), F.min(order).alias("t_first"),
        F.max(order).alias("t_last"), F.coalesce(F.sum("_step"), F.lit(0.0)).alias("path"))


def windowed_means(states: DataFrame, values: Sequence[str], weights: Sequence[float],
                   group: str = "run_id", time: str = "t", key: str = "id") -> DataFrame:
    """group, time, t_last, key and the weighted means of ``values`` over every
    ``len(weights)`` consecutive times of a group.

    The snapshots of a window are put on top of each other and added up in one
    aggregation, however many they are. A key that lacks one of the times has
    no row; a mean is NULL if one of its values is. States without a time
    are left out.
    """
    size, states = len(weights), states.where(F.col(time).isNotNull())
    order = Window.partitionBy(group).orderBy(time)
    times = (states.select(group, time).distinct()
             .select(group, F.col(time).alias("_first"), F.lead(time, size - 1).over(order).alias("t_last"),
                     F.array(*[F.lead(time, i).over(order) for i in range(size)]).alias("_times"))
             .where("t_last is not null")
             .select(group, "_first", "t_last", F.posexplode("_times").alias("_at", time)))
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.col("_at")]
    means = [F.when(F.count(c) == size, F.sum(weight * F.col(c)) / float(sum(weights))).alias(c) for c in values]
    return (states.select(group, time, key, *values).join(times, [group, time])
            .groupBy(group, "_first", "t_last", key).agg(F.count(F.lit(1)).alias("_n"), *means)
            .where(F.col("_n") == size)
            .select(group, F.col("_first").alias(time), "t_last", key, *values))


def slice_extremes(series: DataFrame, group: str, time: str, value: str, slices: int) -> DataFrame:
    """group, slice, time, value: of every slice of a group's time span the
    first and last entry and those with the smallest and largest value.

    ``slices`` equal slices run from time 0 to the group's largest time. Of equal
    values the earliest counts. Times must be unique in a group.
    """
    most = series.groupBy(group).agg(F.max(time).alias("_most"))
    at = F.coalesce(F.floor(F.try_divide(slices * F.col(time), F.col("_most"))), F.lit(0))
    placed = series.join(most, group).withColumn("slice", F.least(at, F.lit(slices - 1)).cast("int"))
    by_time, entry = F.struct(time, value), F.struct(F.col(time), F.col(value))
    by_value = F.struct(F.col(value).alias("v"), F.col(time).alias("o"), entry.alias("e"))
    by_latest = F.struct(F.col(value).alias("v"), (-F.col(time)).alias("o"), entry.alias("e"))
    kept = placed.groupBy(group, "slice").agg(F.array_distinct(F.array(
        F.min(by_time), F.max(by_time), F.min(by_value)["e"], F.max(by_latest)["e"])).alias("_kept"))
    return kept.select(group, "slice", F.inline("_kept"))


def next_times(states: DataFrame) -> DataFrame:
    """(run_id, t, t2): each snapshot time with the run's next larger one."""
    times = states.select("run_id", "t").where(F.col("t").isNotNull()).distinct()
    w = Window.partitionBy("run_id").orderBy("t")
    return times.withColumn("t2", F.lead("t").over(w)).where(F.col("t2").isNotNull())
