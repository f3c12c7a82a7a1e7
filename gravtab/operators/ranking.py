"""Exact order statistics per group without sorting a whole group in one task.

A group (for example one run's speeds over all its states) may be far larger
than a task can sort. The rows are range-partitioned on (group, value) -- the
partitioner samples the data, so a hot group is spread over many partitions
-- and sorted inside each partition. Each row's rank in its group is then the
rows of the same group in earlier partitions (a running sum over a table of
one row per partition and group) plus its position inside its partition
(from monotonically_increasing_id, which numbers rows in partition order).
Only the partitions holding a wanted rank are read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravtab.session import store_table


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def values_at_ranks(df: DataFrame, group: Sequence[str], value: str, wanted: DataFrame,
                    rank: str = "rank", partitions: int | None = None) -> DataFrame:
    """For each row (group, rank) of ``wanted`` (rank from 1), the value of
    that rank in ascending order within the group. Output: group, rank, value."""
    group = list(group)
    n_parts = partitions or _partitions(df.sparkSession)
    ranked = (df.select(*group, value).where(F.col(value).isNotNull())
              .repartitionByRange(n_parts, *group, value)
              .sortWithinPartitions(*group, value)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # The range bounds come from a sample, so the numbered rows are stored:
    # computed twice, they could be cut in different places.
    ranked = store_table(ranked, "ranked")
    parts = ranked.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_c"),
                                               F.min("_mid").alias("_m0"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("_off", F.sum("_c").over(w) - F.col("_c"))
    hits = (parts.join(wanted.select(*group, F.col(rank).alias("_rank")), on=group)
            .where((F.col("_rank") > F.col("_off")) & (F.col("_rank") <= F.col("_off") + F.col("_c")))
            .withColumn("_mid", F.col("_m0") + (F.col("_rank") - F.col("_off") - 1))
            .select("_pid", *group, "_mid", "_rank"))
    found = ranked.join(hits, on=["_pid", *group, "_mid"])
    return found.select(*group, F.col("_rank").alias(rank), F.col(value))


def global_positions(df: DataFrame, order: Sequence[str], name: str = "index") -> DataFrame:
    """Add the 1-based position of each row in the order of the columns
    ``order``, which must be unique, over the whole table.

    Rows are range-partitioned and sorted within partitions; each partition is
    offset by the rows of those before it. Only one row per partition goes
    through a single task.
    """
    ranked = store_table(df.repartitionByRange(_partitions(df.sparkSession), *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
             .select("_pid", (F.coalesce(F.sum("_c").over(earlier), F.lit(0)) - F.col("_m0") + 1).alias("_off")))
    return (ranked.join(F.broadcast(parts), "_pid")
            .select((F.col("_mid") + F.col("_off")).alias(name), *df.columns))


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str,
                      probs: dict[str, float]) -> DataFrame:
    """Percentiles by linear interpolation between order statistics (the
    usual 'linear' definition: position (n-1)p, 0-based). Output: group, n,
    and one column per name in ``probs``. NULL values are ignored."""
    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    wanted = None
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h)
        part = counts.select(*group, F.lit(name).alias("_q"), (lo + 1).alias("_lo"),
                             F.least(lo + 2, F.col("n")).alias("_hi"), (h - lo).alias("_frac"))
        wanted = part if wanted is None else wanted.unionByName(part)
    ranks = (wanted.select(*group, F.col("_lo").alias("rank"))
             .unionByName(wanted.select(*group, F.col("_hi").alias("rank"))).distinct())
    vals = values_at_ranks(df, group, value, ranks)
    lo_v = vals.select(*group, F.col("rank").alias("_lo"), F.col(value).alias("_vlo"))
    hi_v = vals.select(*group, F.col("rank").alias("_hi"), F.col(value).alias("_vhi"))
    interp = (wanted.join(lo_v, on=[*group, "_lo"]).join(hi_v, on=[*group, "_hi"])
              .select(*group, "_q",
                      F.when(F.col("_frac") == 0, F.col("_vlo"))
                      .otherwise(F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
                      .alias("_v")))
    pivot = interp.groupBy(*group).agg(*[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name)
                                         for name in probs])
    return counts.join(pivot, on=group)


def row_positions(df: DataFrame, group: Sequence[str], order: str, name: str = "pos",
                  block: int = 65536) -> DataFrame:
    """Add the 1-based position of each row within its group in ascending
    ``order`` (an integer column, unique within a group): a row_number that
    never sorts more than ``block`` consecutive order values in one task.

    Rows are numbered inside blocks of the order value (order div block) with
    a window, and each block is offset by the rows of the earlier blocks of
    its group (a running sum over one row per block).
    """
    group = list(group)
    blk = F.floor(F.col(order) / F.lit(block))
    b = df.withColumn("_blk", blk)
    w_in = Window.partitionBy(*group, "_blk").orderBy(order)
    b = b.withColumn("_in", F.row_number().over(w_in))
    sizes = b.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    w_off = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.withColumn("_off", F.sum("_c").over(w_off) - F.col("_c")).drop("_c")
    return (b.join(sizes, on=[*group, "_blk"])
            .withColumn(name, F.col("_off") + F.col("_in"))
            .drop("_blk", "_in", "_off"))


def running_totals(df: DataFrame, group: Sequence[str], part: str, order: Sequence[str],
                   totals: dict[str, Column]) -> DataFrame:
    """Add running sums, each row included, of the expressions ``totals`` in
    the order of the columns ``order`` within ``group``.

    ``part`` cuts a group into consecutive stretches of the order: it must not
    fall where the order rises. A task sorts one part at a time. Sums per part,
    one row each, are carried on as offsets of the parts behind. ``df`` is read
    twice and must return the same rows each time.
    """
    group = list(group)
    inside = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*group, part).agg(*[F.sum(c).alias("_" + name) for name, c in totals.items()])
    # The first part needs no offset, so groups of one part never meet the join.
    offsets = (parts.select(*group, part, F.row_number().over(Window.partitionBy(*group).orderBy(part)).alias("_at"),
                            *[F.sum("_" + name).over(earlier).alias("_" + name) for name in totals])
               .where("_at > 1").drop("_at"))
    return (df.select("*", *[F.sum(c).over(inside).alias(name) for name, c in totals.items()])
            .join(offsets, [*group, part], "left")
            .withColumns({name: F.col(name) + F.coalesce(F.col("_" + name), F.lit(0)) for name in totals})
            .drop(*["_" + name for name in totals]))
