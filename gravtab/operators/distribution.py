"""Histograms, quantiles and density grids of per-state quantities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravtab.functions.columns import all_not_null
from gravtab.operators.ranking import exact_percentiles
from gravtab.session import store_table

# Keeps the rank error of a sketch near a quarter of one percent.
SKETCH_SIZE = 2000


def auto_bins_histogram(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Histogram per group with the bin count chosen automatically.

    Width = min(Freedman-Diaconis 2*IQR/n^(1/3), Sturges range/(log2 n + 1)),
    Sturges alone when IQR = 0; bins = ceil(range/width) (1 if width is 0);
    equal-width edges from min to max (min-0.5 .. max+0.5 when they are equal);
    half-open bins, the last one closed. Every bin is listed, empty ones too.
    Quartiles are exact (see ``exact_percentiles``); counting is one hash
    aggregation over (group, bin).
    """
    group = list(group)
    # The values are read for the counts, the quartiles, the span and the
    # binning; stored once, the input plan runs once.
    v = store_table(df.select(*group, value).where(F.col(value).isNotNull()), "histogram-input")
    stats = exact_percentiles(v, group, value, {"_p25": 0.25, "_p75": 0.75})
    span = v.groupBy(*group).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    s = stats.join(span, on=group)
    n = F.col("n").cast("double")
    iqr = F.col("_p75") - F.col("_p25")
    fd = F.lit(2.0) * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    st = (F.col("_hi") - F.col("_lo")) / (F.log2(n) + F.lit(1.0))
    width = F.when(iqr > 0, F.least(fd, st)).otherwise(st)
    bins = F.when(width > 0, F.ceil((F.col("_hi") - F.col("_lo")) / width)).otherwise(F.lit(1))
    same = F.col("_hi") == F.col("_lo")
    s = s.select(*group, bins.cast("int").alias("_bins"),
                 F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_first"),
                 F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_last"))
    s = s.withColumn("_step", (F.col("_last") - F.col("_first")) / F.col("_bins"))

    def edge(i):
        return F.when(i >= F.col("_bins"), F.col("_last")).otherwise(i * F.col("_step") + F.col("_first"))

    x = F.col(value)
    raw = ((x - F.col("_first")) / (F.col("_last") - F.col("_first")) * F.col("_bins")).cast("int")
    idx0 = F.when(raw >= F.col("_bins"), F.col("_bins") - 1).otherwise(raw)
    located = v.join(s, on=group).withColumn("_i", idx0)
    located = located.withColumn("_i", F.when(x < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    located = located.withColumn(
        "_i", F.when((x >= edge(F.col("_i") + 1)) & (F.col("_i") != F.col("_bins") - 1),
                     F.col("_i") + 1).otherwise(F.col("_i")))
    counts = located.groupBy(*group, (F.col("_i") + 1).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    all_bins = s.select(*group, "_bins", "_first", "_last", "_step",
                        F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin"))
    out = all_bins.join(counts, on=[*group, "bin"], how="left")
    return out.select(*group, F.col("bin").cast("int").alias("bin"),
                      edge(F.col("bin") - 1).alias("lo_edge"), edge(F.col("bin")).alias("hi_edge"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str,
                     probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles with a mergeable sketch (rank error about
    n/accuracy), one partial aggregation per group; n is exact."""
    group = list(group)
    names = list(probs)
    v = df.where(F.col(value).isNotNull())
    s = v.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [float(probs[k]) for k in names], accuracy).alias("_q"))
    return s.select(*group, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])


def adaptive_cells(points: DataFrame, group: Sequence[str], axes: Sequence[str], most: int = 8,
                   deepest: int = 10, weight: str = "m") -> DataFrame:
    """group, level, cell numbers, count, summed weight and density of cubes
    that are small only where points crowd.

    Cubes of width 1 with more than ``most`` points are halved along each axis,
    and so on down to level ``deepest``. Points are counted on all levels in one
    aggregation; a cube stays whole if it holds few enough and the one around it did not.
    Points with a NULL among ``axes`` are left out.
    """
    group, cell = list(group), ["c" + a for a in axes]
    scale = F.pow(F.lit(2.0), F.col("level"))
    counts = (points.where(all_not_null(axes)).select("*", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("level"))
              .groupBy(*group, "level", *[F.floor(F.col(a) * scale).cast("bigint").alias(c) for a, c in zip(axes, cell)])
              .agg(F.count(F.lit(1)).alias("count"), F.sum(weight).alias("m_sum")))
    crowded = counts.where((F.col("count") > most) & (F.col("level") < deepest)).select(*group, "level", *cell)
    around = [*group, "level", *cell]
    whole = counts.where((F.col("count") <= most) | (F.col("level") == deepest))
    inside = (whole.where("level > 0").withColumns({"_" + c: F.col(c) for c in cell}).withColumn("level", F.col("level") - 1)
              .withColumns({c: F.floor(F.col(c) / 2) for c in cell}).join(crowded, around, "left_semi")
              .withColumn("level", F.col("level") + 1).withColumns({c: F.col("_" + c) for c in cell}))
    density = F.col("count") * F.pow(scale, F.lit(float(len(axes))))
    return whole.where("level = 0").unionByName(inside.drop(*["_" + c for c in cell])).select(
        *group, "level", *cell, "count", "m_sum", density.alias("density"))


def sketch_by_slice(df: DataFrame, group: str, time: str, value: str, width: float, size: int = SKETCH_SIZE) -> DataFrame:
    """group, slice, sketch: one mergeable summary of the values of every slice
    floor(time / width)."""
    at = F.floor(F.col(time) / F.lit(float(width))).alias("slice")
    return (df.where(all_not_null((time, value))).groupBy(group, at)
            .agg(F.kll_sketch_agg_double(value, size).alias("sketch")))


def sketched_percentiles(sketches: DataFrame, ranges: DataFrame, group: str, probs: dict[str, float],
                         size: int = SKETCH_SIZE) -> DataFrame:
    """group, slice_from, slice_to, n and percentiles of every range of slices
    in ``ranges``, from the sketches alone.

    A percentile is one of the values, its rank off by less than a hundredth of n.
    Ranges without values have no row.
    """
    inside = (F.col("slice") >= F.col("slice_from")) & (F.col("slice") <= F.col("slice_to"))
    merged = (ranges.join(sketches, group).where(inside).groupBy(group, "slice_from", "slice_to")
              .agg(F.kll_merge_agg_double("sketch", size).alias("_s")))
    return merged.select(group, "slice_from", "slice_to", F.kll_sketch_get_n_double("_s").alias("n"),
                         *[F.kll_sketch_get_quantile_double("_s", F.lit(float(q))).alias(name)
                           for name, q in probs.items()])


def vector_sums(df: DataFrame, by: str, vector: str) -> DataFrame:
    """by, n, sums: the element-wise sum of an array column of any length.

    Rows whose array is NULL are left out; a NULL element makes the sum at its
    place NULL. Arrays of different length in one group are an error.
    """
    each = df.where(F.col(vector).isNotNull()).select(
        by, F.posexplode_outer(F.transform(vector, lambda x: x.cast("double"))).alias("_at", "_value"))
    whole = F.when(F.count("_value") == F.count(F.lit(1)), F.sum("_value"))
    places = each.groupBy(by, "_at").agg(F.count(F.lit(1)).alias("_n"), whole.alias("_sum"))
    listed = F.array_sort(F.collect_list(F.when(F.col("_at").isNotNull(), F.struct("_at", "_sum"))))
    groups = places.groupBy(by).agg(F.min("_n").alias("n"), F.max("_n").alias("_most"),
                                    (F.count("_at") == F.count(F.lit(1))).alias("_filled"),
                                    (F.count("_at") == 0).alias("_empty"), listed.alias("_sums"))
    equal = (F.col("n") == F.col("_most")) & (F.col("_filled") | F.col("_empty"))
    sums = F.when(equal, F.col("_sums")["_sum"]).otherwise(
        F.raise_error(F.lit(f"{vector}: arrays of different length in one group")).cast("array<double>"))
    return groups.select(by, "n", sums.alias("sums"))


def density_grid(points: DataFrame, group: Sequence[str], axes: Sequence[str],
                 width: float, weight: str = "m") -> DataFrame:
    """Count and summed weight of points per grid cell floor(axis / width)."""
    group = list(group)
    p = points.where(F.expr(" AND ".join(f"{a} IS NOT NULL" for a in axes)))
    cells = [F.floor(F.col(a) / F.lit(float(width))).cast("bigint").alias("c" + a) for a in axes]
    return p.groupBy(*group, *cells).agg(F.count(F.lit(1)).alias("count"),
                                         F.sum(weight).alias("m_sum"))
