"""Pairs of bodies within a group (snapshot), the O(n^2) core of the library.

A plain self join on the group key puts each group's n^2 pairs in a single
task, and one large snapshot would then run alone. Here every group is cut
into ``b = ceil(n / tile_rows)`` tiles by a hash of the body id, and the join
is an equi-join on (group key, left tile, right tile): each task sees at most
tile_rows x tile_rows pairs, whatever the group size, and small groups
(b = 1) cost one ordinary equi-join.

Exact: every ordered (or unordered) pair of distinct ids is produced once.
Only results that list pairs are made of such rows; sums over pairs are taken
on arrays (``meetings``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION
from gravtab.operators.meetings import Columns, meet, over_distance, pull, separation

DEFAULT_TILE_ROWS = 4096
OTHER = "_other"


def tile_counts(bodies: DataFrame, keys: Sequence[str], tile_rows: int) -> DataFrame:
    """Number of tiles per group: ceil(n / tile_rows), at least 1."""
    return (bodies.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .select(*keys, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(tile_rows)))
                    .cast("int").alias("_b")))


def body_pairs(bodies: DataFrame, keys: Sequence[str], cols: Sequence[str], *,
               id_col: str = "id", left_only: Sequence[str] = (),
               unordered: bool = False, tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """All pairs of distinct bodies sharing ``keys``.

    Output: keys, id, cols, left_only, id_other, <col>_other for each of cols.
    ``unordered=False`` gives ordered pairs (i, j), i != j, n(n-1) per group;
    ``unordered=True`` gives each pair once with id < id_other, and only the
    tile cells on or above the diagonal are joined (half the work).
    """
    keys = list(keys)
    tiles = tile_counts(bodies, keys, tile_rows)
    tiled = (bodies.select(*keys, id_col, *cols, *left_only)
             .join(tiles, on=keys)
             .withColumn("_tile", F.pmod(F.xxhash64(F.col(id_col)), F.col("_b")).cast("int")))
    last = F.col("_b") - 1
    if unordered:
        left_cells = F.sequence(F.col("_tile"), last)
        right_cells = F.sequence(F.lit(0), F.col("_tile"))
    else:
        left_cells = F.sequence(F.lit(0), last)
        right_cells = left_cells
    left = tiled.select(*keys, id_col, *cols, *left_only,
                        F.col("_tile").alias("_ti"), F.explode(left_cells).alias("_tj"))
    right = tiled.select(*keys, F.col(id_col).alias(id_col + OTHER),
                         *[F.col(c).alias(c + OTHER) for c in cols],
                         F.col("_tile").alias("_tj"), F.explode(right_cells).alias("_ti"))
    joined = left.join(right, on=[*keys, "_ti", "_tj"])
    i, j = F.col(id_col), F.col(id_col + OTHER)
    if not unordered:
        return joined.where(i != j).drop("_ti", "_tj")
    joined = joined.where((F.col("_ti") < F.col("_tj")) | (i < j))
    swap = i > j
    out = [F.col(k) for k in keys]
    out.append(F.when(swap, j).otherwise(i).alias(id_col))
    out += [F.when(swap, F.col(c + OTHER)).otherwise(F.col(c)).alias(c) for c in cols]
    out += [F.col(c) for c in left_only]
    out.append(F.when(swap, i).otherwise(j).alias(id_col + OTHER))
    out += [F.when(swap, F.col(c)).otherwise(F.col(c + OTHER)).alias(c + OTHER) for c in cols]
    return joined.select(*out)


def pair_separation() -> dict[str, Column]:
    """dx, dy, dz (self minus other) and dist for a pair row."""
    d = {a: F.col(a) - F.col(a + OTHER) for a in POSITION}
    dist = F.sqrt(d["x"] * d["x"] + d["y"] * d["y"] + d["z"] * d["z"])
    return {"dx": d["x"], "dy": d["y"], "dz": d["z"], "dist": dist}


def with_separation(pairs: DataFrame) -> DataFrame:
    sep = pair_separation()
    return pairs.select("*", *[v.alias(k) for k, v in sep.items()])


def pull_terms(pairs: DataFrame) -> DataFrame:
    """Unsigned acceleration term of the other body on this one, per pair:
    f = m_other * d / dist^3 per axis, and its size norm = m_other / dist^2.
    Pairs at distance 0 give 0 (they add nothing to sums)."""
    p = with_separation(pairs)
    apart = F.col("dist") > 0
    cube = F.pow(F.col("dist"), 3)
    mo = F.col("m" + OTHER)
    return p.select(
        "*",
        F.when(apart, mo * F.col("dx") / cube).otherwise(0.0).alias("fx"),
        F.when(apart, mo * F.col("dy") / cube).otherwise(0.0).alias("fy"),
        F.when(apart, mo * F.col("dz") / cube).otherwise(0.0).alias("fz"),
        F.when(apart, mo / (F.col("dist") * F.col("dist"))).alias("norm"))


def accelerations(bodies: DataFrame, keys: Sequence[str], *, g_col: str = "g",
                  tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Gravitational acceleration on every body from all other bodies of its group.

    a_i = -G * sum_{j != i} m_j (r_i - r_j) / |r_i - r_j|^3 (force per unit mass;
    the body's own mass is not used). Input: keys, id, x, y, z, m and ``g_col``.
    Output: keys, id, ax, ay, az; a body alone in its group gives no row.
    """
    def pulled(c: Columns, some: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
        return [c[g_col][some], *pull(c, some, others)]

    parts = meet(bodies, keys, [*POSITION, "m", g_col], "_g double, _sx double, _sy double, _sz double", pulled,
                 tile_rows=tile_rows)
    return parts.groupBy(*keys, "id").agg(*[(-F.max("_g") * F.sum("_s" + a)).alias("a" + a) for a in POSITION])


def pair_potential(bodies: DataFrame, keys: Sequence[str], *,
                   tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Per group: sum over unordered pairs at non-zero distance of m_i m_j / dist,
    and the number of such pairs. Groups without a pair give no row."""
    def weighed(c: Columns, some: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
        _, dist = separation(c, some, others)
        return [c["m"][some] * over_distance(c["m"][others], dist, dist).sum(2), np.count_nonzero(dist, axis=2)]

    parts = meet(bodies, keys, [*POSITION, "m"], "pair_sum double, n_pairs bigint", weighed, tile_rows=tile_rows)
    # Each pair was met from both sides.
    sums = parts.groupBy(*keys).agg(F.sum("pair_sum").alias("_s"), F.sum("n_pairs").alias("_n"))
    return sums.select(*keys, F.when(F.col("_n") > 0, F.col("_s") / 2).alias("pair_sum"),
                       (F.col("_n") / 2).cast("bigint").alias("n_pairs"))
