"""The k nearest bodies of every body.

A snapshot that fits a tile is compared as a whole inside one task, which returns one
row per body. Larger ones are searched in cells that fit each body's surroundings.
The cube around such a snapshot is halved again and again. A body looks for the
smallest of its cells that holds more than k bodies. Its k nearest then lie no
farther than that cell's diagonal, which one ring of cells twice as wide covers.
So bodies in a dense core search small cells and those in the halo wide ones,
and nobody is compared with a whole large snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION, norm3
from gravtab.operators.meetings import Columns, by_size, meet, separation
from gravtab.session import store_table

LEVELS = 20
# Snapshots of up to so many bodies are compared as a whole.
ONE_CELL = 4096
OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def _cell(level) -> list:
    """Cell numbers of a body on a level, from those on the deepest."""
    return [F.floor(F.col("_i" + a) / F.pow(F.lit(2.0), LEVELS - level)).cast("int").alias("_c" + a) for a in POSITION]


def nearest(bodies: DataFrame, keys: Sequence[str], k: int, carry: Sequence[str] = (),
            one_cell: int = ONE_CELL) -> DataFrame:
    """keys, id and near for every body that has k others in its group.

    near lists the k nearest ones (ties: smaller id) as dist, id_other and their columns
    ``carry``, the nearest first. ``bodies`` has keys, id, x, y, z without NULL.
    """
    keys = list(keys)
    bodies = store_table(bodies.select(*keys, "id", *POSITION, *carry), "near-bodies")
    tile_rows = max(1, one_cell)
    small, large = by_size(bodies, keys, tile_rows)
    types = {f.name: f.dataType.simpleString() for f in bodies.schema.fields}

    def closest(c: Columns, some: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
        _, dist = separation(c, some, others)
        same = c["id"][some][:, :, None] == c["id"][others][:, None, :]
        # Distances that are no number come last, the body itself never.
        order = np.nan_to_num(dist, nan=1e250, posinf=1e200)
        order[same] = np.inf
        found = [(~same).sum(2) * (others.shape[1] > k)]
        for _ in range(k):
            # The first of equal ones has the smallest id.
            best = order.argmin(2)
            partner = np.take_along_axis(others, best, 1)
            found += [np.take_along_axis(dist, best[:, :, None], 2)[:, :, 0],
                      *[c[name][partner] for name in ("id", *carry)]]
            np.put_along_axis(order, best[:, :, None], np.inf, 2)
        return found

    columns = {"dist": "double", "id_other": types["id"], **{name: types[name] for name in carry}}
    results = ["_others bigint", *[f"_{name}{i} {kind}" for i in range(k) for name, kind in columns.items()]]
    listed = F.array(*[F.struct(*[F.col(f"_{name}{i}").alias(name) for name in columns]) for i in range(k)])
    near = (meet(small, keys, [*POSITION, *carry], ", ".join(results), closest, tile_rows=tile_rows)
            .where("_others > 0").withColumn("_found", F.least(F.lit(k), F.col("_others")).cast("int"))
            .select(*keys, "id", F.slice(listed, F.lit(1), F.col("_found")).alias("near")))
    if large is None:
        return near
    order = Window.partitionBy(*keys, "id").orderBy("dist", "id_other")
    ranked = (_candidates(large, keys, k, carry).withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= k))
    return near.union(ranked.groupBy(*keys, "id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("near")))


def _candidates(bodies: DataFrame, keys: Sequence[str], k: int, carry: Sequence[str]) -> DataFrame:
    """keys, id, id_other, dist and the other body's columns ``carry`` for
    pairs of bodies; among them are the k nearest of every body that has k
    others in its group.

    Of bodies that share a place the k + 1 with the smallest ids are candidates,
    which is all that ties by id can ask for.
    """
    keys = list(keys)
    spans = [F.max(a) - F.min(a) for a in POSITION]
    cube = (bodies.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.greatest(*spans).alias("_width"),
                                      *[F.min(a).alias("_low" + a) for a in POSITION])
            .where(F.col("_n") > k)
            .withColumn("_deepest", F.least(F.lit(LEVELS), F.ceil(F.log2(F.col("_n")) / 3) + 6).cast("int")))
    steps = [F.least(F.floor(F.coalesce(F.try_divide(F.col(a) - F.col("_low" + a), F.col("_width")), F.lit(0.0))
                             * 2**LEVELS), F.lit(2**LEVELS - 1)).cast("int").alias("_i" + a) for a in POSITION]
    placed = store_table(bodies.join(cube, keys).select(*keys, "id", *POSITION, *carry, "_width", "_deepest", *steps),
                         "placed-bodies")
    cell = [*keys, "_level", *["_c" + a for a in POSITION]]

    # The deepest cell of each body that holds more than k bodies.
    at_levels = (placed.select("*", F.explode(F.sequence(F.lit(0), "_deepest")).alias("_level"))
                 .select(*keys, "id", "_level", *_cell(F.col("_level"))))
    full = at_levels.groupBy(*cell).agg(F.count(F.lit(1)).alias("_held")).where(F.col("_held") > k).drop("_held")
    fitting = at_levels.join(full, cell, "left_semi").groupBy(*keys, "id").agg(F.max("_level").alias("_fits"))
    asking = (placed.join(fitting, [*keys, "id"], "left").withColumn("_fits", F.coalesce("_fits", F.lit(0)))
              .withColumn("_level", F.greatest(F.col("_fits") - 1, F.lit(0)))
              .withColumn("_reach", F.col("_width") * F.pow(F.lit(2.0), -F.col("_fits")) * 1.7321)
              .select(*keys, "id", *POSITION, "_level", "_reach", *_cell(F.col("_level"))))
    levels = asking.select(*keys, "_level").distinct()
    last = F.pow(F.lit(2.0), F.col("_level")) - 1
    ring = F.explode(F.when(F.col("_level") == 0, F.array(F.struct(*[F.lit(0).alias(a) for a in POSITION])))
                     .otherwise(F.array(*[F.struct(*[F.lit(o).alias(a) for a, o in zip(POSITION, offset)])
                                          for offset in OFFSETS])))
    asking = (asking.withColumn("_o", ring)
              .withColumns({"_c" + a: F.col("_c" + a) + F.col("_o")[a] for a in POSITION}).drop("_o")
              .where(F.least(*["_c" + a for a in POSITION]) >= 0).where(F.greatest(*["_c" + a for a in POSITION]) <= last))

    first = Window.partitionBy(*keys, *POSITION).orderBy("id")
    crowd = placed.withColumn("_at", F.row_number().over(first)).where(F.col("_at") <= k + 1)
    offered = crowd.join(levels, keys).select(*keys, "_level", *_cell(F.col("_level")), F.col("id").alias("id_other"),
                                              *carry, *[F.col(a).alias("_o" + a) for a in POSITION])
    dist = norm3(*(F.col(a) - F.col("_o" + a) for a in POSITION))
    return (asking.join(offered, cell).where(F.col("id") != F.col("id_other")).withColumn("dist", dist)
            .where(F.col("dist") <= F.col("_reach")).select(*keys, "id", "id_other", "dist", *carry))


def neighbour_density(bodies: DataFrame, keys: Sequence[str], k: int = 6, one_cell: int = ONE_CELL) -> DataFrame:
    """keys, id, dist_k and density for every body with k others in its group.

    dist_k is the distance of the k-th nearest body (ties by id); the density
    is the mass of those before it over the volume of that radius, NULL if the
    radius is 0. Rows of ``bodies`` with a NULL among x, y, z, m must be left out.
    """
    found = nearest(bodies, keys, k, ["m"], one_cell).select(
        *keys, "id", F.element_at("near", -1)["dist"].alias("dist_k"),
        F.aggregate(F.slice("near", 1, k - 1), F.lit(0.0), lambda total, other: total + other["m"]).alias("_m"))
    volume = F.pow("dist_k", F.lit(3.0)) * (4 / 3) * F.pi()
    return found.select(*keys, "id", "dist_k", F.when(F.col("dist_k") > 0, F.try_divide("_m", volume)).alias("density"))


def density_centre(bodies: DataFrame, density: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, dc_x, dc_y, dc_z, r_core and n_bodies of every group.

    The centre is the mean position weighted by ``density`` (keys, id,
    density); r_core is the mean distance from it with the same weights.
    Bodies without a density are left out, and so are groups without any.
    """
    weighted = (density.where("density is not null").select(*keys, "id", "density")
                .join(bodies.select(*keys, "id", *POSITION), [*keys, "id"]))
    total = F.sum("density")
    centres = (weighted.groupBy(*keys).agg(total.alias("_total"), F.count(F.lit(1)).alias("n_bodies"),
                                           *[F.sum(F.col("density") * F.col(a)).alias("_" + a) for a in POSITION])
               .where("_total > 0")
               .select(*keys, "n_bodies", *[(F.col("_" + a) / F.col("_total")).alias("dc_" + a) for a in POSITION]))
    dist = norm3(*(F.col(a) - F.col("dc_" + a) for a in POSITION))
    centre = ["dc_" + a for a in POSITION]
    return (weighted.join(centres, list(keys)).groupBy(*keys)
            .agg(*[F.first(c).alias(c) for c in centre], (F.sum(F.col("density") * dist) / total).alias("r_core"),
                 F.first("n_bodies").alias("n_bodies")))
