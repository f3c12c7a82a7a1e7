"""Mass-ordered statistics around the centre of mass of each snapshot.

Bodies are taken by distance and their masses added up. A large snapshot is
cut into shells, the finer the more bodies it has; each shell is sorted on its
own and starts from the mass inside it, so no task sorts a whole snapshot.
``half_mass_radius_two_level`` sorts nothing but the shell that holds the
wanted radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION, all_not_null, safe_div
from gravtab.operators.ranking import running_totals
from gravtab.session import store_table

KEYS = ("run_id", "t")
# Running masses are summed as exact decimals, so that the comparison with a
# fraction of the total does not depend on summation order: with n equal
# masses, the running mass after n/2 bodies is exactly half the total.
# The decimal point is moved to the largest mass of the snapshot, which leaves
# the digits as they are and fits any unit.
MASS_DECIMAL = "decimal(33,24)"
SUM_DECIMAL = "decimal(34,24)"
# Bodies that one task sorts, about.
SHELL_BODIES = 50_000


def exact_mass():
    """m in units of the power of ten above the largest mass."""
    text = F.col("m").cast("string")
    digits, power = F.substring_index(text, "E", 1), F.substring_index(text, "E", -1)
    moved = F.when(text.contains("E"), power.cast("int")).otherwise(0) - F.col("m_power")
    return F.concat(digits, F.lit("E"), moved.cast("string")).try_cast(MASS_DECIMAL)


def reaches(running, top, q: float):
    """running >= q * top for q a multiple of 0.1, compared exactly."""
    tenths = int(round(q * 10))
    if abs(tenths - q * 10) > 1e-9:
        raise ValueError(f"fraction {q} is not a multiple of 0.1")
    return (running.cast(SUM_DECIMAL) * F.lit(10).cast("decimal(2,0)")
            >= top.cast(SUM_DECIMAL) * F.lit(tenths).cast("decimal(2,0)"))


def with_centre_distance(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Usable bodies (no NULL among x, y, z, m) with cm_x.. of their snapshot,
    d = distance to it (NULL when the centre is NULL), and m_total, m_power (a
    power of ten above all masses) and n_bodies of the snapshot."""
    b = states.where(all_not_null(("x", "y", "z", "m")))
    m = F.col("m")
    centre = b.groupBy(*keys).agg(F.sum(m).alias("_m"),
                                  F.max(F.abs(m)).alias("_largest"), F.count(F.lit(1)).alias("n_bodies"),
                                  *[F.sum(m * F.col(a)).alias("_s" + a) for a in POSITION])
    power = F.when(F.col("_largest") > 0, F.floor(F.log10("_largest")) + 1).otherwise(0).cast("int")
    centre = centre.select(*keys, F.col("_m").alias("m_total"), power.alias("m_power"), "n_bodies",
                           *[safe_div(F.col("_s" + a), F.col("_m")).alias("cm_" + a)
                             for a in POSITION])
    d = [F.col(a) - F.col("cm_" + a) for a in POSITION]
    return (b.join(centre, on=list(keys))
            .withColumn("d", F.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2])))


def shell(shell_bodies: int = SHELL_BODIES):
    """Number of the shell at distance d; rises with d.

    Each doubling of the distance is cut into one shell for every
    ``shell_bodies`` bodies of the snapshot. Small snapshots are one shell.
    Bodies at exactly the same distance stay together.
    """
    per_doubling = F.floor(F.col("n_bodies") / shell_bodies)
    return F.floor(F.log2(F.greatest(F.col("d"), F.lit(1e-300))) * per_doubling)


def _running_mass(bodies: DataFrame, keys: Sequence[str], shell_bodies: int = SHELL_BODIES) -> DataFrame:
    return running_totals(bodies.withColumn("shell", shell(shell_bodies)), keys, "shell", ("d", "id"),
                          {"rank": F.lit(1), "running": exact_mass(), "m_enclosed": F.col("m")})


def mass_radii(states: DataFrame, fractions: dict[str, float], keys: Sequence[str] = KEYS,
               shell_bodies: int = SHELL_BODIES) -> DataFrame:
    """Per snapshot, for each named fraction q: the smallest d at which the
    running mass (bodies by distance) reaches q times the largest running
    mass. NULL when the centre is NULL. Also m_total."""
    b = with_centre_distance(states, keys)
    # Read twice: for the largest running mass and for the bodies that reach a share of it.
    r = store_table(_running_mass(b, keys, shell_bodies).select(*keys, "d", "running", "m_total"), "running-mass")
    top = r.groupBy(*keys).agg(F.max("running").alias("_top"))
    aggs = [F.min(F.when(F.col("d").isNotNull() & reaches(F.col("running"), F.col("_top"), q),
                         F.col("d"))).alias(name) for name, q in fractions.items()]
    return r.join(top, list(keys)).groupBy(*keys).agg(*aggs, F.max("m_total").alias("m_total"))


def half_mass_radius(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return mass_radii(states, {"r_h": 0.5}, keys).select(*keys, "r_h", "m_total")


def lagrangian_radii(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return mass_radii(states, {"r_10": 0.1, "r_50": 0.5, "r_90": 0.9}, keys).select(
        *keys, "r_10", "r_50", "r_90")


def mass_profile(states: DataFrame, keys: Sequence[str] = KEYS, shell_bodies: int = SHELL_BODIES) -> DataFrame:
    """Per body: distance to the centre, rank by (d, id) and enclosed mass."""
    b = with_centre_distance(states, keys).where(F.col("cm_x").isNotNull())
    r = _running_mass(b, keys, shell_bodies)
    return r.select(*keys, "id", "d", F.col("rank").cast("bigint"),
                    "m_enclosed")


def closest_to_centroid(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The body nearest the centre of mass (ties: smaller id)."""
    b = with_centre_distance(states, keys).where(F.col("cm_x").isNotNull())
    best = b.groupBy(*keys).agg(F.min(F.struct(F.col("d").alias("d"), F.col("id").alias("id"))).alias("_b"))
    return best.select(*keys, F.col("_b.id").alias("id"), F.col("_b.d").alias("d"))


def half_mass_radius_two_level(states: DataFrame, keys: Sequence[str] = KEYS,
                               buckets: int = 1024, fraction: float = 0.5) -> DataFrame:
    """Half-mass radius without sorting whole snapshots.

    1. d per body, and per snapshot the largest d;
    2. mass per distance bucket (``buckets`` equal widths over [0, d_max]);
    3. running mass over the buckets of a snapshot (at most ``buckets`` rows)
       gives the first bucket whose cumulative mass reaches fraction * total;
    4. only the bodies of that bucket are sorted, starting from the mass of
       the buckets before it.
    With non-negative masses this returns exactly the radius at which the
    running mass first reaches fraction * total mass.
    """
    keys = list(keys)
    b = with_centre_distance(states, keys)
    span = b.groupBy(*keys).agg(F.max("d").alias("_dmax"), F.max("m_total").alias("m_total"),
                                F.sum(exact_mass()).alias("_mexact"),
                                F.max(F.col("cm_x").isNull().cast("int")).alias("_nocm"))
    nb = F.lit(buckets)
    bucket = F.when(F.col("_dmax") > 0,
                    F.least(F.floor(F.col("d") / F.col("_dmax") * nb), nb - 1)).otherwise(0)
    bb = b.join(span.select(*keys, "_dmax"), on=keys).withColumn("_bucket", bucket.cast("int"))
    per_bucket = bb.groupBy(*keys, "_bucket").agg(F.sum(exact_mass()).alias("_w"))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = (per_bucket.withColumn("_cum", F.sum("_w").over(w))
           .join(span.select(*keys, "_mexact"), on=keys))
    crossing = (cum.where(reaches(F.col("_cum"), F.col("_mexact"), fraction))
                .groupBy(*keys).agg(F.min(F.struct("_bucket", (F.col("_cum") - F.col("_w")).alias("_before")))
                                    .alias("_c"))
                .select(*keys, F.col("_c._bucket").alias("_bucket"), F.col("_c._before").alias("_before")))
    inside = bb.join(crossing, on=[*keys, "_bucket"])
    order = (Window.partitionBy(*keys).orderBy("d", "id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (inside.withColumn("_run", F.col("_before") + F.sum(exact_mass()).over(order))
              .join(span.select(*keys, "_mexact"), on=keys))
    found = (inside.where(reaches(F.col("_run"), F.col("_mexact"), fraction))
             .groupBy(*keys).agg(F.min("d").alias("r_h_approx")))
    return (span.join(found, on=keys, how="left")
            .select(*keys, F.when(F.col("_nocm") == 0, F.col("r_h_approx")).alias("r_h_approx"),
                    "m_total"))
