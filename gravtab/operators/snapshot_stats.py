"""Per-snapshot physical statistics: centre of mass, energies, momenta.

Every function groups by the snapshot key (run_id, t) with partial (map-side)
aggregation, so any number of snapshots is one job and a large snapshot is
summed in parallel before its single row is formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION, STATE, VELOCITY, all_not_null, safe_div
from gravtab.operators.pairs import DEFAULT_TILE_ROWS, pair_potential

KEYS = ("run_id", "t")


def with_g(states: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach the run's gravitational constant as column g (1 if the run is unknown)."""
    g = runs.select("run_id", F.col("g").alias("_g"))
    return (states.join(g, on="run_id", how="left")
            .withColumn("g", F.coalesce(F.col("_g"), F.lit(1.0))).drop("_g"))


def usable(states: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bodies with no NULL among ``cols``."""
    return states.where(all_not_null(cols))


def centre_of_mass(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """cm = sum(m r)/sum(m) (NULL when sum(m) = 0), total mass, bodies used."""
    b = usable(states, ("x", "y", "z", "m"))
    sums = b.groupBy(*keys).agg(
        *[F.sum(F.col("m") * F.col(a)).alias("_s" + a) for a in POSITION],
        F.sum("m").alias("m_total"), F.count(F.lit(1)).alias("n_bodies"))
    return sums.select(*keys, *[safe_div(F.col("_s" + a), F.col("m_total")).alias("cm_" + a)
                                for a in POSITION], "m_total", "n_bodies")


def kinetic_energy(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """sum m (vx^2 + vy^2 + vz^2) / 2 over bodies with velocity and mass."""
    b = usable(states, ("vx", "vy", "vz", "m"))
    return b.groupBy(*keys).agg(
        F.sum(kinetic_term()).alias("kinetic"), F.count(F.lit(1)).alias("n_bodies"))


def kinetic_term():
    v2 = F.col("vx") * F.col("vx") + F.col("vy") * F.col("vy") + F.col("vz") * F.col("vz")
    return F.col("m") * v2 / 2


def potential_energy(states_g: DataFrame, keys: Sequence[str] = KEYS, *,
                     tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """-G sum_{i<j} m_i m_j / |r_i - r_j| per snapshot; pairs at distance 0 add
    nothing and a single body gives 0. Input carries column g."""
    b = usable(states_g, ("x", "y", "z", "m"))
    return potential_of(b, keys, tile_rows=tile_rows)


def potential_of(bodies_g: DataFrame, keys: Sequence[str], *,
                 tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    groups = bodies_g.groupBy(*keys).agg(F.max("g").alias("_g"))
    sums = pair_potential(bodies_g.select(*keys, "id", "x", "y", "z", "m"), keys,
                          tile_rows=tile_rows)
    out = groups.join(sums, on=list(keys), how="left")
    return out.select(
        *keys,
        (-F.col("_g") * F.coalesce(F.col("pair_sum"), F.lit(0.0))).alias("potential"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"))


def total_energy(states_g: DataFrame, keys: Sequence[str] = KEYS, *,
                 tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Kinetic, potential and total energy over bodies with a full state,
    using each run's own G."""
    b = usable(states_g, STATE)
    kin = b.groupBy(*keys).agg(F.sum(kinetic_term()).alias("kinetic"),
                               F.count(F.lit(1)).alias("n_bodies"))
    pot = potential_of(b, keys, tile_rows=tile_rows)
    return (kin.join(pot, on=list(keys))
            .select(*keys, "kinetic", "potential",
                    (F.col("kinetic") + F.col("potential")).alias("e"), "n_bodies"))


def virial_ratio(energy: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """q = 2T/|U|, NULL when U = 0."""
    return energy.select(*keys, safe_div(2 * F.col("kinetic"), F.abs(F.col("potential"))).alias("q"))


def angular_momentum(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """sum m (r x v) about the origin, and its length."""
    b = usable(states, STATE)
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    vx, vy, vz = F.col("vx"), F.col("vy"), F.col("vz")
    m = F.col("m")
    s = b.groupBy(*keys).agg(
        F.sum(m * (y * vz - z * vy)).alias("jx"),
        F.sum(m * (z * vx - x * vz)).alias("jy"),
        F.sum(m * (x * vy - y * vx)).alias("jz"))
    j = F.sqrt(F.col("jx") * F.col("jx") + F.col("jy") * F.col("jy") + F.col("jz") * F.col("jz"))
    return s.select(*keys, "jx", "jy", "jz", j.alias("j"))


def total_momentum(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Total mass and sum m v per snapshot."""
    b = usable(states, ("vx", "vy", "vz", "m"))
    return b.groupBy(*keys).agg(
        F.sum("m").alias("m_total"),
        *[F.sum(F.col("m") * F.col(v)).alias("p" + v[1]) for v in VELOCITY])


def velocity_dispersion(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """sigma = sqrt(sum m |v - v_cm|^2 / sum m) about the mass-weighted mean velocity.

    Two passes (mean velocity per snapshot, joined back by key) rather than the
    one-pass moment formula, which cancels badly when the bulk velocity is
    large next to the spread.
    """
    b = usable(states, ("vx", "vy", "vz", "m"))
    m = F.col("m")
    mean = b.groupBy(*keys).agg(
        F.sum(m).alias("_m"), *[F.sum(m * F.col(v)).alias("_p" + v) for v in VELOCITY])
    mean = mean.select(*keys, "_m", *[safe_div(F.col("_p" + v), F.col("_m")).alias("_c" + v)
                                      for v in VELOCITY])
    d = [F.col(v) - F.col("_c" + v) for v in VELOCITY]
    s = b.join(mean, on=list(keys)).groupBy(*keys).agg(
        F.max("_m").alias("_m"),
        F.sum(m * (d[0] * d[0] + d[1] * d[1] + d[2] * d[2])).alias("_spread"),
        F.count(F.lit(1)).alias("n_bodies"))
    sigma = F.sqrt(safe_div(F.col("_spread"), F.col("_m")))
    return s.select(*keys, F.when(F.col("_m") != 0, sigma).alias("sigma"), "n_bodies")


def state_vector_sum(states: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Element-wise sum of the 7-value state vector, as one array column."""
    b = usable(states, STATE)
    s = b.groupBy(*keys).agg(*[F.sum(c).alias("_s" + c) for c in STATE],
                             F.count(F.lit(1)).alias("n_bodies"))
    return s.select(*keys, F.array(*[F.col("_s" + c) for c in STATE]).alias("sums"), "n_bodies")
