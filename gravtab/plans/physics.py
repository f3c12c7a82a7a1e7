"""Per-snapshot physics jobs over the clean states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.functions.columns import STATE, all_not_null
from gravtab.operators import near_bodies
from gravtab.operators import neighbours as nb
from gravtab.operators import radii
from gravtab.operators import snapshot_stats as stats
from gravtab.operators.binaries import pair_histories
from gravtab.operators.tree import ALLOWED_ERROR, tree_accelerations
from gravtab.session import output_folder, store_table
from gravtab.sources.snapshots import load_states, read_states, write_states, write_time_mismatches
from gravtab.sources.tables import read_table


def _states(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_states(spark, base_dir)


def _states_g(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.with_g(load_states(spark, base_dir), read_table(spark, base_dir, "runs"))


def _pair_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean states stored once for the pair jobs.

    A pair job reads its input four times (both join sides and the tile
    counts of each); from a stored table those are pruned Parquet scans,
    without it the raw snapshot table would be folded four times.
    """
    return store_table(load_states(spark, base_dir), "pair-states")


def _pair_states_g(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.with_g(_pair_states(spark, base_dir), read_table(spark, base_dir, "runs"))


def ingest_snapshots(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean snapshot table, one state per (run_id, t, id), and
    return it read back.

    ``target`` (default: a new folder under the checkpoint directory) gets the
    table ``states`` by run_id, and in ``time_mismatches`` the rows whose time
    differs from that in their file path. Running it again, also after a stop,
    replaces the runs it reads and leaves others as they are.
    """
    folder = output_folder(spark, target, "snapshot-table")
    write_time_mismatches(read_table(spark, base_dir, "snapshots"), f"{folder}/time_mismatches")
    write_states(load_states(spark, base_dir), f"{folder}/states")
    return read_states(spark, f"{folder}/states")


def centre_of_mass(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre of mass, total mass and body count of every snapshot."""
    return stats.centre_of_mass(_states(spark, base_dir))


def kinetic_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total kinetic energy of every snapshot."""
    return stats.kinetic_energy(_states(spark, base_dir))


def potential_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total pair potential of every snapshot with the run's G."""
    return stats.potential_energy(_states_g(spark, base_dir))


def total_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kinetic, potential and total energy of every snapshot with the run's G."""
    return stats.total_energy(_states_g(spark, base_dir))


def bound_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gravitationally bound pairs of every snapshot and the extent of their orbits."""
    return nb.bound_pairs(_pair_states_g(spark, base_dir))


def binary_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """When every bound pair formed and parted, and whether its orbit shrank."""
    states = _pair_states_g(spark, base_dir)
    return pair_histories(store_table(nb.bound_pairs(states), "bound-pairs"), states.where(all_not_null(STATE)))


def virial_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """2T/|U| of every snapshot."""
    return stats.virial_ratio(total_energy(spark, base_dir))


def angular_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total angular momentum about the origin of every snapshot."""
    return stats.angular_momentum(_states(spark, base_dir))


def total_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total mass and linear momentum of every snapshot."""
    return stats.total_momentum(_states(spark, base_dir))


def velocity_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mass-weighted velocity dispersion about the centre-of-mass velocity."""
    return stats.velocity_dispersion(_states(spark, base_dir))


def state_vector_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element-wise sum of the 7-value state vector of every snapshot."""
    return stats.state_vector_sum(_states(spark, base_dir))


def pair_acceleration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acceleration on every body from all other bodies of its snapshot."""
    from gravtab.operators.pairs import accelerations
    b = _pair_states_g(spark, base_dir).where(all_not_null(("x", "y", "z", "m")))
    return accelerations(b.select("run_id", "t", "id", "x", "y", "z", "m", "g"), ("run_id", "t"))


def tree_acceleration(spark: SparkSession, base_dir: str, error: float = ALLOWED_ERROR) -> DataFrame:
    """Acceleration on every body, within ``error`` of the sum of the pulls' sizes."""
    return tree_accelerations(stats.with_g(_states(spark, base_dir), read_table(spark, base_dir, "runs")),
                              ("run_id", "t"), error)


def pair_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unsigned acceleration term of every ordered pair in every snapshot."""
    return nb.pair_contributions(_pair_states(spark, base_dir))


def top_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three bodies pulling hardest on every body of every snapshot."""
    return nb.top_contributors(_pair_states(spark, base_dir), k=3)


def unordered_pair_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unordered pair of bodies of every snapshot with its separation."""
    return nb.unordered_pair_distances(_pair_states(spark, base_dir))


def close_encounters(spark: SparkSession, base_dir: str, radius: float = 0.01) -> DataFrame:
    """Pairs of bodies closer than ``radius`` in any snapshot."""
    return nb.close_encounters(_pair_states(spark, base_dir), radius)


def nearest_neighbour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest other body of every body of every snapshot."""
    return nb.nearest_neighbour(_states(spark, base_dir))


def min_pair_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closest pair of every snapshot."""
    return nb.min_pair_distance(_states(spark, base_dir))


def neighbour_density(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Local mass density around every body, from its k nearest neighbours."""
    return near_bodies.neighbour_density(_states(spark, base_dir).where(all_not_null(("x", "y", "z", "m"))),
                                         ("run_id", "t"), k)


def cluster_core(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Density centre and core radius of every snapshot; escaping bodies hardly move them."""
    bodies = store_table(_states(spark, base_dir).where(all_not_null(("x", "y", "z", "m"))), "bodies")
    density = store_table(near_bodies.neighbour_density(bodies, ("run_id", "t"), k), "densities")
    return near_bodies.density_centre(bodies, density, ("run_id", "t"))


def force_balance_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net against total pairwise force per snapshot (Newton's third law)."""
    return nb.force_balance(_pair_states_g(spark, base_dir))


def escaper_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbound bodies (positive specific energy) of every snapshot."""
    return nb.escapers(_pair_states_g(spark, base_dir))


def half_mass_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radius around the centre of mass holding half the mass, per snapshot."""
    return radii.half_mass_radius(_states(spark, base_dir))


def half_mass_radius_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-mass radius per snapshot by distance buckets, for very large snapshots."""
    return radii.half_mass_radius_two_level(_states(spark, base_dir))


def lagrangian_radii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radii holding 10, 50 and 90 percent of the mass, per snapshot."""
    return radii.lagrangian_radii(_states(spark, base_dir))


def mass_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative mass profile around the centre of mass, per snapshot."""
    return radii.mass_profile(_states(spark, base_dir))


def closest_to_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body nearest the centre of mass of every snapshot."""
    return radii.closest_to_centroid(_states(spark, base_dir))
