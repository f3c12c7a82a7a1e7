"""Jobs over the initial-condition clusters and their comparison with runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.functions.columns import STATE, all_not_null
from gravtab.operators import compare
from gravtab.operators.pairs import pair_potential
from gravtab.operators.snapshot_stats import kinetic_term
from gravtab.session import output_folder, store_table, write_mode
from gravtab.sources.bodies import capped_bodies, merge_bodies
from gravtab.sources.landed import parse_check_results
from gravtab.sources.snapshots import load_states
from gravtab.sources.tables import read_table

# A stored energy agrees with the recomputed one up to this difference.
RESULT_TOLERANCE = 1e-4


def file_name(path_col):
    """The part of a path after its last '/'."""
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def body_energy(bodies: DataFrame, key: str, g: float = 1.0) -> DataFrame:
    """Total energy T + U per ``key`` over bodies with a full state, with a
    fixed G; U skips pairs at distance 0 and is 0 for one body. Groups
    without usable bodies give no row."""
    b = bodies.where(all_not_null(STATE))
    kin = b.groupBy(key).agg(F.sum(kinetic_term()).alias("_t"))
    pot = pair_potential(b.select(key, "id", "x", "y", "z", "m"), [key])
    return (kin.join(pot, on=key, how="left")
            .select(key, (F.col("_t") + F.lit(-g) * F.coalesce(F.col("pair_sum"), F.lit(0.0))).alias("e")))


def energy_check(spark: SparkSession, base_dir: str, target: str | None = None,
                 replace: bool = False) -> DataFrame:
    """Each cluster file's total energy (G = 1) against its model's target.

    The result is also written to ``target`` as CSV (default: a new folder
    under the checkpoint directory).
    """
    result = store_table(cluster_energies(spark, base_dir), "energy-check")
    write_check_csv(result, output_folder(spark, target, "energy-check-csv"), write_mode(replace))
    return result


def cluster_energies(spark: SparkSession, base_dir: str) -> DataFrame:
    """cluster_id, name, e, target_e, difference and passed of every cluster."""
    clusters = read_table(spark, base_dir, "clusters")
    bodies = merge_bodies(read_table(spark, base_dir, "cluster_bodies"))
    targets = read_table(spark, base_dir, "check_targets")
    e = body_energy(bodies, "cluster_id")
    j = (clusters.select("cluster_id", "file_path", "model")
         .join(e, on="cluster_id", how="left")
         .join(targets, on="model", how="left"))
    return j.select(
        "cluster_id", file_name(F.col("file_path")).alias("name"),
        F.coalesce(F.col("e"), F.lit(0.0)).alias("e"), "target_e",
        F.abs(F.coalesce(F.col("e"), F.lit(0.0)) - F.col("target_e")).alias("difference"),
        (F.abs(F.coalesce(F.col("e"), F.lit(0.0)) - F.col("target_e")) <= F.col("tolerance"))
        .alias("passed"))


def write_check_csv(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an energy-check result as CSV with header name,E,targetE,difference."""
    (result.select(F.col("name"), F.col("e").alias("E"), F.col("target_e").alias("targetE"),
                   "difference")
     .write.mode(mode).option("header", True).csv(path))


def check_results_vs_energy_check(spark: SparkSession, base_dir: str, target: str | None = None,
                                  replace: bool = False) -> DataFrame:
    """Stored energy-check results against the energy of the cluster they name.

    A name that no cluster or several clusters have is not compared. Ragged
    lines go to ``target`` (default: a new folder under the checkpoint directory).
    """
    stored, rejected = parse_check_results(read_table(spark, base_dir, "check_archive"), prefix="")
    rejected.write.mode(write_mode(replace)).parquet(output_folder(spark, target, "check-quarantine"))
    named = (cluster_energies(spark, base_dir).groupBy("name")
             .agg(F.count(F.lit(1)).alias("n_clusters"), F.min("cluster_id").alias("cluster_id"),
                  F.min("e").alias("e")))
    single = F.col("n_clusters") == 1
    difference = F.when(single, F.abs(F.col("e_stored") - F.col("e")))
    return (stored.select("file_path", "line_no", "name", F.col("e").alias("e_stored"))
            .join(named, "name", "left")
            .select("file_path", "line_no", "name", "e_stored",
                    F.coalesce("n_clusters", F.lit(0).cast("bigint")).alias("n_clusters"),
                    F.when(single, F.col("cluster_id")).alias("cluster_id"), F.when(single, F.col("e")).alias("e"),
                    difference.alias("difference"), (difference <= RESULT_TOLERANCE).alias("agrees")))


def cluster_catalog_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate every cluster against its declared size and its body rows."""
    clusters = read_table(spark, base_dir, "clusters")
    raw = read_table(spark, base_dir, "cluster_bodies")
    # Distinct whole rows with their multiplicity (NULLs group together).
    distinct_rows = raw.groupBy("cluster_id", "id", *STATE).agg(F.count(F.lit(1)).alias("_c"))
    per_id = distinct_rows.groupBy("cluster_id", "id").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        *[F.max(c).alias(c) for c in STATE])
    per_cluster = per_id.groupBy("cluster_id").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"),
        (F.sum("_rows") - F.sum("_distinct")).alias("n_exact_repeats"),
        F.count(F.when(F.col("_distinct") > 1, 1)).alias("n_conflicting"),
        F.count(F.when(~all_not_null(STATE), 1)).alias("n_unusable"))
    j = clusters.select("cluster_id", F.col("n_bodies").alias("n_declared")).join(
        per_cluster, on="cluster_id", how="left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "cluster_id", "n_declared",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("n_rows", "n_ids", "n_exact_repeats", "n_conflicting", "n_unusable")],
        (F.coalesce(F.col("n_ids"), zero) == F.col("n_declared")).alias("size_ok"))


def capped_cluster_load(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The n smallest body ids of every cluster (merged bodies, NULLs kept)."""
    bodies = merge_bodies(read_table(spark, base_dir, "cluster_bodies"))
    return capped_bodies(bodies, n).select("cluster_id", "id", *STATE)


def _first_states(spark: SparkSession, base_dir: str) -> DataFrame:
    states = load_states(spark, base_dir)
    first = states.groupBy("run_id").agg(F.min("t").alias("t"))
    return states.join(first, on=["run_id", "t"]).select("run_id", "id", *STATE)


def _declared_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "runs").select("run_id", "cluster_id")
    bodies = merge_bodies(read_table(spark, base_dir, "cluster_bodies"))
    return runs.join(bodies, on="cluster_id").select("run_id", "id", *STATE)


def initial_state_abs_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """|first recorded state - declared initial body| per run and body."""
    return compare.abs_diff(_first_states(spark, base_dir), _declared_bodies(spark, base_dir),
                            ["run_id", "id"], STATE)


def initial_state_total_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total absolute error of the first recorded state against the cluster, per run."""
    return compare.total_abs_error(_first_states(spark, base_dir), _declared_bodies(spark, base_dir),
                                   ["run_id", "id"], ["run_id"], STATE)


def initial_state_mse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared error per column of the first recorded state against the cluster."""
    return compare.mean_squared_error(_first_states(spark, base_dir),
                                      _declared_bodies(spark, base_dir),
                                      ["run_id", "id"], ["run_id"], STATE)


def initial_state_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root mean squared error per column of the first recorded state against the cluster."""
    return compare.mean_squared_error(_first_states(spark, base_dir),
                                      _declared_bodies(spark, base_dir),
                                      ["run_id", "id"], ["run_id"], STATE, root=True)


def initial_state_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the bodies the comparison with the cluster drops, on each side."""
    counts = compare.unmatched_counts(_first_states(spark, base_dir),
                                      _declared_bodies(spark, base_dir), ["run_id", "id"], ["run_id"])
    runs = read_table(spark, base_dir, "runs").select("run_id")
    cols = ("n_left", "n_right", "n_only_left", "n_only_right", "n_matched")
    return runs.join(counts, on="run_id", how="left").select(
        "run_id", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in cols])
