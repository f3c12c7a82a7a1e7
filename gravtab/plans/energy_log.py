"""Energy-conservation jobs over the energy log and the recomputed energies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravtab.functions.text import number_after
from gravtab.operators.series import relative_drift, slice_extremes
from gravtab.plans.physics import total_energy
from gravtab.session import output_folder
from gravtab.sources.snapshots import latest_non_null, write_by_run
from gravtab.sources.tables import read_table

# Force calculations in one step of each method; leapfrog keeps its last one.
FORCES_PER_STEP = {"eul1": 1.0, "vlf": 1.0, "eul2": 2.0, "rk4": 4.0}


def diag_entries(diag_log: DataFrame) -> DataFrame:
    """One entry per (run_id, t): the non-null e of the latest line having
    one (largest on a tie), so repeated and re-logged lines count once."""
    return diag_log.groupBy("run_id", "t").agg(latest_non_null("e").alias("e"))


def drift_table(diag_log: DataFrame) -> DataFrame:
    """Entries with e0 (e at the run's smallest t) and de = (e - e0)/e0."""
    return relative_drift(diag_entries(diag_log), ["run_id"], "t", "e").select(
        "run_id", "t", "e", "e0", "de")


def diag_energy_drift(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Relative drift of every logged energy against the run's first one.

    The table is written to ``target`` (default: a new folder under the
    checkpoint directory) by run_id, replacing the runs it holds, and returned
    read back.
    """
    folder = output_folder(spark, target, "energy-drift")
    write_by_run(drift_table(read_table(spark, base_dir, "diag_log")), folder)
    return (spark.read.schema("run_id bigint, t double, e double, e0 double, de double").parquet(folder)
            .select("run_id", "t", "e", "e0", "de"))


def size_label(run_name):
    """Body count from the number after 'plummer' in a run name."""
    return number_after(run_name, "plummer")


def drift_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute drift over time per run (t > 0), labelled by cluster size."""
    drift = drift_table(read_table(spark, base_dir, "diag_log"))
    runs = read_table(spark, base_dir, "runs").select(
        "run_id", size_label(F.col("run_name")).try_cast("int").alias("label"))
    return (drift.where((F.col("t") > 0) & F.col("de").isNotNull())
            .join(runs, on="run_id", how="left")
            .select("run_id", "label", "t", F.abs("de").alias("abs_de")))


def bounded_drift_curve(spark: SparkSession, base_dir: str, slices: int = 10) -> DataFrame:
    """The drift curves thinned to at most four entries per slice of time, peaks kept."""
    return slice_extremes(drift_curves(spark, base_dir), "run_id", "t", "abs_de", slices)


def conservation_summary(drift: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: entries, last time, drift at the last time, worst |drift|."""
    per_run = drift.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.max(F.struct(F.col("t").alias("t"), F.col("de").alias("de"))).alias("_last"),
        F.max(F.abs("de")).alias("max_abs_de"))
    return (per_run.join(runs.select("run_id", "method", "dt"), on="run_id", how="left")
            .select("run_id", "method", "dt", "n_entries", F.col("_last.t").alias("t_last"),
                    F.col("_last.de").alias("de_last"), "max_abs_de"))


def energy_conservation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final and worst logged energy drift of every run in the log."""
    return conservation_summary(drift_table(read_table(spark, base_dir, "diag_log")),
                                read_table(spark, base_dir, "runs"))


def top_runs_by_drift(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n runs with the worst energy conservation (a top-n report)."""
    summary = energy_conservation_summary(spark, base_dir).where(F.col("max_abs_de").isNotNull())
    top = summary.orderBy(F.col("max_abs_de").desc(), F.col("run_id").asc()).limit(n)
    w = Window.orderBy(F.col("max_abs_de").desc(), F.col("run_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "run_id", "method", "dt",
                      "max_abs_de")


def step_order_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per method: slope of log10(worst drift) against log10(dt) over runs."""
    s = energy_conservation_summary(spark, base_dir).where(
        (F.col("max_abs_de") > 0) & F.col("method").isNotNull() & (F.col("dt") > 0))
    x, y = F.log10("dt"), F.log10("max_abs_de")
    return s.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.when(F.count_distinct("dt") >= 2, F.regr_slope(y, x)).alias("slope"))


def best_step_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and cost of every run, and whether no run of the same cluster
    and G beats it in both.

    err is the worst drift up to the time that all runs of the group reached;
    cost counts force calculations per unit of model time. A run is best if
    the smallest error at its cost or below is its own: one sorted pass over a
    group instead of a comparison of all its runs.
    """
    drift = (drift_table(read_table(spark, base_dir, "diag_log")).where("t > 0 and de is not null")
             .select("run_id", "t", F.abs("de").alias("abs_de")))
    per_step = F.create_map(*[F.lit(x) for item in FORCES_PER_STEP.items() for x in item])[F.col("method")]
    runs = (read_table(spark, base_dir, "runs").where("dt > 0").withColumn("cost", per_step / F.col("dt"))
            .where("cost is not null").select("run_id", "cluster_id", "g", "method", "dt", "cost"))
    reached = drift.groupBy("run_id").agg(F.max("t").alias("t_reached")).join(runs, "run_id")
    group = Window.partitionBy("cluster_id", "g")
    timed = reached.withColumn("t_common", F.min("t_reached").over(group))
    errors = (drift.join(timed.select("run_id", "t_common"), "run_id").where("t <= t_common")
              .groupBy("run_id").agg(F.max("abs_de").alias("err")))
    own = F.when(F.col("err").isNotNull(), F.struct("err", "cost"))
    least = F.min("_own").over(group.orderBy("cost"))
    return (timed.join(errors, "run_id", "left").withColumn("_own", own).withColumn("best", F.col("_own") == least)
            .select("run_id", "cluster_id", "g", "method", "dt", "t_common", "err", "cost", "best"))


def snapshot_energy_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of the recomputed snapshot energy against the run's earliest snapshot."""
    e = total_energy(spark, base_dir)
    return relative_drift(e, ["run_id"], "t", "e").select("run_id", "t", "e", "e0", "de", "n_bodies")


def diag_vs_snapshot_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged energies against energies recomputed from snapshots at the same time."""
    entries = diag_entries(read_table(spark, base_dir, "diag_log"))
    e = total_energy(spark, base_dir)
    first = e.groupBy("run_id").agg(
        F.min(F.struct(F.col("t").alias("t"), F.col("n_bodies").alias("n"))).alias("_f"))
    j = (entries.join(e.select("run_id", "t", F.col("e").alias("e_snap"), "n_bodies"),
                      on=["run_id", "t"])
         .join(first.select("run_id", F.col("_f.n").alias("_n0")), on="run_id"))
    rel = F.when((F.col("e_snap") != 0) & F.col("e").isNotNull(),
                 F.abs(F.col("e") - F.col("e_snap")) / F.abs(F.col("e_snap")))
    return j.select("run_id", "t", F.col("e").alias("e_logged"), "e_snap", rel.alias("rel_diff"),
                    (F.col("n_bodies") == F.col("_n0")).alias("complete"))
