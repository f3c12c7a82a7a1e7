"""Per-run labels and the combined run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.functions.text import clean_name, number_after
from gravtab.operators.radii import half_mass_radius as half_mass_radius_of
from gravtab.plans.energy_log import conservation_summary, drift_table
from gravtab.plans.snapshot_reports import restart_resume_point
from gravtab.sources.snapshots import load_states
from gravtab.sources.tables import read_table


def output_label():
    """Folder label of a run's outputs: cleaned run name, '-', application id."""
    return F.concat(clean_name(F.col("run_name")), F.lit("-"), F.col("app_id"))


def run_output_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output folder label of every run."""
    return read_table(spark, base_dir, "runs").select("run_id", output_label().alias("label"))


def run_size_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body count of every run from the number after 'plummer' in its name."""
    return read_table(spark, base_dir, "runs").select(
        "run_id", number_after(F.col("run_name"), "plummer").alias("size"))


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run: setup, coverage, restart point, conservation, structure."""
    runs = read_table(spark, base_dir, "runs")
    states = load_states(spark, base_dir)
    coverage = (states.select("run_id", "t").where(F.col("t").isNotNull()).distinct()
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_snapshots"),
                                       F.max("t").alias("t_last")))
    resume = restart_resume_point(spark, base_dir).select("run_id", F.col("t").alias("resume_t"))
    drift = conservation_summary(drift_table(read_table(spark, base_dir, "diag_log")), runs)
    rh = half_mass_radius_of(states)
    ends = rh.groupBy("run_id").agg(
        F.min(F.struct(F.col("t").alias("t"), F.col("r_h").alias("r"))).alias("_a"),
        F.max(F.struct(F.col("t").alias("t"), F.col("r_h").alias("r"))).alias("_b"))
    return (runs.select("run_id", output_label().alias("label"), "method", "dt")
            .join(coverage, on="run_id", how="left")
            .join(resume, on="run_id", how="left")
            .join(drift.select("run_id", "max_abs_de"), on="run_id", how="left")
            .join(ends, on="run_id", how="left")
            .select("run_id", "label", "method", "dt",
                    F.coalesce(F.col("n_snapshots"), F.lit(0)).cast("bigint").alias("n_snapshots"),
                    "t_last", "resume_t", "max_abs_de",
                    F.col("_a.r").alias("r_h_first"), F.col("_b.r").alias("r_h_last")))
