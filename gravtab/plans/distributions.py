"""Distributions of body speeds and positions (the data behind the plots)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.functions.columns import VELOCITY, norm3
from gravtab.operators.distribution import (adaptive_cells, approx_quantiles, auto_bins_histogram, density_grid,
                                            sketch_by_slice, sketched_percentiles)
from gravtab.operators.distribution import vector_sums as sums_of_vectors
from gravtab.session import output_folder
from gravtab.sources.snapshots import load_states, write_by_run
from gravtab.sources.tables import read_table

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_states(spark, base_dir)
    v = F.sqrt(F.col("vx") * F.col("vx") + F.col("vy") * F.col("vy") + F.col("vz") * F.col("vz"))
    return s.select("run_id", v.alias("speed")).where(F.col("speed").isNotNull())


def speed_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of body speeds over all states of each run, automatic bin count."""
    return auto_bins_histogram(_speeds(spark, base_dir), ["run_id"], "speed")


def speed_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of body speed per run."""
    return approx_quantiles(_speeds(spark, base_dir), ["run_id"], "speed",
                            PERCENTILES)


def speed_sketches(spark: SparkSession, base_dir: str, width: float = 0.1, target: str | None = None) -> DataFrame:
    """Speed percentiles of every time slice of a run and of the whole run.

    The summaries they come from are written to ``target`` (default: a new
    folder under the checkpoint directory) by run_id. ``sketched_percentiles``
    answers any other range of slices from them.
    """
    folder = output_folder(spark, target, "speed-sketches")
    speed = norm3(*(F.col(v) for v in VELOCITY))
    write_by_run(sketch_by_slice(load_states(spark, base_dir).select("run_id", "t", speed.alias("speed")),
                                 "run_id", "t", "speed", width), folder, "slice")
    sketches = spark.read.schema("run_id bigint, slice bigint, sketch binary").parquet(folder)
    slices = sketches.select("run_id", F.col("slice").alias("slice_from"), F.col("slice").alias("slice_to"))
    whole = slices.groupBy("run_id").agg(F.min("slice_from").alias("slice_from"), F.max("slice_to").alias("slice_to"))
    return sketched_percentiles(sketches, slices.union(whole).distinct(), "run_id", PERCENTILES)


def vector_sums(spark: SparkSession, base_dir: str, table: str = "embeddings", vector: str = "embedding",
                by: str = "label") -> DataFrame:
    """Element-wise sums of a table's array column by group."""
    return sums_of_vectors(read_table(spark, base_dir, table), by, vector)


def _latest_states(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_states(spark, base_dir)
    last = s.groupBy("run_id").agg(F.max("t").alias("t"))
    return s.join(last, on=["run_id", "t"])


def density_grid_2d(spark: SparkSession, base_dir: str, width: float = 0.1) -> DataFrame:
    """Bodies per square x-y cell in each run's latest snapshot."""
    return density_grid(_latest_states(spark, base_dir), ["run_id"], ["x", "y"], width)


def density_grid_3d(spark: SparkSession, base_dir: str, width: float = 0.1) -> DataFrame:
    """Bodies per cubic cell in each run's latest snapshot."""
    return density_grid(_latest_states(spark, base_dir), ["run_id"], ["x", "y", "z"], width)


def adaptive_density(spark: SparkSession, base_dir: str, most: int = 8, deepest: int = 10) -> DataFrame:
    """Bodies per cube in each run's latest snapshot, cubes small where bodies crowd."""
    return adaptive_cells(_latest_states(spark, base_dir), ["run_id"], ["x", "y", "z"], most, deepest)
