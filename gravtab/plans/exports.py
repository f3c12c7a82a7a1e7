"""Export jobs: states and energy logs as files for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.plans.energy_log import drift_table
from gravtab.plans.runs import run_output_label
from gravtab.session import scratch_path
from gravtab.sources.export import RunOutputs, read_states_csv, write_states_csv
from gravtab.sources.snapshots import load_states
from gravtab.sources.tables import read_table


def export_states_csv(spark: SparkSession, base_dir: str, target: str | None = None,
                      replace: bool = False) -> DataFrame:
    """Write the clean states as gzip CSV, one folder per run, and return
    the files read back.

    Without a ``target`` the files go to a new folder under the session's
    checkpoint directory.
    """
    if target is None:
        target = scratch_path(spark, "states-csv") + "/states"
    write_states_csv(load_states(spark, base_dir).drop("written_at"), target, replace=replace)
    return read_states_csv(spark, target)


def archive_run_outputs(spark: SparkSession, base_dir: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Save every run's states and energy log, and list what was saved.

    ``outputs`` names the target, format and compression of all saves (default:
    gzip Parquet in a new folder under the checkpoint directory). An existing
    target is an error and stays as it is.
    """
    outputs = outputs or RunOutputs(scratch_path(spark, "run-outputs"))
    outputs.refuse_existing(spark)
    log = drift_table(read_table(spark, base_dir, "diag_log"))
    tables = {"snapshot": load_states(spark, base_dir).drop("written_at"),
              "diag": log.select("run_id", "t", F.col("e").alias("E"), F.col("de").alias("dE"))}
    saved = None
    for name, table in tables.items():
        outputs.save(table, name)
        times = (outputs.load(spark, name, table.schema).groupBy("run_id", "t")
                 .agg(F.count(F.lit(1)).alias("_n")).withColumn("output", F.lit(name)))
        saved = times if saved is None else saved.union(times)
    return (saved.groupBy("run_id", "output")
            .agg(F.sum("_n").alias("n_rows"), F.count("t").alias("n_times"),
                 F.min("t").alias("t_first"), F.max("t").alias("t_last"))
            .join(run_output_label(spark, base_dir), "run_id", "left")
            .select("run_id", "output", "label", "n_rows", "n_times", "t_first", "t_last"))
