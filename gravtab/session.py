"""Spark session and lineage-cutting helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "gravtab") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE stays on: it coalesces tiny shuffle partitions, turns joins whose
    measured side is small into broadcast joins and splits skewed join
    partitions at run time. The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the directory the session already names (SparkContext checkpoint dir
    or ``spark.checkpoint.dir``). Only a local-mode session without one gets a
    fresh folder of its own; a cluster session without one is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder so that "
            "multi-step jobs can cut their lineage")
    folder = tempfile.mkdtemp(prefix="gravtab-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and continue from it.

    The rows are persisted while the checkpoint is written, so the plan is
    computed once (the checkpoint write would otherwise run it again).
    """
    from pyspark import StorageLevel
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def store_table(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint
    directory and continue from the stored table.

    Unlike an RDD checkpoint the stored rows are columnar and compressed, so
    later reads prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name) + "/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def output_folder(spark: SparkSession, target: str | None, name: str) -> str:
    """``target``, or without one a new folder under the checkpoint directory."""
    return target.rstrip("/") if target else scratch_path(spark, name)


def write_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint directory for intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
