"""Streaming energy-drift watch over the energy log.

Per run the job keeps the latest drift, the worst drift and an alert flag
(worst |drift| above a limit). Drift is measured against the run's first
logged energy, so a late line with an earlier time changes every drift of
its run; the state is therefore rebuilt per run from the logged lines, not
patched from the previous value.

Runs are spread over a fixed number of run buckets (a hash of run_id). Each
micro-batch appends its lines to a log partitioned by bucket, recomputes the
summary of the runs in the buckets it touched and replaces those buckets of
the summary table by dynamic partition overwrite. Runs that cross the limit
for the first time are written, once, to an alerts table keyed by batch id,
so a batch run again after a failure rewrites its own alerts and nothing
else.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from gravtab.plans.energy_log import conservation_summary, drift_table

DEFAULT_LIMIT = 1e-3
DEFAULT_RUN_BUCKETS = 256
LOG_COLUMNS = ("run_id", "t", "e", "written_at")
SUMMARY_COLUMNS = ("run_id", "t_last", "de_last", "max_abs_de", "alert")
ALERT_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("t_last", DoubleType()),
    StructField("max_abs_de", DoubleType()), StructField("alert", BooleanType()),
    StructField("batch_id", LongType())])


class AlertTables:
    """Locations of the line log, the per-run summary and the alerts."""

    def __init__(self, root: str, limit: float = DEFAULT_LIMIT,
                 run_buckets: int = DEFAULT_RUN_BUCKETS):
        root = root.rstrip("/")
        self.log = f"{root}/log"
        self.summary = f"{root}/summary"
        self.alerts = f"{root}/alerts"
        self.checkpoint = f"{root}/_checkpoint"
        self.limit = limit
        self.run_buckets = run_buckets

    def read_summary(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.summary).select(*SUMMARY_COLUMNS)

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ALERT_SCHEMA).parquet(self.alerts)


def summarise(lines: DataFrame, runs: DataFrame, limit: float) -> DataFrame:
    """Latest drift, worst drift and alert flag per run of ``lines``."""
    s = conservation_summary(drift_table(lines), runs)
    return s.select("run_id", "t_last", "de_last", "max_abs_de",
                    (F.col("max_abs_de") > F.lit(limit)).alias("alert"))


def merge_batch(batch: DataFrame, batch_id: int, runs: DataFrame, tables: AlertTables) -> None:
    """Fold one batch of energy-log lines into the per-run summary."""
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(tables.run_buckets))
    keyed = batch.select(*LOG_COLUMNS).withColumn("run_bucket", bucket)
    keyed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keyed.write.mode("append").partitionBy("run_bucket").parquet(tables.log)
        # At most run_buckets numbers; as literals they let the scan skip the other folders.
        touched = [row.run_bucket for row in keyed.select("run_bucket").distinct().collect()]
        log = spark.read.schema(keyed.schema).parquet(tables.log).where(F.col("run_bucket").isin(touched))
        summary = summarise(log.drop("run_bucket"), runs, tables.limit).withColumn("run_bucket", bucket)
        summary.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (summary.repartition("run_bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_bucket").parquet(tables.summary))
            earlier = tables.read_alerts(spark).where(F.col("batch_id") < F.lit(batch_id))
            first = (summary.where(F.col("alert"))
                     .join(earlier.select("run_id"), on="run_id", how="left_anti")
                     .select("run_id", "t_last", "max_abs_de", "alert",
                             F.lit(batch_id).cast("long").alias("batch_id")))
            (first.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(tables.alerts))
        finally:
            summary.unpersist()
    finally:
        keyed.unpersist()


def start_watch(stream: DataFrame, runs: DataFrame, tables: AlertTables,
                available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the per-run drift summary current."""
    spark = stream.sparkSession
    spark.createDataFrame([], ALERT_SCHEMA).write.mode("append").partitionBy(
        "batch_id").parquet(tables.alerts)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, runs, tables))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
