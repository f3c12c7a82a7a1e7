"""Streaming load of landed cluster files into the typed body table.

Lines arrive file by file (every line of a file in the same landed batch).
Each micro-batch parses its files with the same rules as the batch load,
appends the bodies and the rejected lines, and tags them with the batch id.
Both tables are partitioned by batch id and written by dynamic partition
overwrite, so a batch run again after a stop replaces its own rows instead
of adding them twice; the stream checkpoint records which landed files were
consumed, so each file is loaded once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from gravtab.functions.columns import STATE
from gravtab.sources.landed import parse_cluster_files, rejected_lines

BODY_SCHEMA = StructType(
    [StructField("file_path", StringType()), StructField("id", IntegerType())]
    + [StructField(c, DoubleType()) for c in STATE] + [StructField("batch_id", LongType())])
QUARANTINE_SCHEMA = StructType([
    StructField("file_path", StringType()), StructField("line_no", IntegerType()),
    StructField("line", StringType()), StructField("reason", StringType()),
    StructField("batch_id", LongType())])


class LoadTables:
    """Locations of the body table and the quarantine."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.bodies = f"{root}/bodies"
        self.quarantine = f"{root}/quarantine"
        self.checkpoint = f"{root}/_checkpoint"

    def read_bodies(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(BODY_SCHEMA).parquet(self.bodies).drop("batch_id")

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine).drop("batch_id")


def _replace_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def merge_batch(batch: DataFrame, batch_id: int, tables: LoadTables) -> None:
    """Parse the files of one batch and store their bodies and rejects."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bodies, _ = parse_cluster_files(batch)
        _replace_batch(bodies, batch_id, tables.bodies)
        _replace_batch(rejected_lines(batch), batch_id, tables.quarantine)
    finally:
        batch.unpersist()


def start_load(stream: DataFrame, tables: LoadTables, available_now: bool = True) -> StreamingQuery:
    """Start the stream that loads every landed file once."""
    spark = stream.sparkSession
    for schema, path in ((BODY_SCHEMA, tables.bodies), (QUARANTINE_SCHEMA, tables.quarantine)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, tables))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
