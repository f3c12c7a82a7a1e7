"""Streaming ingest of snapshot rows into the clean snapshot table, and the
per-snapshot energy table kept current from it.

Rows land in any order: repeated, rewritten after restarts, days late. All
tables are partitioned by a fixed number of buckets, hashed from the run and a
slice of model time. Each micro-batch (``foreachBatch``)

1. appends its raw rows to a landing log;
2. folds the logged rows of the buckets it touched into clean states
   (``clean_states``) and replaces those buckets by dynamic partition overwrite;
3. optionally recomputes the energies of the snapshots it has rows of, and of
   those in the same buckets that have none.

The touched bucket numbers, of which there are few, are filters on the scans,
so a late row costs one bucket and not the whole log. A batch that is run again
after a failure appends the same rows once more; the fold treats them as
repeats, and the tables end up as if every batch had run exactly once. Progress
(which input files were consumed) lives in the stream checkpoint, so a stopped
job resumes where it left off.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gravtab.functions.columns import STATE
from gravtab.operators import snapshot_stats as stats
from gravtab.sources.snapshots import clean_states, snapshot_time

RAW_COLUMNS = ("run_id", "t", "id", *STATE, "source_file", "written_at")
DEFAULT_BUCKET_WIDTH = 1.0
DEFAULT_BUCKETS = 256
ENERGY_SCHEMA = ("run_id bigint, t double, kinetic double, potential double, e double, n_bodies bigint, "
                 "bucket bigint")


def bucket_rows(spark: SparkSession, path: str, schema, numbers: list[int]) -> DataFrame:
    """Rows of a table in the given buckets; only their folders are read."""
    return spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(numbers))


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (df.repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def _of_snapshots(rows: DataFrame, snapshots: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with (_run_id, _t); snapshots without a time match too."""
    same = F.col("run_id").eqNullSafe(F.col("_run_id")) & F.col("t").eqNullSafe(F.col("_t"))
    return rows.join(snapshots, same, how)


class SnapshotTables:
    """Locations of the landing log, the clean states and the energy table."""

    def __init__(self, root: str, bucket_width: float = DEFAULT_BUCKET_WIDTH,
                 buckets: int = DEFAULT_BUCKETS):
        root = root.rstrip("/")
        self.log = f"{root}/log"
        self.states = f"{root}/states"
        self.energy = f"{root}/energy"
        self.checkpoint = f"{root}/_checkpoint"
        self.bucket_width = bucket_width
        self.buckets = buckets

    def bucket(self, t: Column) -> Column:
        """Bucket of a snapshot: runs and slices of model time, hashed."""
        return F.pmod(F.xxhash64("run_id", F.floor(t / F.lit(self.bucket_width))), F.lit(self.buckets))

    def read_states(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.states).drop("bucket")

    def read_energy(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.energy).drop("bucket")


def merge_batch(batch: DataFrame, tables: SnapshotTables, runs: DataFrame | None = None) -> None:
    """Fold one batch of raw snapshot rows into the clean table (and the
    energy table when ``runs`` is given)."""
    spark = batch.sparkSession
    keyed = batch.select(*RAW_COLUMNS).withColumn("bucket", tables.bucket(snapshot_time()))
    # The batch is read several times (log append, touched buckets and snapshots); keep it.
    keyed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [row.bucket for row in keyed.select("bucket").distinct().collect()]
        if not touched:
            return
        keyed.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(tables.log)
        states = clean_states(bucket_rows(spark, tables.log, keyed.schema, touched))
        states = states.withColumn("bucket", tables.bucket(F.col("t")))
        _overwrite_buckets(states, tables.states)
        if runs is not None:
            changed = keyed.select(F.col("run_id").alias("_run_id"), snapshot_time().alias("_t")).distinct()
            # The table must exist to be read.
            (spark.createDataFrame([], ENERGY_SCHEMA).write.mode("append").partitionBy("bucket")
             .parquet(tables.energy))
            others = _of_snapshots(bucket_rows(spark, tables.energy, ENERGY_SCHEMA, touched), changed, "left_anti")
            # Besides the changed snapshots these are the ones whose bucket was lost
            # when an earlier run stopped while replacing it.
            missing = _of_snapshots(bucket_rows(spark, tables.states, states.schema, touched),
                                    others.select(F.col("run_id").alias("_run_id"), F.col("t").alias("_t")), "left_anti")
            energy = stats.total_energy(stats.with_g(missing.drop("bucket"), runs))
            energy = energy.withColumn("bucket", tables.bucket(F.col("t")))
            _overwrite_buckets(energy.unionByName(others), tables.energy)
    finally:
        keyed.unpersist()


def read_stream(spark: SparkSession, landing_dir: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``landing_dir`` as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_ingest(stream: DataFrame, tables: SnapshotTables, runs: DataFrame | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream that merges every arriving batch of snapshot rows.

    With ``available_now`` the query consumes what has landed and stops (a
    scheduled run); otherwise it keeps running and picks up new files.
    """
    writer = (stream.writeStream
              .foreachBatch(lambda df, _batch_id: merge_batch(df, tables, runs))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
