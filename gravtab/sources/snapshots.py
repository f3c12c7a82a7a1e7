"""The clean snapshot table ("states"): one state per run, time and body.

Recorded snapshot rows arrive repeated, rewritten after restarts, late and
sometimes without their time column. ``clean_states`` folds them into one
row per (run_id, t, id) with a single hash-partitioned aggregation, so the
work is spread by the full key and a hot run or snapshot does not land in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.functions.columns import STATE
from gravtab.sources.tables import read_table

# The folder holding a snapshot file is named 't<time as printed>'.
PATH_TIME_PATTERN = r"/t([^/]*)/[^/]*$"
STATE_COLUMNS = ("run_id", "t", "id") + STATE + ("written_at",)
STATE_SCHEMA = ("run_id bigint, t double, id int, " + ", ".join(f"{c} double" for c in STATE)
                + ", written_at timestamp_ntz")
# Runs with more rows are written as several files.
ROWS_PER_FILE = 1_000_000


def path_time(source_file: Column) -> Column:
    """Time printed in the name of the folder that holds a snapshot file."""
    return F.regexp_extract(source_file, PATH_TIME_PATTERN, 1).try_cast("double")


def snapshot_time() -> Column:
    """t where the run wrote it, else the time from the file path."""
    return F.coalesce(F.col("t"), path_time(F.col("source_file")))


def latest_non_null(value: str, written_at: str = "written_at") -> Column:
    """The non-null value of the latest row having one; the largest value among
    rows written at the same instant; NULL if every row is NULL."""
    pick = F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(written_at).alias("w"),
                                                            F.col(value).alias("v"))))
    return pick.getField("v")


def clean_states(snapshots: DataFrame) -> DataFrame:
    """Fold raw snapshot rows into one state per (run_id, t, id).

    Exact repeats, rows written again after a restart and late rows all merge
    into the same key, so a rerun over the same input gives the same table.
    """
    keyed = snapshots.select(
        "run_id", snapshot_time().alias("t"), "id", *STATE, "written_at")
    return keyed.groupBy("run_id", "t", "id").agg(
        *[latest_non_null(c).alias(c) for c in STATE],
        F.max("written_at").alias("written_at"))


def load_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean states of an archive folder."""
    return clean_states(read_table(spark, base_dir, "snapshots"))


def path_time_mismatches(snapshots: DataFrame) -> DataFrame:
    """Rows whose written t differs from the time in their file path."""
    pt = path_time(F.col("source_file"))
    return (snapshots.where(F.col("t").isNotNull())
            .withColumn("t_path", pt)
            .where(F.col("t_path").isNull() | (F.col("t_path") != F.col("t"))))


def write_time_mismatches(snapshots: DataFrame, path: str) -> None:
    """Write the mismatches of all runs in ``snapshots`` by run_id.

    Every run gets a row without a file besides, so that a run whose times
    were put right replaces what an earlier report said of it.
    """
    read = snapshots.select("run_id").distinct()
    write_by_run(path_time_mismatches(snapshots).unionByName(read, allowMissingColumns=True), path)


def read_time_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a report by ``write_time_mismatches``."""
    return spark.read.parquet(path).where(F.col("source_file").isNotNull())


def spread_by_run(df: DataFrame, time: str = "t", rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows brought together by run, a run of more than ``rows_per_file`` split by time.

    Most runs are small, and making a file takes longer than writing their rows: they
    get one file each, and all tasks share in making them.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = (df.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_file)
             .select("run_id", F.ceil(F.col("_rows") / rows_per_file).alias("_files")))
    part = F.pmod(F.xxhash64(time), F.coalesce("_files", F.lit(1)))
    return df.join(F.broadcast(large), "run_id", "left").repartition(tasks, "run_id", part).select(*df.columns)


def write_by_run(df: DataFrame, path: str, time: str = "t") -> None:
    """Write a table partitioned by run_id, replacing exactly the runs in ``df``:
    a rerun after a stop leaves no repeated and no lost rows."""
    (spread_by_run(df, time).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def write_states(states: DataFrame, path: str) -> None:
    """Write the clean states partitioned by run_id."""
    write_by_run(states.select(*STATE_COLUMNS), path)


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Read a states table written by ``write_states`` in the canonical column order."""
    return spark.read.schema(STATE_SCHEMA).parquet(path).select(*STATE_COLUMNS)
