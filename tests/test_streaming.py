"""Stream batch merges over small hand-made rows: a batch applied twice
(as after a failure) leaves the tables as if applied once, late rows land in
their own snapshot, and a late earlier energy line moves the drift baseline."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from gravtab.streaming import energy_alerts, landed_files, snapshots

SNAPSHOT_SCHEMA = StructType(
    [StructField("run_id", LongType()), StructField("t", DoubleType()), StructField("id", IntegerType())]
    + [StructField(c, DoubleType()) for c in ("x", "y", "z", "vx", "vy", "vz", "m")]
    + [StructField("source_file", StringType()), StructField("written_at", TimestampNTZType())])
DIAG_SCHEMA = StructType([StructField("run_id", LongType()), StructField("t", DoubleType()),
                          StructField("e", DoubleType()), StructField("written_at", TimestampNTZType())])
RUNS_SCHEMA = StructType([StructField("run_id", LongType()), StructField("g", DoubleType()),
                          StructField("method", StringType()), StructField("dt", DoubleType())])
LINES_SCHEMA = StructType([StructField("file_path", StringType()), StructField("line_no", IntegerType()),
                           StructField("line", StringType())])


def at(minute):
    return dt.datetime(2026, 1, 1, 0, minute)


def body(run, t, i, x, minute, m=1.0, path=None):
    return (run, t, i, x, 0.0, 0.0, 0.0, 0.1, 0.0, m, path or f"results/r-a/t{t}/part-0.csv", at(minute))


def test_snapshot_batch_applied_twice_and_late_rows(spark, scratch):
    runs = spark.createDataFrame([(1, 1.0, "eul1", 0.1)], RUNS_SCHEMA)
    tables = snapshots.SnapshotTables(os.path.join(scratch, "t"), bucket_width=1.0)
    first = spark.createDataFrame([body(1, 0.0, 1, 0.0, 1), body(1, 0.0, 2, 1.0, 1),
                                   body(1, 2.5, 1, 0.5, 2)], SNAPSHOT_SCHEMA)
    snapshots.merge_batch(first, tables, runs)
    snapshots.merge_batch(first, tables, runs)
    # A late rewrite of body 2 at t = 0 and a late second body at t = 2.5.
    late = spark.createDataFrame([body(1, 0.0, 2, 3.0, 9), body(1, 2.5, 2, 1.5, 9)], SNAPSHOT_SCHEMA)
    snapshots.merge_batch(late, tables, runs)
    states = {(r.t, r.id): r.x for r in tables.read_states(spark).collect()}
    assert states == {(0.0, 1): 0.0, (0.0, 2): 3.0, (2.5, 1): 0.5, (2.5, 2): 1.5}
    energy = {r.t: r for r in tables.read_energy(spark).collect()}
    assert sorted(energy) == [0.0, 2.5]
    assert energy[0.0].n_bodies == 2 and energy[2.5].n_bodies == 2
    # Two unit masses 3 apart (t = 0) and 1 apart (t = 2.5), G = 1.
    assert abs(energy[0.0].potential + 1 / 3) < 1e-12
    assert abs(energy[2.5].potential + 1.0) < 1e-12


def test_late_row_reads_its_bucket_and_recomputes_its_snapshot(spark, scratch):
    runs = spark.createDataFrame([(1, 1.0, "eul1", 0.1)], RUNS_SCHEMA)
    tables = snapshots.SnapshotTables(os.path.join(scratch, "t"))
    rows = [body(1, t, i, float(i), 1) for t in (0.0, 0.5) for i in (1, 2)]
    snapshots.merge_batch(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), tables, runs)
    # Both snapshots share a bucket. With another G only the one with a late row may change.
    late = spark.createDataFrame([body(1, 0.5, 2, 3.0, 9)], SNAPSHOT_SCHEMA)
    snapshots.merge_batch(late, tables, runs.withColumn("g", F.lit(2.0)))
    assert {r.t: r.potential for r in tables.read_energy(spark).collect()} == {0.0: -1.0, 0.5: -1.0}
    assert tables.read_states(spark).schema["run_id"].dataType == LongType()
    schema = spark.read.parquet(tables.log).schema
    plan = snapshots.bucket_rows(spark, tables.log, schema, [3])._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_time_taken_from_path_when_missing(spark, scratch):
    tables = snapshots.SnapshotTables(os.path.join(scratch, "t"))
    rows = [body(2, None, 1, 0.0, 1, path="results/r-a/t0.30000000000000004/part-0.csv")]
    snapshots.merge_batch(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), tables)
    assert [r.t for r in tables.read_states(spark).collect()] == [0.30000000000000004]


def test_late_earlier_energy_line_moves_baseline(spark, scratch):
    runs = spark.createDataFrame([(1, 1.0, "rk4", 0.01)], RUNS_SCHEMA)
    tables = energy_alerts.AlertTables(os.path.join(scratch, "a"), limit=1e-3)
    stream_stub = spark.createDataFrame([], energy_alerts.ALERT_SCHEMA)
    stream_stub.write.mode("append").partitionBy("batch_id").parquet(tables.alerts)
    b0 = spark.createDataFrame([(1, 1.0, -1.0, at(1)), (1, 2.0, -1.0005, at(2))], DIAG_SCHEMA)
    energy_alerts.merge_batch(b0, 0, runs, tables)
    (row,) = tables.read_summary(spark).collect()
    assert row.t_last == 2.0 and abs(row.de_last - 0.0005) < 1e-12 and row.alert is False
    # The t = 0 line arrives last; it becomes the baseline for every drift.
    b1 = spark.createDataFrame([(1, 0.0, -0.99, at(30))], DIAG_SCHEMA)
    energy_alerts.merge_batch(b1, 1, runs, tables)
    energy_alerts.merge_batch(b1, 1, runs, tables)
    (row,) = tables.read_summary(spark).collect()
    assert abs(row.max_abs_de - (0.0105 / 0.99)) < 1e-12 and row.alert is True
    alerts = tables.read_alerts(spark).collect()
    assert [(a.run_id, a.batch_id) for a in alerts] == [(1, 1)]


def test_landed_batch_applied_twice_loads_once(spark, scratch):
    tables = landed_files.LoadTables(os.path.join(scratch, "l"))
    lines = [("incoming/csv/c_1.csv", 1, "id,x,y,z,vx,vy,vz,m"),
             ("incoming/csv/c_1.csv", 2, "1,0,0,0,0,0,0,0.5"),
             ("incoming/csv/c_1.csv", 3, "2,1,0,0,0,0,0"),
             ("incoming/csv/c_1.csv", 4, "3,1,0,0,0,0,0,0.5")]
    batch = spark.createDataFrame(lines, LINES_SCHEMA)
    landed_files.merge_batch(batch, 7, tables)
    landed_files.merge_batch(batch, 7, tables)
    bodies = sorted(r.id for r in tables.read_bodies(spark).collect())
    assert bodies == [1, 3]
    reasons = [(r.line_no, r.reason) for r in tables.read_quarantine(spark).collect()]
    assert reasons == [(3, "field_count")]
    assert tables.read_bodies(spark).where(F.col("m") != 0.5).count() == 0


def test_lost_energies_come_back_with_the_next_batch(spark, scratch):
    """A run that stopped while replacing a bucket leaves it without energies."""
    runs = spark.createDataFrame([(1, 1.0, "eul1", 0.1)], RUNS_SCHEMA)
    tables = snapshots.SnapshotTables(os.path.join(scratch, "t"), buckets=1)
    rows = [body(1, t, i, float(i), 1) for t in (0.0, 0.5, 1.5) for i in (1, 2)]
    snapshots.merge_batch(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), tables, runs)
    stopped = snapshots.SnapshotTables(os.path.join(scratch, "t"), buckets=1)
    stopped.energy = os.path.join(scratch, "without-the-bucket")
    late = spark.createDataFrame([body(1, 0.5, 2, 3.0, 9)], SNAPSHOT_SCHEMA)
    snapshots.merge_batch(late, stopped, runs)
    assert sorted(r.t for r in stopped.read_energy(spark).collect()) == [0.0, 0.5, 1.5]
