"""Jobs that write files: what they wrote reads back, and a second run doubles nothing."""

import os

import pytest
from pyspark.sql import functions as F

from gravtab.plans import clusters, energy_log, exports, landed, physics, snapshot_reports, stepping
from gravtab.sources.export import RunOutputs, read_states_csv, write_states_csv
from gravtab.sources.snapshots import read_time_mismatches, spread_by_run, write_time_mismatches

BODY = "x double, y double, z double, vx double, vy double, vz double, m double"


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "odd")


def test_snapshot_table(spark, small, scratch):
    first = rows(physics.ingest_snapshots(spark, small, target=scratch + "/t"))
    assert first and rows(physics.ingest_snapshots(spark, small, target=scratch + "/t")) == first
    assert "time_mismatches" in os.listdir(scratch + "/t")


@pytest.mark.parametrize("rows_per_file, files", [(100, [1, 1, 1]), (10, [1, 1, 4])])
def test_small_runs_fill_one_file_each(spark, rows_per_file, files):
    states = spark.createDataFrame([(run, float(t)) for run, n in enumerate((3, 9, 40)) for t in range(n)],
                                   "run_id bigint, t double").repartition(5)
    spread = spread_by_run(states, rows_per_file=rows_per_file)
    assert rows(spread) == rows(states)
    tasks = spread.select("run_id", F.spark_partition_id().alias("task")).distinct().groupBy("run_id").count()
    found = [r["count"] for r in tasks.orderBy("run_id").collect()]
    assert found[:2] == files[:2] and (found[2] == 1 if files[2] == 1 else 1 < found[2] <= files[2])


def test_archive_has_one_file_for_a_small_run(spark, small, scratch):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # as with tables that fill all tasks
    try:
        exports.archive_run_outputs(spark, small, RunOutputs(scratch + "/saved"))
    finally:
        spark.conf.unset(merge)
    for name in ("snapshot", "diag"):
        runs = [names for at, _, names in os.walk(f"{scratch}/saved/{name}") if "run_id=" in at]
        assert runs and {sum(n.endswith(".parquet") for n in names) for names in runs} == {1}


def test_drift_table(spark, small, scratch):
    first = rows(energy_log.diag_energy_drift(spark, small, target=scratch + "/t"))
    assert first and rows(energy_log.diag_energy_drift(spark, small, target=scratch + "/t")) == first


@pytest.mark.parametrize("job, written", [
    (clusters.energy_check, ""), (landed.landed_file_energy_check, "/results")])
def test_check_results_as_csv(spark, small, scratch, job, written):
    for _ in range(2):
        result = job(spark, small, target=scratch + "/t", replace=True)
    back = spark.read.option("header", True).csv(scratch + "/t" + written)
    assert back.columns == ["name", "E", "targetE", "difference"]
    assert back.count() == result.count() > 0


def test_cluster_files_and_quarantine(spark, small, scratch):
    for _ in range(2):
        bodies = landed.ingest_cluster_files(spark, small, target=scratch + "/t", replace=True)
    assert bodies.count() == bodies.select("file_path", "id").distinct().count() > 0
    rejected = spark.read.parquet(scratch + "/t/quarantine")
    assert rejected.columns == ["file_path", "line_no", "line", "reason"] and rejected.count()


def test_check_results_and_quarantine(spark, scratch):
    # Made-up result lines: a good one, one with a fifth field, a bad number and a blank one.
    lines = ["a.csv,-0.25,-0.25,0.0", "a.csv,-0.25,-0.25,0.0,1", "a.csv,x,-0.25,0.0", " "]
    spark.createDataFrame([("results/E_TEST1.csv", i, line) for i, line in enumerate(lines)],
                          "file_path string, line_no int, line string").write.parquet(scratch + "/landed_lines.parquet")
    loaded = landed.load_check_results(spark, scratch, target=scratch + "/t")
    assert [r.line_no for r in loaded.collect()] == [0]
    assert sorted(r.line_no for r in spark.read.parquet(scratch + "/t/quarantine").collect()) == [1, 2]


def test_one_csv_per_generator_file(spark, small, scratch):
    rows_ = landed.convert_plummer_text(spark, small, target=scratch + "/t")
    files = [f for _, _, names in os.walk(scratch + "/t/clusters") for f in names if f.endswith(".csv")]
    assert len(files) == rows_.select("file_path").distinct().count() > 0


def test_hot_run_is_exported_by_several_tasks(spark, scratch):
    states = spark.range(4000).selectExpr(
        "1L as run_id", "cast(id as double) as t", "1 as id",
        *[f"id / 7 as {c}" for c in ("x", "y", "z", "vx", "vy", "vz", "m")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_states_csv(states, scratch + "/t")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(scratch + "/t/run_id=1") if f.endswith(".gz")]) > 1
    assert rows(read_states_csv(spark, scratch + "/t")) == rows(states)


def test_stored_results_against_energies(spark, scratch):
    # Two bodies of mass 1 at rest, one apart: E = -1. Names and lines are made up for the test.
    bodies = [(c, i, float(i), 0.0, 0.0, 0.0, 0.0, 0.0, 1.0) for c in (1, 2, 3) for i in (1, 2)]
    spark.createDataFrame(bodies, f"cluster_id bigint, id int, {BODY}").write.parquet(scratch + "/cluster_bodies.parquet")
    spark.createDataFrame([(1, "a/one.csv", "plummer"), (2, "a/two.csv", "plummer"), (3, "b/two.csv", "plummer")],
                          "cluster_id bigint, file_path string, model string").write.parquet(scratch + "/clusters.parquet")
    spark.createDataFrame([("plummer", -0.25, 1e-4)], "model string, target_e double, tolerance double"
                          ).write.parquet(scratch + "/check_targets.parquet")
    lines = ["one.csv,-1.00001,-0.25,0.75", "one.csv,-0.9,-0.25,0.65", "two.csv,-1,-0.25,0.75",
             "gone.csv,-1,-0.25,0.75", "one.csv,-1,-0.25,0.75,5"]
    spark.createDataFrame([("results/E_TEST-1/part-0.csv", i, s) for i, s in enumerate(lines, 1)],
                          "file_path string, line_no int, line string").write.parquet(scratch + "/check_archive.parquet")
    found = clusters.check_results_vs_energy_check(spark, scratch, target=scratch + "/rejected").orderBy("line_no")
    assert [(r.n_clusters, r.cluster_id, r.e, r.agrees) for r in found.collect()] == [
        (1, 1, -1.0, True), (1, 1, -1.0, False), (2, None, None, None), (0, None, None, None)]
    assert spark.read.parquet(scratch + "/rejected").count() == 1


def test_energy_added_by_a_step(spark, scratch):
    # Two bodies at rest, one apart, pull each other with 1: in dt each moves dt * dt / 2
    # and gains speed dt, so E goes from -1 to dt * dt - 1 / (1 - dt * dt).
    bodies = [(1, 0.0, i, float(i), 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, "r/t0.0/p.csv") for i in (1, 2)]
    (spark.createDataFrame(bodies, f"run_id bigint, t double, id int, {BODY}, source_file string")
     .withColumn("written_at", F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(scratch + "/snapshots.parquet"))
    spark.createDataFrame([(1, "eul1", 0.1, 1.0)], "run_id bigint, method string, dt double, g double"
                          ).write.parquet(scratch + "/runs.parquet")
    (row,) = stepping.step_method_energy_error(spark, scratch).collect()
    assert (row.method, row.dt, row.n_snapshots) == ("eul1", 0.1, 1)
    assert row.mean_abs_de == row.max_abs_de == pytest.approx(1 / 0.99 - 0.01 - 1)


def test_run_outputs_are_the_same_in_every_format(spark, small, scratch):
    kinds = [RunOutputs(scratch + "/a"), RunOutputs(scratch + "/b", "csv"), RunOutputs(scratch + "/c", "csv", "none")]
    listed = [rows(exports.archive_run_outputs(spark, small, kind)) for kind in kinds]
    assert listed[0] and listed[0] == listed[1] == listed[2]
    states = physics.ingest_snapshots(spark, small).drop("written_at")
    for kind in kinds:
        assert rows(kind.load(spark, "snapshot", states.schema)) == rows(states)
    with pytest.raises(FileExistsError):
        exports.archive_run_outputs(spark, small, kinds[0])


def test_one_restart_file_per_stopped_run(spark, data_root, scratch):
    bodies = snapshot_reports.restart_input_files(spark, data_root + "/sf0.001", target=scratch + "/t")
    files = [f for _, _, names in os.walk(scratch + "/t") for f in names if f.endswith(".csv")]
    assert len(files) == bodies.select("run_id").distinct().count() > 0


def test_mended_run_leaves_the_mismatch_report(spark, scratch):
    columns = "run_id bigint, t double, id int, source_file string"
    path = f"{scratch}/report"
    for time, listed in ((0.7, {1, 2}), (0.5, {2})):
        rows = spark.createDataFrame([(1, time, 1, "results/a/t0.5/part-0.csv"), (2, 9.0, 1, "results/b/t1.0/part-0.csv"),
                                      (3, 2.0, 1, "results/c/t2.0/part-0.csv")], columns)
        write_time_mismatches(rows, path)
        assert {r.run_id for r in read_time_mismatches(spark, path).collect()} == listed
