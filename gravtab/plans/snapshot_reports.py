"""Data-quality and coverage reports over the recorded snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION, STATE, all_not_null
from gravtab.operators import compare
from gravtab.operators.ranking import global_positions
from gravtab.operators.series import cadence_keep, next_times, path_length, sequence_number, windowed_means
from gravtab.operators.snapshot_stats import centre_of_mass
from gravtab.session import output_folder, store_table, write_mode
from gravtab.sources.landed import read_cluster_csv, write_cluster_csv
from gravtab.sources.snapshots import load_states, path_time, snapshot_time
from gravtab.sources.tables import read_table

RAW_COLUMNS = ("run_id", "t", "id", *STATE, "source_file", "written_at")


def _abs_pos():
    """Largest |coordinate| of a state, NULLs skipped."""
    return F.greatest(*[F.abs(F.col(a)) for a in POSITION])


def snapshot_time_from_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot file's time from its folder name, checked against t."""
    raw = read_table(spark, base_dir, "snapshots")
    per_file = raw.groupBy("run_id", "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("t").isNull(), 1)).alias("n_t_null"),
        F.min("t").alias("t_min"), F.max("t").alias("t_max"))
    tp = path_time(F.col("source_file"))
    # Every non-null t equals t_path exactly <=> min = max = t_path (or no t).
    consistent = F.when(
        F.col("t_path").isNotNull(),
        F.col("t_min").isNull() | ((F.col("t_min") == F.col("t_path")) & (F.col("t_max") == F.col("t_path"))))
    return (per_file.withColumn("t_path", tp)
            .select("run_id", "source_file", "t_path", "n_rows", "n_t_null", "t_min", "t_max",
                    consistent.alias("consistent")))


def table_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of totals over the whole clean snapshot table."""
    states = load_states(spark, base_dir)
    per_snapshot = states.groupBy("run_id", "t").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("m").alias("_m"), F.max(_abs_pos()).alias("_p"))
    per_run = per_snapshot.groupBy("run_id").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_snaps"), F.sum("_m").alias("_m"),
        F.max("t").alias("_t"), F.max("_p").alias("_p"))
    return per_run.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_states"),
        F.count(F.lit(1)).alias("n_runs"),
        F.coalesce(F.sum("_snaps"), F.lit(0)).cast("bigint").alias("n_snapshots"),
        F.sum("_m").alias("sum_m"), F.max("_t").alias("max_t"), F.max("_p").alias("max_abs_pos"))


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: exact repeats, rewrites of a written state, conflicting rewrites."""
    raw = read_table(spark, base_dir, "snapshots").withColumn("_time", snapshot_time())
    distinct_rows = raw.groupBy("_time", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_key = distinct_rows.groupBy("run_id", "_time", "id").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        *[F.max(c).alias("_max_" + c) for c in STATE], *[F.min(c).alias("_min_" + c) for c in STATE])
    conflict = None
    for c in STATE:
        d = F.coalesce(F.col("_max_" + c) != F.col("_min_" + c), F.lit(False))
        conflict = d if conflict is None else conflict | d
    return per_key.groupBy("run_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("n_exact"),
        (F.sum("_distinct") - F.count(F.lit(1))).cast("bigint").alias("n_rewritten"),
        F.count(F.when(conflict, 1)).alias("n_conflicting"),
        F.count(F.lit(1)).alias("n_keys"))


def _first_ids(states: DataFrame) -> DataFrame:
    """ids of each run's earliest snapshot, with whether their state is full."""
    first = states.groupBy("run_id").agg(F.min("t").alias("t"))
    return states.join(first, on=["run_id", "t"]).select("run_id", "id")


def _snapshot_membership(states: DataFrame) -> DataFrame:
    """Per (run_id, t): bodies present, how many belong to the run's first
    body set, how many of those have a full state, and the set's size."""
    ids = _first_ids(states)
    expected = ids.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_expected"))
    tagged = states.join(ids.withColumn("_in", F.lit(True)), on=["run_id", "id"], how="left")
    per = tagged.groupBy("run_id", "t").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count(F.col("_in")).alias("_n_in"),
        F.count(F.when(F.col("_in") & all_not_null(STATE), 1)).alias("_n_full"))
    return per.join(expected, on="run_id")


def incomplete_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots with fewer bodies than the run's first one, or with extra ids."""
    m = _snapshot_membership(load_states(spark, base_dir))
    out = m.select("run_id", "t", "n_present", "n_expected",
                   (F.col("n_expected") - F.col("_n_in")).alias("n_missing"),
                   (F.col("n_present") - F.col("_n_in")).alias("n_extra"))
    return out.where((F.col("n_present") < F.col("n_expected")) | (F.col("n_extra") > 0))


def restart_resume_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest complete snapshot of each run, from which a stopped run can restart."""
    m = _snapshot_membership(load_states(spark, base_dir))
    per_run = m.groupBy("run_id").agg(
        F.max(F.when(F.col("_n_full") == F.col("n_expected"), F.col("t"))).alias("t"),
        F.max("n_expected").alias("n_bodies"))
    per_run = per_run.where(F.col("t").isNotNull())
    later = (m.select("run_id", F.col("t").alias("_t"))
             .join(per_run.select("run_id", "t"), on="run_id")
             .groupBy("run_id").agg(F.count(F.when(F.col("_t") > F.col("t"), 1)).alias("n_later")))
    return per_run.join(later, on="run_id").select("run_id", "t", "n_bodies", "n_later")


def run_output_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each run's planned snapshots are complete, incomplete or
    missing, and the first planned time that has no complete one.

    Snapshot k is due at k * dt_out. The simulator writes at the first step that
    reaches a due time, so a recorded time belongs to the last due time before it.
    """
    runs = read_table(spark, base_dir, "runs").where("dt_out > 0").select(
        "run_id", "dt_out", F.floor(F.col("t_end") / F.col("dt_out") + F.lit(1e-6)).alias("_last"))
    served = (_snapshot_membership(load_states(spark, base_dir)).join(runs, "run_id")
              .withColumn("_k", F.floor(F.col("t") / F.col("dt_out") + F.lit(1e-6)))
              .where("_k between 0 and _last").groupBy("run_id", "_k")
              .agg(F.max(F.col("_n_full") == F.col("n_expected")).alias("_complete")))
    # Complete ones are numbered from 0; the first whose number isn't k follows a gap.
    in_order = Window.partitionBy("run_id", "_complete").orderBy("_k")
    place = F.when(F.col("_complete"), F.row_number().over(in_order) - 1)
    counts = served.withColumn("_place", place).groupBy("run_id").agg(
        F.count(F.when(F.col("_complete"), 1)).alias("_full"), F.count(F.lit(1)).alias("_served"),
        F.min(F.when(F.col("_place") != F.col("_k"), F.col("_place"))).alias("_gap"))
    full, served_times = (F.coalesce(c, F.lit(0)) for c in ("_full", "_served"))
    due, gap = F.col("_last") + 1, F.coalesce("_gap", full)
    return runs.join(counts, "run_id", "left").select(
        "run_id", due.alias("n_due"), full.alias("n_complete"), (served_times - full).alias("n_incomplete"),
        (due - served_times).alias("n_missing"), F.when(gap < due, gap * F.col("dt_out")).alias("t_first_gap"))


def restart_input_files(spark: SparkSession, base_dir: str, target: str | None = None,
                        replace: bool = False) -> DataFrame:
    """Write the last complete snapshot of every run that stopped early as an
    input file to start it again from, and return the files read back.

    Each run gets one headed CSV under ``target`` (default: a new folder under
    the checkpoint directory). ``t_left`` is the time the new run has to cover,
    as its clock starts at 0.
    """
    runs = read_table(spark, base_dir, "runs").select("run_id", "dt", "t_end")
    stopped = store_table(restart_resume_point(spark, base_dir).join(runs, "run_id")
                          .where("t_end - t > dt / 2")
                          .select("run_id", "t", (F.col("t_end") - F.col("t")).alias("t_left")), "stopped")
    states = load_states(spark, base_dir)
    bodies = states.join(stopped, ["run_id", "t"], "left_semi").join(_first_ids(states), ["run_id", "id"], "left_semi")
    folder = output_folder(spark, target, "restart-inputs")
    write_cluster_csv(bodies, folder, write_mode(replace), key="run_id")
    return (read_cluster_csv(spark, folder, "run_id bigint").join(stopped, "run_id")
            .select("run_id", "id", *STATE, "t", "t_left"))


def late_arrivals_report(spark: SparkSession, base_dir: str, minutes: float = 10.0) -> DataFrame:
    """Per run: rows written more than ``minutes`` after their snapshot's first row."""
    raw = read_table(spark, base_dir, "snapshots").select(
        "run_id", snapshot_time().alias("time"), "written_at")
    first = raw.groupBy("run_id", "time").agg(F.min("written_at").alias("_w0"))
    delay = (F.unix_micros(F.col("written_at").cast("timestamp"))
             - F.unix_micros(F.col("_w0").cast("timestamp"))) / F.lit(1e6)
    j = raw.join(first, on=["run_id", "time"]).withColumn("_delay", delay)
    per_run = j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_delay") > F.lit(minutes * 60.0), 1)).alias("n_late"),
        F.coalesce(F.max("_delay"), F.lit(0.0)).alias("max_delay_s"))
    times = first.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_times"))
    return per_run.join(times, on="run_id")


def snapshot_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequence number of each snapshot of a run, in time order."""
    snaps = load_states(spark, base_dir).groupBy("run_id", "t").agg(
        F.count(F.lit(1)).alias("n_bodies"))
    return sequence_number(snaps, ["run_id"], "t").select("run_id", "t", "idx", "n_bodies")


def snapshot_global_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """One gap-free index over the states of all runs, by time, run and body."""
    return global_positions(load_states(spark, base_dir).select("run_id", "t", "id"), ["t", "run_id", "id"])


def state_elementwise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, difference, product and ratio of every recorded state and the same
    body's next one, with the bodies that only one of the two snapshots has."""
    states = store_table(load_states(spark, base_dir).select("run_id", "t", "id", *STATE), "states")
    times = next_times(states)
    left = states.join(times, ["run_id", "t"], "left_semi")
    right = (states.withColumnRenamed("t", "t2").join(times, ["run_id", "t2"])
             .select("run_id", "t", "id", *STATE))
    return compare.elementwise_with_sides(left, right, ["run_id", "t", "id"], ["+", "-", "*", "/"], STATE)


def cadence_sample(spark: SparkSession, base_dir: str, interval: float = 0.1) -> DataFrame:
    """Snapshot times kept when thinning each run to a coarser output interval."""
    times = load_states(spark, base_dir).select("run_id", "t").where(F.col("t").isNotNull()).distinct()
    return cadence_keep(times, ["run_id"], "t", interval)


def unstable_runs(spark: SparkSession, base_dir: str, limit: float = 100.0) -> DataFrame:
    """Runs whose bodies went beyond ``limit``, with the first time it happened."""
    states = load_states(spark, base_dir)
    p = _abs_pos()
    return (states.groupBy("run_id").agg(
        F.max(p).alias("max_abs_pos"),
        F.min(F.when(p > F.lit(limit), F.col("t"))).alias("t_blowup"))
        .withColumn("unstable", F.col("t_blowup").isNotNull()))


def centroid_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the centre of mass moved between a run's first and last snapshot."""
    cm = centre_of_mass(load_states(spark, base_dir)).where(F.col("cm_x").isNotNull())
    point = F.struct(F.col("t").alias("t"), *[F.col("cm_" + a).alias(a) for a in POSITION])
    ends = cm.groupBy("run_id").agg(F.min(point).alias("_a"), F.max(point).alias("_b"))
    d = [F.col("_b." + a) - F.col("_a." + a) for a in POSITION]
    dist = F.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2])
    span = F.col("_b.t") - F.col("_a.t")
    return ends.select("run_id", F.col("_a.t").alias("t_first"), F.col("_b.t").alias("t_last"),
                       dist.alias("dist"), F.when(span != 0, dist / span).alias("speed"))


def track_path_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of every body's recorded track through consecutive snapshots."""
    out = path_length(load_states(spark, base_dir), ["run_id", "id"], "t")
    return out.select("run_id", "id", "n_states", "t_first", "t_last", "path")


def _first_last(spark: SparkSession, base_dir: str):
    states = load_states(spark, base_dir)
    span = states.groupBy("run_id").agg(F.min("t").alias("t_first"), F.max("t").alias("t_last"))
    j = states.join(span, on="run_id")
    first = j.where(F.col("t") == F.col("t_first")).select("run_id", "id", "t_first", *STATE)
    last = j.where(F.col("t") == F.col("t_last")).select("run_id", "id", "t_last", *STATE)
    return first, last


def displacement_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last recorded state minus the first, per run and body."""
    first, last = _first_last(spark, base_dir)
    diff = compare.elementwise(last, first, ["run_id", "id"], "-", STATE,
                               {c: "d" + c for c in STATE})
    times = first.select("run_id", "id", "t_first").join(
        last.select("run_id", "id", "t_last"), on=["run_id", "id"])
    out = diff.join(times, on=["run_id", "id"])
    dist = F.sqrt(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy") + F.col("dz") * F.col("dz"))
    return out.select("run_id", "id", "t_first", "t_last", *["d" + c for c in STATE],
                      dist.alias("dist"))


def state_ratio_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last recorded state divided by the first, per run and body."""
    first, last = _first_last(spark, base_dir)
    return compare.ratio(last, first, ["run_id", "id"], STATE)


def averaged_states(spark: SparkSession, base_dir: str, weights: Sequence[float] = (1, 2, 2, 1)) -> DataFrame:
    """Recorded tracks smoothed: weighted means over consecutive snapshots."""
    return windowed_means(load_states(spark, base_dir), STATE, weights)
