"""Step methods over recorded snapshots, replays, and audits of recorded tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION, STATE, VELOCITY, all_not_null
from gravtab.operators.integrate import KEYS, replay, step, step_by_method as step_all
from gravtab.operators.orbits import two_body_errors
from gravtab.operators.series import next_times
from gravtab.operators.snapshot_stats import total_energy
from gravtab.operators.time_match import matched_states, track_errors
from gravtab.session import store_table
from gravtab.sources.snapshots import load_states
from gravtab.sources.tables import read_table

STEP_COLUMNS = ("run_id", "t", "id", "t_next", *STATE)
# Two snapshot times are one step apart when |t2 - t - dt| <= 1e-9 * max(1, |t|).
ONE_STEP_TOLERANCE = 1e-9


def systems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full states of every snapshot of a run present in runs, with g, dt, method."""
    states = load_states(spark, base_dir).where(all_not_null(STATE))
    runs = read_table(spark, base_dir, "runs").select("run_id", "g", "dt", "method")
    return states.join(runs, on="run_id")


def _one(method: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        s = systems(spark, base_dir)
        return step(s, method).select(*STEP_COLUMNS)
    job.__doc__ = f"Advance every recorded snapshot one step with the '{method}' method."
    return job


step_euler = _one("eul1")
step_euler.__name__ = "step_euler"
step_improved_euler = _one("eul2")
step_improved_euler.__name__ = "step_improved_euler"
step_rk4 = _one("rk4")
step_rk4.__name__ = "step_rk4"
step_leapfrog = _one("vlf")
step_leapfrog.__name__ = "step_leapfrog"


def step_by_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advance every recorded snapshot one step with its run's own method."""
    return step_all(systems(spark, base_dir)).select(*STEP_COLUMNS, "method")


def step_method_energy_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the relative energy error that one step of its method adds."""
    before = store_table(systems(spark, base_dir), "systems")
    runs = read_table(spark, base_dir, "runs").select("run_id", "method", "dt", "g")
    columns = ("run_id", "t", "id", *STATE)
    both = store_table(before.select(*columns, F.lit(False).alias("stepped")).union(
        step_all(before).select(*columns, F.lit(True))), "stepped")
    # One pair join serves both energies.
    energy = total_energy(both.join(runs.select("run_id", "g"), "run_id"), ("run_id", "t", "stepped"))
    added = (energy.groupBy("run_id", "t")
             .agg(F.max(F.when(~F.col("stepped"), F.col("e"))).alias("e0"),
                  F.max(F.when(F.col("stepped"), F.col("e"))).alias("e1"))
             .where("e0 <> 0 and e1 is not null")
             .select("run_id", F.abs((F.col("e1") - F.col("e0")) / F.col("e0")).alias("de")))
    per_run = added.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_snapshots"), F.avg("de").alias("mean_abs_de"),
                                          F.max("de").alias("max_abs_de"))
    return runs.join(per_run, "run_id").select("run_id", "method", "dt", "n_snapshots", "mean_abs_de", "max_abs_de")


def _recorded(states: DataFrame) -> DataFrame:
    """Recorded states usable for comparison (no NULL among x..vz)."""
    return states.where(all_not_null((*POSITION, *VELOCITY))).select(
        "run_id", F.col("t").alias("t_rec"), "id", *[F.col(c).alias("r_" + c) for c in (*POSITION, *VELOCITY)])


def _error_terms(pred_prefix: str = "", rec_prefix: str = "r_"):
    dpos = [F.col(pred_prefix + a) - F.col(rec_prefix + a) for a in POSITION]
    dvel = [F.col(pred_prefix + v) - F.col(rec_prefix + v) for v in VELOCITY]
    pos2 = dpos[0] * dpos[0] + dpos[1] * dpos[1] + dpos[2] * dpos[2]
    vel2 = dvel[0] * dvel[0] + dvel[1] * dvel[1] + dvel[2] * dvel[2]
    return pos2, vel2


def one_step_residual_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: one predicted step from each snapshot against the run's next
    recorded snapshot, where the two are exactly one step apart."""
    states = load_states(spark, base_dir)
    runs = read_table(spark, base_dir, "runs").select("run_id", "dt")
    nxt = next_times(states).join(runs, on="run_id")
    tol = F.lit(ONE_STEP_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(F.col("t")))
    audited = nxt.where(F.abs(F.col("t2") - F.col("t") - F.col("dt")) <= tol).select("run_id", "t", "t2")
    pred = step_all(systems(spark, base_dir).join(audited.select("run_id", "t"), on=["run_id", "t"], how="left_semi"))
    pred = pred.join(audited, on=["run_id", "t"])
    pairs = pred.select("run_id", "t", "t2").distinct()
    rec = (_recorded(states)
           .join(pairs.select("run_id", F.col("t2").alias("t_rec"), "t"), on=["run_id", "t_rec"]))
    j = pred.select("run_id", "t", "id", *POSITION, *VELOCITY).join(
        rec.select("run_id", "t", "id", *["r_" + c for c in (*POSITION, *VELOCITY)]),
        on=["run_id", "t", "id"], how="full")
    matched = F.col("x").isNotNull() & F.col("r_x").isNotNull()
    pos2, vel2 = _error_terms()
    per_run = j.groupBy("run_id").agg(
        F.count(F.when(matched, 1)).alias("n_matched"),
        F.count(F.when(~matched, 1)).alias("n_unmatched"),
        F.sqrt(F.avg(F.when(matched, pos2))).alias("rmse_pos"),
        F.sqrt(F.avg(F.when(matched, vel2))).alias("rmse_vel"),
        F.max(F.when(matched, F.sqrt(pos2))).alias("max_pos_err"))
    n_pairs = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    return n_pairs.join(per_run, on="run_id").select(
        "run_id", "n_pairs", "n_matched", "n_unmatched", "rmse_pos", "rmse_vel", "max_pos_err")


def _replay_plan(spark: SparkSession, base_dir: str, most_steps: int | None) -> DataFrame:
    """Systems with k = round((t2 - t)/dt) steps to their next snapshot, k from
    1 to ``most_steps`` (None: any number)."""
    states = load_states(spark, base_dir)
    s = systems(spark, base_dir)
    nxt = next_times(states)
    plan = s.join(nxt, on=["run_id", "t"])
    plan = plan.withColumn("k", F.round((F.col("t2") - F.col("t")) / F.col("dt")).cast("int"))
    plan = plan.where(F.col("k") >= 1)
    return plan if most_steps is None else plan.where(F.col("k") <= most_steps)


def predict_next_snapshot(spark: SparkSession, base_dir: str, most_steps: int | None = 10) -> DataFrame:
    """Replay every snapshot k steps of its run's method to its next snapshot time.

    Snapshots more than ``most_steps`` before the next one are left out; with
    None, none is.
    """
    plan = _replay_plan(spark, base_dir, most_steps).select(
        *KEYS, "id", *POSITION, *VELOCITY, "m", "g", "dt", "method", "t2", "k")
    return replay(plan).select(*KEYS, "id", F.col("t2").alias("t_next"), *STATE, "k")


def multi_step_audit(spark: SparkSession, base_dir: str, most_steps: int | None = 10) -> DataFrame:
    """Per run: error of k-step replays against the recorded next snapshots."""
    steps = predict_next_snapshot(spark, base_dir, most_steps)
    rec = _recorded(load_states(spark, base_dir))
    j = steps.join(rec, on=[steps["run_id"] == rec["run_id"], steps["t_next"] == rec["t_rec"],
                            steps["id"] == rec["id"]]).drop(rec["run_id"]).drop(rec["id"])
    pos2, vel2 = _error_terms()
    return j.groupBy("run_id").agg(
        F.count_distinct("t").alias("n_pairs"), F.count(F.lit(1)).alias("n_matched"),
        F.sqrt(F.avg(pos2)).alias("rmse_pos"), F.sqrt(F.avg(vel2)).alias("rmse_vel"),
        F.max("k").alias("max_k"))


def two_body_orbit_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """True error of the recorded tracks of two-body runs, whose motion is known exactly."""
    return two_body_errors(load_states(spark, base_dir), read_table(spark, base_dir, "runs"))


def method_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs from the same cluster and step size but different methods,
    compared at their common snapshot times."""
    runs = read_table(spark, base_dir, "runs").select("run_id", "cluster_id", "dt", "method")
    a = runs.select(F.col("run_id").alias("run_a"), "cluster_id", "dt", F.col("method").alias("method_a"))
    b = runs.select(F.col("run_id").alias("run_b"), "cluster_id", "dt", F.col("method").alias("method_b"))
    pairs = a.join(b, on=["cluster_id", "dt"]).where(
        (F.col("run_a") < F.col("run_b")) & (F.col("method_a") != F.col("method_b")))
    states = load_states(spark, base_dir).where(all_not_null((*POSITION, *VELOCITY)))
    sa = states.select(F.col("run_id").alias("run_a"), "t", "id", *POSITION, *VELOCITY)
    sb = states.select(F.col("run_id").alias("run_b"), "t", "id",
                       *[F.col(c).alias("r_" + c) for c in (*POSITION, *VELOCITY)])
    j = pairs.join(sa, on="run_a").join(sb, on=["run_b", "t", "id"])
    pos2, vel2 = _error_terms()
    return j.groupBy("run_a", "run_b").agg(
        F.max("method_a").alias("method_a"), F.max("method_b").alias("method_b"),
        F.count_distinct("t").alias("n_times"), F.count(F.lit(1)).alias("n_matched"),
        F.sqrt(F.avg(pos2)).alias("rmse_pos"), F.sqrt(F.avg(vel2)).alias("rmse_vel"))


def nearest_time_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """All runs from the same cluster with the same G compared two by two,
    whatever their method, step size and snapshot times."""
    runs = read_table(spark, base_dir, "runs")
    a, b = (runs.select("cluster_id", "g", *[F.col(c).alias(f"{name}_{side}")
                                             for c, name in (("run_id", "run"), ("method", "method"), ("dt", "dt"))])
            for side in ("a", "b"))
    pairs = a.join(b, ["cluster_id", "g"]).where("run_a < run_b")
    errors = track_errors(matched_states(pairs, store_table(load_states(spark, base_dir), "tracks")))
    return pairs.join(errors, ["run_a", "run_b"]).select(
        "run_a", "run_b", "method_a", "method_b", "dt_a", "dt_b", "n_times", "n_matched", "n_same",
        "rmse_pos", "rmse_vel", "rmse_same")
