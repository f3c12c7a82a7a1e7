"""Step methods and replays against a direct NumPy evaluation of the same
formulas on small systems built here (tiles of two bodies force the tiled
pair join to combine several tiles)."""

import os

import numpy as np
import pytest
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from gravtab.operators.integrate import replay, step_by_method
from gravtab.plans import stepping

STATE = ("x", "y", "z", "vx", "vy", "vz", "m")
SYSTEM_SCHEMA = StructType(
    [StructField("run_id", LongType()), StructField("t", DoubleType()), StructField("id", IntegerType())]
    + [StructField(c, DoubleType()) for c in STATE]
    + [StructField("g", DoubleType()), StructField("dt", DoubleType()), StructField("method", StringType())])


def accel(r, m, g):
    d = r[:, None, :] - r[None, :, :]
    dist = np.sqrt((d ** 2).sum(-1))
    np.fill_diagonal(dist, np.inf)
    return -g * (m[None, :, None] * d / dist[:, :, None] ** 3).sum(1)


def numpy_step(r, v, m, g, dt, method):
    def drift(f, k):
        return f * dt * dt * k * k / 2 + v * dt * k + r
    f1 = accel(r, m, g)
    if method == "eul1":
        f = f1
    elif method == "eul2":
        f = (f1 + accel(drift(f1, 1.0), m, g)) / 2
    elif method == "rk4":
        f2 = accel(drift(f1, 0.5), m, g)
        f3 = accel(drift(f2, 0.5), m, g)
        f4 = accel(drift(f3, 1.0), m, g)
        f = (f1 + 2 * f2 + 2 * f3 + f4) / 6
    else:
        r1 = drift(f1, 1.0)
        return r1, (f1 + accel(r1, m, g)) * dt / 2 + v
    return drift(f, 1.0), f * dt + v


def system(seed, n):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, 3)), rng.normal(scale=0.3, size=(n, 3)), rng.uniform(0.1, 1.0, n)


@pytest.mark.parametrize("method", ["eul1", "eul2", "rk4", "vlf"])
def test_one_step_matches_numpy(spark, method):
    rows, want = [], {}
    for run, (n, g, dt) in enumerate([(5, 1.0, 0.01), (3, 0.5, 0.1)], start=1):
        r, v, m = system(run, n)
        for i in range(n):
            rows.append((run, 0.25, i + 1, *map(float, r[i]), *map(float, v[i]), float(m[i]), g, dt, method))
        r2, v2 = numpy_step(r, v, m, g, dt, method)
        for i in range(n):
            want[(run, i + 1)] = np.concatenate([r2[i], v2[i]])
    got = step_by_method(spark.createDataFrame(rows, SYSTEM_SCHEMA), tile_rows=2).collect()
    assert len(got) == len(want)
    for row in got:
        vals = np.array([row.x, row.y, row.z, row.vx, row.vy, row.vz])
        np.testing.assert_allclose(vals, want[(row.run_id, row.id)], rtol=1e-12, atol=1e-12)
        assert row.method == method


def test_unknown_method_is_refused(spark):
    df = spark.createDataFrame([], SYSTEM_SCHEMA)
    with pytest.raises(ValueError):
        step_by_method(df, methods=["euler"])


RUNS_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("g", DoubleType()), StructField("dt", DoubleType()),
    StructField("method", StringType()), StructField("cluster_id", LongType())])
SNAP_SCHEMA = StructType(
    [StructField("run_id", LongType()), StructField("t", DoubleType()), StructField("id", IntegerType())]
    + [StructField(c, DoubleType()) for c in STATE]
    + [StructField("source_file", StringType()), StructField("written_at", TimestampNTZType())])


def test_replay_and_audit_against_numpy(spark, scratch):
    """A run recorded at t = 0, after 3 steps and after 1 more step; each
    recorded snapshot is the exact replay of the one before, so the audits'
    errors are ~0."""
    import datetime as dt_
    base = os.path.join(scratch, "archive")
    dt, g, n = 0.05, 1.0, 4
    r, v, m = system(7, n)
    rows = []
    when = dt_.datetime(2026, 1, 1)
    t = 0.0
    states = [(t, r, v)]
    for _ in range(3):
        r, v = numpy_step(r, v, m, g, dt, "rk4")
        t += dt
    states.append((t, r, v))
    t3 = t
    r, v = numpy_step(r, v, m, g, dt, "rk4")
    t4 = t3 + dt
    states.append((t4, r, v))
    r3, v3 = states[1][1], states[1][2]
    for ts, rs, vs in states:
        for i in range(n):
            rows.append((1, ts, i + 1, *map(float, rs[i]), *map(float, vs[i]), float(m[i]),
                         f"results/r-a/t{ts}/part-0.csv", when))
    spark.createDataFrame(rows, SNAP_SCHEMA).write.parquet(os.path.join(base, "snapshots.parquet"))
    spark.createDataFrame([(1, g, dt, "rk4", 1)], RUNS_SCHEMA).write.parquet(os.path.join(base, "runs.parquet"))
    replay = {(row.t, row.id): row for row in stepping.predict_next_snapshot(spark, base).collect()}
    assert len(replay) == 2 * n
    for (t0, k, t_next, rr, vv) in ((0.0, 3, t3, r3, v3), (t3, 1, t4, r, v)):
        for i in range(n):
            row = replay[(t0, i + 1)]
            assert row.k == k and row.t_next == t_next
            np.testing.assert_allclose([row.x, row.y, row.z, row.vx, row.vy, row.vz],
                                       np.concatenate([rr[i], vv[i]]), rtol=1e-12, atol=1e-12)
    (audit,) = stepping.multi_step_audit(spark, base).collect()
    assert audit.n_pairs == 2 and audit.n_matched == 2 * n and audit.max_k == 3
    assert audit.rmse_pos < 1e-12 and audit.rmse_vel < 1e-12
    (one,) = stepping.one_step_residual_audit(spark, base).collect()
    assert one.run_id == 1 and one.n_pairs == 1 and one.n_matched == n and one.n_unmatched == 0
    assert one.rmse_pos < 1e-12 and one.rmse_vel < 1e-12


@pytest.mark.parametrize("tile_rows", [4096, 4])
def test_replays_of_many_steps_whatever_the_size(spark, tile_rows):
    """Systems that fit a tile and larger ones, of all methods and step counts."""
    rows, want = [], {}
    for run, (n, method, k) in enumerate([(3, "rk4", 3), (3, "rk4", 3), (6, "vlf", 2), (6, "eul2", 4), (4, "eul1", 1),
                                          (7, "rk4", 1), (1, "rk4", 2)]):
        r, v, m = system(run, n)
        rows += [(run, 0.5, i, *map(float, [*r[i], *v[i], m[i]]), 1.0, 0.02, method, k) for i in range(n)]
        for _ in range(k if n > 1 else 0):
            r, v = numpy_step(r, v, m, 1.0, 0.02, method)
        want |= {(run, i): [*r[i], *v[i]] for i in range(n) if n > 1}
    systems = spark.createDataFrame(rows, StructType([*SYSTEM_SCHEMA.fields, StructField("k", IntegerType())]))
    got = {(row.run_id, row.id): row[3:9] for row in replay(systems, tile_rows=tile_rows).collect()}
    assert got.keys() == want.keys()
    for body in want:
        np.testing.assert_allclose(got[body], want[body], rtol=1e-11, atol=1e-11)


def test_small_systems_are_shuffled_once_for_all_their_steps(spark):
    rows = [(1, 0.0, i, float(i), 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 0.01, "rk4", 10) for i in range(5)]
    systems = spark.createDataFrame(rows, StructType([*SYSTEM_SCHEMA.fields, StructField("k", IntegerType())]))
    plan = replay(systems)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
