"""One time step of the project's four step methods, for many systems at once.

A "system" is one snapshot (run_id, t): its bodies with full states, the
run's G (column g) and step size (column dt). A system that fits a tile takes
all its steps inside one task, on arrays, so it is shuffled once however many
steps and stages there are. Larger systems are spread over many tasks: every
acceleration evaluation is then a job over all of them together. The update
formulas keep the project's exact operation order:

  drift(f, k):  x' = f*dt*dt*k*k/2 + v*dt*k + x
  kick(f):      v' = f*dt + v

  eul1: f = A(r); x' = drift(f, 1); v' = kick(f)
  eul2: f1 = A(r); f2 = A(drift(f1, 1)); f = (f1 + f2)/2; x' = drift(f, 1); v' = kick(f)
  rk4:  f1 = A(r); f2 = A(drift(f1, 1/2)); f3 = A(drift(f2, 1/2)); f4 = A(drift(f3, 1));
        f = (f1 + 2 f2 + 2 f3 + f4)/6; x' = drift(f, 1); v' = kick(f)
        (one averaged f drives both position and velocity, unlike textbook RK4)
  vlf:  f0 = A(r); x' = drift(f0, 1); f1 = A(x'); v' = (f0 + f1)*dt/2 + v

Each acceleration stage of a large system reads its input more than once, so the
stages of a multi-stage method are checkpointed one by one: the plan
of the next stage starts from stored rows instead of repeating the whole
history, and a lost executor recomputes at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION, VELOCITY
from gravtab.operators.meetings import blocks, by_size, pull, whole_groups
from gravtab.operators.pairs import DEFAULT_TILE_ROWS, accelerations
from gravtab.session import cut_lineage, store_table

KEYS = ("run_id", "t")
METHODS = ("eul1", "eul2", "rk4", "vlf")
AXES = ("x", "y", "z")


def _acc(systems: DataFrame, pos: dict[str, Column] | None, name: str, keys: Sequence[str],
         tile_rows: int) -> DataFrame:
    """systems plus columns <name>x, <name>y, <name>z: the acceleration at the
    positions ``pos`` (default: the state's own x, y, z)."""
    body = [*keys, "id"]
    pos = pos or {a: F.col(a) for a in AXES}
    at = systems.select(*body, *[pos[a].alias(a) for a in AXES], "m", "g")
    acc = accelerations(at, keys, tile_rows=tile_rows)
    acc = acc.select(*body, *[F.col("a" + a).alias(name + a) for a in AXES])
    return systems.join(acc, on=body)


def drift(f, v, r, dt, k):
    """Positions after ``k`` of a step; for columns and for arrays."""
    return f * dt * dt * k * k / 2 + v * dt * k + r


def _drift(f: str, axis: str, k: float) -> Column:
    return drift(F.col(f + axis), F.col("v" + axis), F.col(axis), F.col("dt"), F.lit(float(k)))


def _drifted(f: str, k: float) -> dict[str, Column]:
    return {a: _drift(f, a, k) for a in AXES}


def _finish(systems: DataFrame, f: str, keys: Sequence[str]) -> DataFrame:
    """x' = drift(f, 1), v' = kick(f), t_next = t + dt."""
    dt = F.col("dt")
    return systems.select(
        *keys, "id", (F.col("t") + dt).alias("t_next"),
        *[_drift(f, a, 1.0).alias(a) for a in AXES],
        *[(F.col(f + a) * dt + F.col("v" + a)).alias("v" + a) for a in AXES],
        "m")


def _advance(r: np.ndarray, v: np.ndarray, dt: np.ndarray, method: str,
             pulled: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and velocities one step on; ``pulled`` gives the accelerations at positions."""
    f = pulled(r)
    if method == "vlf":
        moved = drift(f, v, r, dt, 1.0)
        return moved, (f + pulled(moved)) * dt / 2 + v
    if method == "eul2":
        f = (f + pulled(drift(f, v, r, dt, 1.0))) / 2
    elif method == "rk4":
        f2 = pulled(drift(f, v, r, dt, 0.5))
        f3 = pulled(drift(f2, v, r, dt, 0.5))
        f = (f + 2 * f2 + 2 * f3 + pulled(drift(f3, v, r, dt, 1.0))) / 6
    return drift(f, v, r, dt, 1.0), f * dt + v


def _replay_in_tasks(systems: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``systems`` after k steps, each system in one task; those of one body are left out."""
    systems = systems.select(*keys, *[c for c in systems.columns if c not in keys])
    n_keys, names, moving = len(keys), systems.columns, (*POSITION, *VELOCITY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, n_keys):
            c = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", *moving, "m", "g", "dt", "k")}
            states = np.array([c[name] for name in moving])
            firsts, moved = starts[:-1], np.zeros(batch.num_rows, bool)
            # Systems of the same size, method and number of steps are stepped together.
            alike: dict[tuple, list[int]] = {}
            for first, *kind in zip(firsts.tolist(), np.diff(starts).tolist(),
                                    batch.column("method").take(pa.array(firsts)).to_pylist(), c["k"][firsts].tolist()):
                alike.setdefault(tuple(kind), []).append(first)
            for (size, method, steps), some in alike.items():
                if size == 1:
                    continue
                at = (np.array(some)[:, None] + np.arange(size)).ravel()
                ids, m, g, dt = (c[name][at] for name in ("id", "m", "g", "dt"))

                def pulled(r: np.ndarray) -> np.ndarray:
                    bodies, f = dict(zip(POSITION, r), id=ids, m=m), np.empty_like(r)
                    for part, others in blocks(np.arange(0, len(ids), size), size):
                        f[:, part] = pull(bodies, part, others)
                    return -g * f

                r, v = states[:3, at], states[3:, at]
                for _ in range(steps):
                    r, v = _advance(r, v, dt, method, pulled)
                states[:3, at], states[3:, at], moved[at] = r, v, True
            new = dict(zip(moving, states))
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[name]) if name in new else batch.column(name) for name in names],
                names=names).filter(pa.array(moved))

    return systems.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(run, systems.schema)


def replay(systems: DataFrame, keys: Sequence[str] = KEYS, *, tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """``systems`` after ``k`` (a column, 1 or more) steps of their own method,
    all columns kept. Systems of one body or of an unknown method give no rows.

    Large systems take their steps in a loop. Each turn is one plan over those
    that still need steps and is checkpointed, so the lineage stays one
    step long; systems that are done leave the loop and are not written again.
    """
    systems = store_table(systems.where(F.col("method").isin(*METHODS)), "systems")
    small, cur = by_size(systems, keys, tile_rows)
    result = _replay_in_tasks(small, keys).select(*systems.columns)
    if cur is None:
        return result
    body = [*keys, "id"]
    kept = [c for c in systems.columns if c not in (*body, *POSITION, *VELOCITY, "m")]
    for i in range(1, cur.agg(F.max("k")).first()[0] + 1):
        # cur holds the systems with k >= i - 1, each stepped i - 1 times.
        if i > 1:
            result = result.unionByName(cur.where(F.col("k") == i - 1))
        active = cur.where(F.col("k") >= i)
        stepped = (_step_in_stages(active, keys, METHODS, tile_rows).drop("t_next", "method")
                   .join(active.select(*body, *kept), on=body))
        cur = cut_lineage(stepped.select(*systems.columns))
    return result.unionByName(cur)


def step_by_method(systems: DataFrame, keys: Sequence[str] = KEYS, *,
                   methods: Sequence[str] = METHODS,
                   tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Advance every system one step of its dt with its own method (column
    ``method``); systems of other methods give no rows. Adds column method.

    Input: keys, id, x, y, z, vx, vy, vz, m, g, dt, method (full states only).
    Output: keys, id, t_next, x, y, z, vx, vy, vz, m, method.
    """
    unknown = set(methods) - set(METHODS)
    if unknown:
        raise ValueError(f"unknown step methods {sorted(unknown)}")
    chosen = systems.where(F.col("method").isin(*methods)).select(
        *keys, "id", *POSITION, *VELOCITY, "m", "g", "dt", "method", F.lit(1).alias("k"))
    return replay(chosen, keys, tile_rows=tile_rows).select(
        *keys, "id", (F.col("t") + F.col("dt")).alias("t_next"), *POSITION, *VELOCITY, "m", "method")


def _step_in_stages(base: DataFrame, keys: Sequence[str], methods: Sequence[str], tile_rows: int) -> DataFrame:
    """One step of large systems, spread over many tasks.

    All methods share one staged pipeline: stage 1 evaluates A(r) for every
    system, stage 2 the second evaluation of eul2, vlf and rk4 (at positions
    that depend on the method), stages 3 and 4 the rest of rk4.
    """
    meth = F.col("method")
    out = []
    later = [m for m in methods if m != "eul1"]
    s1 = _acc(base, None, "f1", keys, tile_rows)
    if later:
        s1 = cut_lineage(s1)
    if "eul1" in methods:
        out.append(_finish(s1.where(meth == "eul1").select("*", *[F.col("f1" + a).alias("f" + a) for a in AXES]),
                           "f", keys).withColumn("method", F.lit("eul1")))
    if later:
        k2 = F.when(meth == "rk4", F.lit(0.5)).otherwise(F.lit(1.0))
        pos2 = {a: drift(F.col("f1" + a), F.col("v" + a), F.col(a), F.col("dt"), k2) for a in AXES}
        s2 = _acc(s1.where(meth != "eul1"), pos2, "f2", keys, tile_rows)
        if "rk4" in methods:
            s2 = cut_lineage(s2)
        if "eul2" in methods:
            e2 = s2.where(meth == "eul2").select(
                "*", *[((F.col("f1" + a) + F.col("f2" + a)) / 2).alias("f" + a) for a in AXES])
            out.append(_finish(e2, "f", keys).withColumn("method", F.lit("eul2")))
        if "vlf" in methods:
            dt = F.col("dt")
            lf = s2.where(meth == "vlf").select(
                *keys, "id", (F.col("t") + dt).alias("t_next"),
                *[_drift("f1", a, 1.0).alias(a) for a in AXES],
                *[((F.col("f1" + a) + F.col("f2" + a)) * dt / 2 + F.col("v" + a)).alias("v" + a)
                  for a in AXES],
                "m").withColumn("method", F.lit("vlf"))
            out.append(lf)
        if "rk4" in methods:
            r = s2.where(meth == "rk4")
            r = cut_lineage(_acc(r, _drifted("f2", 0.5), "f3", keys, tile_rows))
            r = _acc(r, _drifted("f3", 1.0), "f4", keys, tile_rows)
            avg = {a: (F.col("f1" + a) + 2 * F.col("f2" + a) + 2 * F.col("f3" + a) + F.col("f4" + a)) / 6
                   for a in AXES}
            r = r.select("*", *[avg[a].alias("f" + a) for a in AXES])
            out.append(_finish(r, "f", keys).withColumn("method", F.lit("rk4")))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def step(systems: DataFrame, method: str, keys: Sequence[str] = KEYS, *,
         tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Advance every system one step of its dt with ``method``, whatever its
    run's own method. Output as ``step_by_method`` without the method column."""
    if method not in METHODS:
        raise ValueError(f"unknown step method {method!r}")
    tagged = systems.withColumn("method", F.lit(method))
    return step_by_method(tagged, keys, methods=[method], tile_rows=tile_rows).drop("method")
