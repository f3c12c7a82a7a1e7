"""Exact motion of two bodies, to measure simulated tracks against."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gravtab.functions.columns import POSITION, STATE, VELOCITY, all_not_null, norm3, square_sum

# Halvings that narrow any bracket of doubles down to neighbours.
HALVINGS = 100


def _stumpff(energy: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """G1, G2 and G3: the integrals of cos(sqrt(energy) s), taken once, twice
    and three times; cosh for negative energy."""
    z = energy * s * s
    series = [sum((-z) ** k / math.factorial(2 * k + n) for k in range(12)) * s ** n for n in (1, 2, 3)]
    root = np.sqrt(np.abs(energy))
    bound = energy > 0
    with np.errstate(all="ignore"):
        g1 = np.where(bound, np.sin(root * s), np.sinh(root * s)) / root
        half = np.where(bound, np.sin(root * s / 2), np.sinh(root * s / 2)) / root
        closed = g1, 2 * half * half, (s - g1) / energy
    return tuple(np.where(np.abs(z) < 1, a, b) for a, b in zip(series, closed))


def orbit_position(r: np.ndarray, v: np.ndarray, pull: np.ndarray, dt: np.ndarray) -> np.ndarray:
    """Where r'' = -pull r/|r|^3 leads after ``dt`` >= 0 from ``r`` and ``v``
    (one row each), on closed and open orbits.

    Time is written as a function of s with dt/ds = |r|, which only grows, and
    the s that belongs to ``dt`` is found by halving. Closed orbits are first
    cut to less than one period.
    """
    size, along = np.sqrt((r * r).sum(1)), (r * v).sum(1)
    energy = 2 * pull / size - (v * v).sum(1)
    with np.errstate(all="ignore"):
        period = np.where(energy > 0, 2 * np.pi * pull / np.abs(energy) ** 1.5, np.inf)
        dt = np.where(np.isfinite(period), np.fmod(dt, period), dt)
        high = np.where(dt > 0, np.minimum(dt / size, 1 / np.sqrt(np.abs(energy))), 0.0)

    def elapsed(s: np.ndarray) -> np.ndarray:
        g1, g2, g3 = _stumpff(energy, s)
        return size * g1 + along * g2 + pull * g3

    while (short := elapsed(high) < dt).any():
        high = np.where(short, 2 * high, high)
    low = np.zeros_like(high)
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        early = elapsed(middle) < dt
        low, high = np.where(early, middle, low), np.where(early, high, middle)
    g1, g2, _ = _stumpff(energy, high)
    return (1 - pull / size * g2)[:, None] * r + (size * g1 + along * g2)[:, None] * v


@F.pandas_udf(StructType([StructField(c, DoubleType()) for c in POSITION]))
def _position_after(start: pd.DataFrame, pull: pd.Series, dt: pd.Series) -> pd.DataFrame:
    r, v = (start[list(names)].to_numpy(float) for names in (POSITION, VELOCITY))
    return pd.DataFrame(orbit_position(r, v, pull.to_numpy(float), dt.to_numpy(float)), columns=list(POSITION))


def two_body_errors(states: DataFrame, runs: DataFrame) -> DataFrame:
    """Distance of every snapshot of a two-body run from the exact orbit.

    The orbit starts from the run's earliest snapshot, which must hold two
    full states; bodies that move along one line are left out.
    Output: run_id, t, d (recorded separation), d_exact, err.
    """
    first = states.groupBy("run_id").agg(F.min("t").alias("t"))
    body = F.struct("id", *STATE)
    starts = (states.join(first, ["run_id", "t"]).groupBy("run_id", F.col("t").alias("_t0"))
              .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(all_not_null(STATE), 1)).alias("_full"),
                   F.min(body).alias("_a"), F.max(body).alias("_b"))
              .where("_n = 2 and _full = 2").join(runs.select("run_id", "g"), "run_id"))
    r, v = ([F.col("_b." + c) - F.col("_a." + c) for c in names] for names in (POSITION, VELOCITY))
    spin = square_sum(*[r[i - 2] * v[i - 1] - r[i - 1] * v[i - 2] for i in range(3)])
    starts = starts.where(spin > 0).select(
        "run_id", "_t0", F.col("_a.id").alias("_low"), F.col("_b.id").alias("_high"),
        (F.col("g") * (F.col("_a.m") + F.col("_b.m"))).alias("_pull"),
        F.struct(*[c.alias(n) for c, n in zip(r + v, POSITION + VELOCITY)]).alias("_start"))
    recorded = (states.where(all_not_null(("t", *POSITION))).join(starts, "run_id")
                .where("id in (_low, _high)").groupBy("run_id", "t")
                .agg(F.count(F.lit(1)).alias("_n"),
                     *[F.sum(F.when(F.col("id") == F.col("_high"), F.col(c)).otherwise(-F.col(c))).alias(c)
                       for c in POSITION]).where("_n = 2"))
    exact = (recorded.join(starts, "run_id")
             .withColumn("_e", _position_after("_start", "_pull", F.col("t") - F.col("_t0"))))
    return exact.select("run_id", "t", norm3(*map(F.col, POSITION)).alias("d"),
                        norm3(*[F.col("_e." + c) for c in POSITION]).alias("d_exact"),
                        norm3(*[F.col(c) - F.col("_e." + c) for c in POSITION]).alias("err"))
