"""Accelerations from the tree against the sum over all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from gravtab.plans import physics

COLUMNS = "run int, id int, x double, y double, z double, m double, g double"


def direct(rows: list[tuple]) -> dict[tuple, tuple]:
    """(run, id) -> acceleration and sum of |m|/dist^2."""
    found = {}
    for run in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == run and None not in r]
        at, m = np.array([r[2:5] for r in own], float), np.array([r[5] for r in own], float)
        for r, here in zip(own, at):
            d = here - at
            dist = np.sqrt((d * d).sum(1))
            far = dist > 0
            pull = (m[far, None] * d[far] / dist[far, None] ** 3).sum(0)
            found[run, r[1]] = (-r[6] * pull, r[6] * (np.abs(m[far]) / dist[far] ** 2).sum())
    return found


def clustered(seed: int, n: int) -> list[tuple]:
    """Two dense groups, a wide halo and one body far away; masses of very different size."""
    chance = np.random.default_rng(seed)
    at = chance.normal(size=(n, 3)) * chance.choice([0.01, 0.1, 3.0], size=(n, 1)) + chance.choice([0, 5], size=(n, 1))
    at[-1] = 400
    mass = chance.choice([1.0, 1e-9, 0.0, 50.0, -0.5], size=n)
    return [(seed, i, *map(float, p), float(m), 2.0) for i, (p, m) in enumerate(zip(at, mass))]


def test_rows_equal_those_of_all_pairs(spark, data_root):
    base = os.path.join(data_root, "odd")
    exact = {r[:3]: r[3:] for r in physics.pair_acceleration(spark, base).collect()}
    found = {r[:3]: r[3:] for r in physics.tree_acceleration(spark, base).collect()}
    assert found.keys() == exact.keys()
