"""Nearest bodies found in cells against distances of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from gravtab.operators.near_bodies import neighbour_density

COLUMNS = "run_id bigint, t double, id int, x double, y double, z double, m double"


@pytest.fixture(scope="module")
def rows():
    """A dense core, a halo, many bodies at one place, one body far away; small groups."""
    chance = random.Random(8)
    made = []
    for run, n in enumerate((400, 90, 7, 6, 2, 1)):
        for i in range(n):
            size = chance.choice([0.001, 0.1, 5.0])
            place = [chance.gauss(0, size) for _ in range(3)] if i % 9 else [0.25, 0.25, 0.25]
            made.append((run, 0.0, i, *(place if i != 5 else [900.0, 0.0, -900.0]), chance.random()))
    return made


def others(rows, run, body):
    here = next(r for r in rows if r[0] == run and r[2] == body)
    return sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(here[3:6], r[3:6]))), r[2], r[6])
                  for r in rows if r[0] == run and r[2] != body)


@pytest.mark.parametrize("k, one_cell", [(6, 64), (6, 0), (1, 0)])
def test_density_equals_brute_force(spark, rows, k, one_cell):
    found = {(r.run_id, r.id): (r.dist_k, r.density) for r in
             neighbour_density(spark.createDataFrame(rows, COLUMNS), ("run_id", "t"), k, one_cell).collect()}
    assert found.keys() == {(r[0], r[2]) for r in rows if len(others(rows, r[0], r[2])) >= k}
    for (run, body), (dist_k, density) in found.items():
        near = others(rows, run, body)[:k]
        assert dist_k == pytest.approx(near[-1][0], rel=1e-12)
        if dist_k:
            wanted = sum(m for _, _, m in near[:-1]) / (4 / 3 * math.pi * dist_k ** 3)
            assert density == pytest.approx(wanted, rel=1e-9)
        else:
            assert density is None
