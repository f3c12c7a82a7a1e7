"""Summaries of tracks, logs and distributions against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from gravtab.operators.distribution import adaptive_cells, sketch_by_slice, sketched_percentiles, vector_sums
from gravtab.operators.series import slice_extremes, windowed_means
from gravtab.plans import distributions


def test_windowed_means(spark):
    """Body 2 misses one time, body 3 has a NULL; run 2 has too few times."""
    rows = [(1, t / 2, 1, t * t, 1.0) for t in range(6)] + [(1, t / 2, 2, 1.0, 1.0) for t in range(6) if t != 1]
    rows += [(1, t / 2, 3, None if t == 0 else 2.0, 1.0) for t in range(4)]
    rows += [(2, float(t), 1, 1.0, 1.0) for t in range(3)] + [(1, None, 1, 9.0, 9.0)]
    states = spark.createDataFrame([(r, t, i, x if x is None else float(x), m) for r, t, i, x, m in rows],
                                   "run_id bigint, t double, id int, x double, m double")
    found = {tuple(r)[:4]: (r.x, r.m) for r in windowed_means(states, ["x", "m"], [1, 2, 2, 1]).collect()}
    wanted = {(1, t / 2, (t + 3) / 2, 1): ((t ** 2 + 2 * (t + 1) ** 2 + 2 * (t + 2) ** 2 + (t + 3) ** 2) / 6, 1.0)
              for t in range(3)}
    wanted |= {(1, 1.0, 2.5, 2): (1.0, 1.0), (1, 0.0, 1.5, 3): (None, 1.0)}
    assert found.keys() == wanted.keys()
    for key, (x, m) in wanted.items():
        assert found[key] == (x if x is None else pytest.approx(x), pytest.approx(m))


def test_slice_extremes(spark):
    chance = random.Random(4)
    rows = [(run, round(t * 0.37, 2), float(chance.randint(0, 9))) for run, n in ((1, 400), (2, 3)) for t in range(1, n)]
    rows.append((3, 0.0, 1.0))
    series = spark.createDataFrame(rows, "run_id bigint, t double, e double")
    found = sorted(tuple(r) for r in slice_extremes(series, "run_id", "t", "e", 10).collect())
    slices = defaultdict(list)
    for run, t, e in rows:
        most = max(r[1] for r in rows if r[0] == run)
        slices[run, min(math.floor(10 * t / most), 9) if most else 0].append((t, e))
    assert found == sorted({(*key, *entry) for key, entries in slices.items() for entry in (
        min(entries), max(entries), min(entries, key=lambda x: (x[1], x[0])), min(entries, key=lambda x: (-x[1], x[0])))})
    again = slice_extremes(spark.createDataFrame([(r, t, e) for r, _, t, e in found], series.schema), "run_id", "t", "e", 10)
    assert sorted(tuple(r) for r in again.collect()) == found


def test_adaptive_cells(spark):
    chance = random.Random(9)
    points = [tuple(chance.gauss(0, s) for _ in range(3)) for s in (0.01, 0.3, 4.0) for _ in range(150)]
    points += [(-0.3, -0.3, -0.3)] * 12
    rows = [(1, *p, None if i % 50 == 0 else 0.5) for i, p in enumerate(points)] + [(1, None, 0.0, 0.0, 1.0)]
    found = adaptive_cells(spark.createDataFrame(rows, "run_id int, x double, y double, z double, m double"),
                           ["run_id"], ["x", "y", "z"], most=8, deepest=6).collect()

    def cell(point, level):
        return (level, *(math.floor(v * 2 ** level) for v in point))

    counts = Counter(cell(p, level) for p in points for level in range(7))
    wanted = Counter(cell(p, next((level for level in range(7) if counts[cell(p, level)] <= 8), 6)) for p in points)
    assert {tuple(r)[1:5]: r["count"] for r in found} == wanted
    assert all(r.density == r["count"] * 8.0 ** r.level for r in found)
    assert sum(r.m_sum or 0 for r in found) == pytest.approx(0.5 * sum(1 for r in rows[:-1] if r[4]))


def test_percentiles_of_any_range_from_sketches(spark):
    chance = random.Random(2)
    rows = [(run, chance.random() * 3, chance.lognormvariate(0, 2)) for run, n in ((1, 30_000), (2, 40)) for _ in range(n)]
    rows += [(1, None, 1.0), (1, 0.5, None)]
    sketches = sketch_by_slice(spark.createDataFrame(rows, "run_id bigint, t double, v double"), "run_id", "t", "v", 0.5)
    ranges = spark.createDataFrame([(r, a, b) for r in (1, 2) for a in range(6) for b in range(a, 6)] + [(1, 90, 99)],
                                   "run_id bigint, slice_from bigint, slice_to bigint")
    found = sketched_percentiles(sketches, ranges, "run_id", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).collect()
    assert len(found) == 42
    for r in found:
        values = sorted(v for run, t, v in rows if run == r.run_id and t is not None and v is not None
                        and r.slice_from <= math.floor(t / 0.5) <= r.slice_to)
        assert r.n == len(values)
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert abs(values.index(r[name]) + 1 - math.ceil(q * r.n - 1e-9)) <= 0.01 * r.n


def test_vector_sums(spark, data_root):
    rows = [(1, [1.0, 2.0]), (1, [1.0, None]), (None, [5.0]), (2, None), (3, []), (3, []), (1, [1.0, 2.0])]
    found = vector_sums(spark.createDataFrame(rows, "label int, v array<float>"), "label", "v").collect()
    assert {r.label: (r.n, r.sums) for r in found} == {1: (3, [3.0, None]), None: (1, [5.0]), 3: (2, [])}
    for other in ([1.0], []):
        with pytest.raises(Exception, match="different length"):
            vector_sums(spark.createDataFrame(rows + [(1, other)], "label int, v array<float>"), "label", "v").collect()
    base = os.path.join(data_root, "sf0.01")
    whole = defaultdict(lambda: [0, [0.0] * 64])
    for r in spark.read.parquet(f"{base}/embeddings.parquet").collect():
        if r.embedding is not None:
            n, sums = whole[r.label]
            whole[r.label] = [n + 1, [a + b for a, b in zip(sums, r.embedding)]]
    for r in distributions.vector_sums(spark, base).collect():
        assert (r.n, r.sums) == (whole[r.label][0], pytest.approx(whole[r.label][1], abs=1e-9))
