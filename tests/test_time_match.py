"""Comparison of tracks recorded at different times."""

from __future__ import annotations

import math
import os

import pytest

from gravtab.operators.time_match import matched_states, track_errors
from gravtab.plans import stepping

COLUMNS = "run_id bigint, t double, id int, x double, y double, z double, vx double, vy double, vz double"


def state(run: int, t: float, body: int = 1, shift: float = 0.0) -> tuple:
    """A body on a cubic path."""
    return run, t, body, t ** 3 - t + shift, 2 * t * t, 5.0 + t, 3 * t * t - 1, 4 * t, 1.0


@pytest.fixture
def pairs(spark):
    return spark.createDataFrame([(1, 2)], "run_a bigint, run_b bigint")


def test_a_cubic_track_is_met_exactly(spark, pairs):
    rows = [state(1, t) for t in (0.0, 0.5, 0.7, 1.3, 2.0, 2.5)] + [state(2, t) for t in (0.2, 0.7, 2.1, 2.4)]
    found = {r.t: r for r in matched_states(pairs, spark.createDataFrame(rows, COLUMNS)).collect()}
    assert set(found) == {0.5, 0.7, 1.3, 2.0}
    assert [t for t, r in found.items() if r.same] == [0.7]
    for r in found.values():
        for c in ("x", "y", "z", "vx", "vy", "vz"):
            assert r["r_" + c] == pytest.approx(r[c], abs=1e-12)


def test_errors_and_counts(spark, pairs):
    """Run 2 lies 3 beside run 1 for body 1; body 2 is missing there, and body
    3 has one state only, which matches nothing but itself."""
    rows = [state(1, t, body) for t in (1.0, 1.5, 2.0) for body in (1, 2, 3)]
    rows += [state(2, t, 1, 3.0) for t in (1.0, 1.75, 2.5)] + [state(2, 2.0, 3, 1.0)]
    rows += [(2, 1.5, 1, None, 0.0, 0.0, 0.0, 0.0, 0.0), (2, None, 2, *[1.0] * 6)]
    row = track_errors(matched_states(pairs, spark.createDataFrame(rows, COLUMNS))).first()
    assert (row.n_times, row.n_matched, row.n_same) == (3, 4, 2)
    assert row.rmse_pos == pytest.approx(math.sqrt((3 * 9 + 1) / 4))
    assert row.rmse_same == pytest.approx(math.sqrt((9 + 1) / 2))
    assert row.rmse_vel == 0


def test_equals_the_comparison_at_common_times(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    common = {(r.run_a, r.run_b): r for r in stepping.method_comparison(spark, base).collect()}
    found = {(r.run_a, r.run_b): r for r in stepping.nearest_time_comparison(spark, base).collect()}
    shared = common.keys() & found.keys()
    assert shared
    for pair in shared:
        assert found[pair].n_same == common[pair].n_matched
        assert found[pair].rmse_same == pytest.approx(common[pair].rmse_pos, rel=1e-9, abs=1e-12)
