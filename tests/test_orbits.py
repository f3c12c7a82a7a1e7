"""Exact two-body orbits against small integration steps."""

import numpy as np

from gravtab.operators.orbits import orbit_position, two_body_errors


def integrated(r, v, pull, dt, steps=20000):
    def slope(y):
        return np.r_[y[3:], -pull * y[:3] / np.linalg.norm(y[:3]) ** 3]

    y, h = np.r_[r, v], dt / steps
    for _ in range(steps):
        a = slope(y)
        b = slope(y + h / 2 * a)
        c = slope(y + h / 2 * b)
        y = y + h / 6 * (a + 2 * b + 2 * c + slope(y + h * c))
    return y[:3]


def test_closed_and_open_orbits():
    r = np.array([[1.0, 0, 0], [1, 0.2, 0], [1, 0, 0], [2, 0, 1]])
    v = np.array([[0, 1.0, 0], [0.1, 0.6, 0.2], [0, 2 ** 0.5, 0], [-1, 1.5, 0]])  # circle, ellipse, parabola, hyperbola
    pull, dt = np.ones(4), np.array([9.0, 5.0, 3.0, 4.0])
    got = orbit_position(r, v, pull, dt)
    want = [integrated(*case) for case in zip(r, v, pull, dt)]
    assert np.allclose(got, want, rtol=1e-7, atol=1e-7)
    assert (orbit_position(r, v, pull, np.zeros(4)) == r).all()


def test_errors_of_a_circular_run(spark):
    def state(run, t, i, x, y, vy):
        return run, t, i, x, y, 0.0, 0.0, vy, 0.0, 0.5

    # Made-up runs: 1 is a circle of radius 1 off by 0.25 at pi; 2 holds three bodies; 3 moves on a line.
    rows = [state(1, 0.0, 1, 0.0, 0.0, 0.0), state(1, 0.0, 2, 1.0, 0.0, 1.0),
            state(1, np.pi, 1, 0.0, 0.0, 0.0), state(1, np.pi, 2, -1.25, 0.0, -1.0),
            state(1, 4.0, 1, 0.0, 0.0, 0.0), state(3, 0.0, 1, 0.0, 0.0, 0.0), state(3, 0.0, 2, 1.0, 0.0, 0.0)]
    rows += [state(2, 0.0, i, float(i), 0.0, 1.0) for i in range(3)]
    states = spark.createDataFrame(rows, "run_id bigint, t double, id int, x double, y double, z double, "
                                         "vx double, vy double, vz double, m double")
    runs = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 1.0)], "run_id bigint, g double")
    got = sorted(map(tuple, two_body_errors(states, runs).collect()))
    assert np.allclose(got, [(1, 0, 1, 1, 0), (1, np.pi, 1.25, 1, 0.25)], atol=1e-9)
