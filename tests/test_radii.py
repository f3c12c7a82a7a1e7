"""Mass-ordered statistics against sums in exact fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from gravtab.operators.radii import half_mass_radius_two_level, mass_profile, mass_radii

COLUMNS = "run_id bigint, t double, id int, x double, y double, z double, m double"
SHARES = {"r_10": 0.1, "r_50": 0.5, "r_90": 0.9}


def pairs(run: int, masses: list[float], distances: list[float]) -> list[tuple]:
    """Each mass as two opposite bodies, so that the centre stays at 0."""
    return [(run, 0.0, 2 * i + side, (1 - 2 * side) * d, 0.0, 0.0, m)
            for i, (m, d) in enumerate(zip(masses, distances)) for side in (0, 1)]


@pytest.mark.parametrize("unit", ["e0", "e12", "e-20"])
@pytest.mark.parametrize("shell_bodies", [50_000, 2])
def test_exactly_half_of_the_mass_counts(spark, unit, shell_bodies):
    masses = [float(f"{m}{unit}") for m in (1, 2, 3)]
    states = spark.createDataFrame(pairs(1, masses, [1.0, 2.0, 3.0]), COLUMNS)
    assert mass_radii(states, SHARES, shell_bodies=shell_bodies).first()[2:5] == (1.0, 2.0, 3.0)
    assert half_mass_radius_two_level(states).first().r_h_approx == 2.0


@pytest.mark.parametrize("shell_bodies", [50_000, 20, 1])
def test_shells_give_the_same_rows(spark, shell_bodies):
    """Decimal masses of very different size."""
    chance = random.Random(3)
    rows, wanted, profile = [], {}, {}
    for run in range(6):
        n = chance.choice([1, 3, 40, 200])
        distances = sorted(x / 2**10 for x in chance.sample(range(1, 10**6), n))
        masses = [float(f"{chance.randint(0, 999)}e{chance.randint(-9, -2)}") for _ in distances]
        rows += pairs(run, masses, distances)
        exact = [Fraction(repr(m)) for m in masses]
        running = [2 * sum(exact[:i + 1]) for i in range(n)]
        wanted[run] = tuple(next(d for d, s in zip(distances, running) if s >= Fraction(str(q)) * running[-1])
                            if running[-1] else None for q in SHARES.values())
        profile[run] = [float(s) for s in running]
    states = spark.createDataFrame(rows, COLUMNS).repartition(3)
    radii = {r.run_id: r[2:5] for r in mass_radii(states, SHARES, shell_bodies=shell_bodies).collect()}
    for run, expected in wanted.items():
        # The centre is 0 up to rounding.
        assert radii[run] == (pytest.approx(expected, abs=1e-9) if expected[0] else (None,) * 3)
    found = {run: [] for run in wanted}
    for r in sorted(mass_profile(states, shell_bodies=shell_bodies).collect(), key=lambda r: (r.run_id, r["rank"])):
        found[r.run_id].append((r["rank"], r.m_enclosed))
    for run, sums in profile.items():
        if sums[-1]:
            assert [rank for rank, _ in found[run]] == list(range(1, 2 * len(sums) + 1))
            assert [m for _, m in found[run]][1::2] == pytest.approx(sums, rel=1e-12)
        else:
            assert not found[run]
