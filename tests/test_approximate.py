"""Jobs without a SQL statement of their result, checked against a brute
force: the bucketed half-mass radius against the exact one, and the speed
percentile sketch against the ranks of the sorted speeds."""

import math
import os

import numpy as np
import pytest

from gravtab.plans import distributions, physics
from tests.oracle import assert_frames_match, spark_frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bucketed_half_mass_radius_equals_exact(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = spark_frame(physics.half_mass_radius_approx(spark, base)).rename(columns={"r_h_approx": "r_h"})
    want = spark_frame(physics.half_mass_radius(spark, base))
    assert_frames_match(got, want[got.columns], ("run_id", "t"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_speed_percentiles_within_rank_error(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = spark_frame(distributions.speed_quantiles_approx(spark, base)).set_index("run_id")
    speeds = spark_frame(distributions._speeds(spark, base).select("run_id", "speed"))
    speeds = speeds[speeds["speed"].notna()]
    assert sorted(got.index) == sorted(speeds["run_id"].unique())
    for run, group in speeds.groupby("run_id"):
        values = np.sort(group["speed"].to_numpy())
        n = len(values)
        assert got.loc[run, "n"] == n
        allowed = n / 10000 + 1
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            value = got.loc[run, name]
            lo = np.searchsorted(values, value, side="left") + 1
            hi = np.searchsorted(values, value, side="right")
            target = max(1, math.ceil(p * n))
            assert lo - allowed <= target <= hi + allowed, (run, name)
