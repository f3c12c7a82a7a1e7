"""Histories of bound pairs against a walk through each pair's snapshots."""

from __future__ import annotations

import random

from gravtab.operators.binaries import pair_histories


def test_histories_follow_each_pair(spark):
    chance = random.Random(3)
    bodies = {(run, float(t), i) for run in (1, 2) for t in range(12) for i in range(4) if chance.random() < 0.85}
    bound = {(run, t, i, j): chance.random() for run, t, i in sorted(bodies) for j in range(i + 1, 4)
             if (run, t, j) in bodies and chance.random() < 0.5}
    want = set()
    for run, i, j in {(run, i, j) for run, _, i, j in bound}:
        times = sorted(t for r, t, b in bodies if (r, b) == (run, i) and (run, t, j) in bodies)
        series = []
        for at, t in enumerate(times):
            if (run, t, i, j) not in bound:
                continue
            if series and series[-1][-1] == at - 1:
                series[-1].append(at)
            else:
                series.append([at])
        for s in series:
            first, last = times[s[0]], times[s[-1]]
            want.add((run, i, j, first, last, len(s), bound[run, first, i, j], bound[run, last, i, j],
                      times[s[0] - 1] if s[0] else None, times[s[-1] + 1] if s[-1] + 1 < len(times) else None))
    got = pair_histories(spark.createDataFrame([(*key, a) for key, a in bound.items()],
                                               "run_id bigint, t double, id int, id_other int, a double"),
                         spark.createDataFrame(sorted(bodies), "run_id bigint, t double, id int")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
