SELECT run_id, t, [sum(x), sum(y), sum(z), sum(vx), sum(vy), sum(vz), sum(m)] AS sums, count(*) AS n_bodies
FROM states
WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
  AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL
GROUP BY run_id, t
