SELECT run_id, t, sum(m * (vx * vx + vy * vy + vz * vz) / 2) AS kinetic, count(*) AS n_bodies
FROM states
WHERE vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL
GROUP BY run_id, t
