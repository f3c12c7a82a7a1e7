SELECT run_id, t, sum(m) AS m_total, sum(m * vx) AS px, sum(m * vy) AS py, sum(m * vz) AS pz
FROM states
WHERE vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL
GROUP BY run_id, t
