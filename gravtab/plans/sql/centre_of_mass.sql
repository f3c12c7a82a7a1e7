SELECT run_id, t,
       CASE WHEN sum(m) <> 0 THEN sum(m * x) / sum(m) END AS cm_x,
       CASE WHEN sum(m) <> 0 THEN sum(m * y) / sum(m) END AS cm_y,
       CASE WHEN sum(m) <> 0 THEN sum(m * z) / sum(m) END AS cm_z,
       sum(m) AS m_total, count(*) AS n_bodies
FROM states
WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND m IS NOT NULL
GROUP BY run_id, t
