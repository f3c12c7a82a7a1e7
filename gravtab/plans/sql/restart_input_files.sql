WITH f AS (
  SELECT s.run_id, s.id FROM states s JOIN (SELECT run_id, min(t) AS t FROM states GROUP BY run_id) m
    ON s.run_id = m.run_id AND s.t = m.t
), e AS (SELECT run_id, count(*) AS n_expected FROM f GROUP BY run_id),
p AS (
  SELECT s.run_id, s.t,
         count(*) FILTER (WHERE f.id IS NOT NULL AND s.x IS NOT NULL AND s.y IS NOT NULL AND s.z IS NOT NULL
                          AND s.vx IS NOT NULL AND s.vy IS NOT NULL AND s.vz IS NOT NULL AND s.m IS NOT NULL) AS n_full
  FROM states s LEFT JOIN f ON f.run_id = s.run_id AND f.id = s.id
  GROUP BY s.run_id, s.t
), c AS (
  SELECT p.run_id, max(p.t) AS t, max(e.n_expected) AS n_bodies
  FROM p JOIN e ON e.run_id = p.run_id WHERE p.n_full = e.n_expected GROUP BY p.run_id
)
SELECT s.run_id, s.id, s.x, s.y, s.z, s.vx, s.vy, s.vz, s.m, s.t, r.t_end - s.t AS t_left
FROM c JOIN runs r ON r.run_id = c.run_id AND r.t_end - c.t > r.dt / 2
JOIN states s ON s.run_id = c.run_id AND s.t = c.t
JOIN f ON f.run_id = s.run_id AND f.id = s.id
