WITH f AS (
  SELECT s.run_id, s.id FROM states s JOIN (SELECT run_id, min(t) AS t FROM states GROUP BY run_id) m
    ON s.run_id = m.run_id AND s.t = m.t
), n AS (SELECT run_id, count(*) AS bodies FROM f GROUP BY run_id),
p AS (
  SELECT s.run_id, s.t, count(f.id) FILTER (WHERE s.x + s.y + s.z + s.vx + s.vy + s.vz + s.m IS NOT NULL)
                        = any_value(n.bodies) AS complete
  FROM states s JOIN n ON n.run_id = s.run_id LEFT JOIN f ON f.run_id = s.run_id AND f.id = s.id
  GROUP BY s.run_id, s.t
), due AS (
  SELECT run_id, dt_out, unnest(generate_series(0, CAST(floor(t_end / dt_out + 1e-6) AS BIGINT))) AS k
  FROM runs WHERE dt_out > 0
), served AS (
  SELECT d.run_id, d.dt_out, d.k, count(p.t) AS n, coalesce(bool_or(p.complete), false) AS complete
  FROM due d LEFT JOIN p ON p.run_id = d.run_id AND floor(p.t / d.dt_out + 1e-6) = d.k
  GROUP BY d.run_id, d.dt_out, d.k
)
SELECT run_id, count(*) AS n_due, count(*) FILTER (WHERE complete) AS n_complete,
       count(*) FILTER (WHERE NOT complete AND n > 0) AS n_incomplete,
       count(*) FILTER (WHERE n = 0) AS n_missing,
       min(k * dt_out) FILTER (WHERE NOT complete) AS t_first_gap
FROM served GROUP BY run_id
