WITH b AS (
  SELECT run_id, id, t, x, y, z,
         lag(x) OVER w AS px, lag(y) OVER w AS py, lag(z) OVER w AS pz
  FROM states WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
  WINDOW w AS (PARTITION BY run_id, id ORDER BY t)
)
SELECT run_id, id, count(*) AS n_states, min(t) AS t_first, max(t) AS t_last,
       coalesce(sum(sqrt((x - px) * (x - px) + (y - py) * (y - py) + (z - pz) * (z - pz))), 0.0) AS path
FROM b GROUP BY run_id, id
