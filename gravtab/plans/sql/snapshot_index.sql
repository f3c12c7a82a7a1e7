SELECT run_id, t, row_number() OVER (PARTITION BY run_id ORDER BY t) AS idx, count(*) AS n_bodies
FROM states GROUP BY run_id, t
