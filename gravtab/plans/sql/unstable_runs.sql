SELECT run_id, max(greatest(abs(x), abs(y), abs(z))) AS max_abs_pos,
       min(CASE WHEN greatest(abs(x), abs(y), abs(z)) > 100 THEN t END) AS t_blowup,
       min(CASE WHEN greatest(abs(x), abs(y), abs(z)) > 100 THEN t END) IS NOT NULL AS unstable
FROM states GROUP BY run_id
