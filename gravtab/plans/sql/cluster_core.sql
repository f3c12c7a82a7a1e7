WITH b AS (
  SELECT run_id, t, id, x, y, z, m FROM states WHERE x + y + z + m IS NOT NULL
), p AS (
  SELECT a.run_id, a.t, a.id, a.x, a.y, a.z, o.m, sqrt((a.x - o.x)**2 + (a.y - o.y)**2 + (a.z - o.z)**2) AS d,
         row_number() OVER (PARTITION BY a.run_id, a.t, a.id
                            ORDER BY (a.x - o.x)**2 + (a.y - o.y)**2 + (a.z - o.z)**2, o.id) AS place
  FROM b a JOIN b o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
), w AS (
  SELECT run_id, t, id, any_value(x) AS x, any_value(y) AS y, any_value(z) AS z,
         sum(CASE WHEN place < 6 THEN m ELSE 0 END) / (4 * pi() / 3 * max(d)**3) AS w
  FROM p WHERE place <= 6 GROUP BY run_id, t, id HAVING count(*) = 6 AND max(d) > 0
), c AS (
  SELECT run_id, t, sum(w * x) / sum(w) AS dc_x, sum(w * y) / sum(w) AS dc_y, sum(w * z) / sum(w) AS dc_z,
         count(*) AS n_bodies
  FROM w GROUP BY run_id, t HAVING sum(w) > 0
)
SELECT c.run_id, c.t, dc_x, dc_y, dc_z,
       sum(w * sqrt((x - dc_x)**2 + (y - dc_y)**2 + (z - dc_z)**2)) / sum(w) AS r_core, n_bodies
FROM c JOIN w ON w.run_id = c.run_id AND w.t = c.t
GROUP BY c.run_id, c.t, dc_x, dc_y, dc_z, n_bodies
