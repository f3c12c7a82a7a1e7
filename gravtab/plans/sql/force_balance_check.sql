WITH b AS (
  SELECT * FROM states_g
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND m IS NOT NULL
), p AS (
  SELECT a.run_id, a.t, a.id, a.g, a.m, a.x - o.x AS dx, a.y - o.y AS dy, a.z - o.z AS dz, o.m AS mo,
         sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) AS dist
  FROM b a JOIN b o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
), acc AS (
  SELECT run_id, t, id, max(m) AS m,
         -max(g) * sum(CASE WHEN dist > 0 THEN mo * dx / pow(dist, 3) ELSE 0.0 END) AS ax,
         -max(g) * sum(CASE WHEN dist > 0 THEN mo * dy / pow(dist, 3) ELSE 0.0 END) AS ay,
         -max(g) * sum(CASE WHEN dist > 0 THEN mo * dz / pow(dist, 3) ELSE 0.0 END) AS az
  FROM p GROUP BY run_id, t, id
), s AS (
  SELECT run_id, t, sum(m * ax) AS net_x, sum(m * ay) AS net_y, sum(m * az) AS net_z,
         sum(m * sqrt(ax * ax + ay * ay + az * az)) AS scale
  FROM acc GROUP BY run_id, t
)
SELECT run_id, t, net_x, net_y, net_z, scale,
       CASE WHEN scale <> 0 THEN sqrt(net_x * net_x + net_y * net_y + net_z * net_z) / scale END AS ratio,
       CASE WHEN scale <> 0 THEN sqrt(net_x * net_x + net_y * net_y + net_z * net_z) / scale <= 1e-9 END AS balanced
FROM s
