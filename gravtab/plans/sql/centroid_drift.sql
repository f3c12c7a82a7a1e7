WITH c AS (
  SELECT run_id, t, sum(m * x) / sum(m) AS cx, sum(m * y) / sum(m) AS cy, sum(m * z) / sum(m) AS cz
  FROM states WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND m IS NOT NULL
  GROUP BY run_id, t HAVING sum(m) <> 0
), e AS (
  SELECT run_id, min({'t': t, 'x': cx, 'y': cy, 'z': cz}) AS a, max({'t': t, 'x': cx, 'y': cy, 'z': cz}) AS b
  FROM c GROUP BY run_id
)
SELECT run_id, a.t AS t_first, b.t AS t_last,
       sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y) + (b.z - a.z) * (b.z - a.z)) AS dist,
       CASE WHEN b.t <> a.t THEN sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y) + (b.z - a.z) * (b.z - a.z)) / (b.t - a.t) END AS speed
FROM e
