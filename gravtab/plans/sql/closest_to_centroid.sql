WITH b AS (
  SELECT * FROM states WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND m IS NOT NULL
), c AS (
  SELECT run_id, t, sum(m * x) / sum(m) AS cx, sum(m * y) / sum(m) AS cy, sum(m * z) / sum(m) AS cz
  FROM b GROUP BY run_id, t HAVING sum(m) <> 0
), d AS (
  SELECT b.run_id, b.t, b.id,
         sqrt((b.x - c.cx) * (b.x - c.cx) + (b.y - c.cy) * (b.y - c.cy) + (b.z - c.cz) * (b.z - c.cz)) AS d
  FROM b JOIN c ON b.run_id = c.run_id AND b.t = c.t
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, t ORDER BY d, id) AS rn FROM d
)
SELECT run_id, t, id, d FROM r WHERE rn = 1
