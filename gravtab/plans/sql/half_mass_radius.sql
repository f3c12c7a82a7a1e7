WITH b AS (
  SELECT * FROM states WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND m IS NOT NULL
), c AS (
  SELECT run_id, t, sum(m) AS m_total,
         CASE WHEN sum(m) <> 0 THEN sum(m * x) / sum(m) END AS cx,
         CASE WHEN sum(m) <> 0 THEN sum(m * y) / sum(m) END AS cy,
         CASE WHEN sum(m) <> 0 THEN sum(m * z) / sum(m) END AS cz
  FROM b GROUP BY run_id, t
), d AS (
  SELECT b.run_id, b.t, b.id, b.m, c.m_total,
         sqrt((b.x - c.cx) * (b.x - c.cx) + (b.y - c.cy) * (b.y - c.cy) + (b.z - c.cz) * (b.z - c.cz)) AS d
  FROM b JOIN c ON b.run_id = c.run_id AND b.t = c.t
), r AS (
  SELECT *, sum(CAST(m AS DECIMAL(24,18))) OVER (PARTITION BY run_id, t ORDER BY d, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM d
), mx AS (
  SELECT *, max(running) OVER (PARTITION BY run_id, t) AS top FROM r
)
SELECT run_id, t, min(CASE WHEN d IS NOT NULL AND running * 10 >= top * 5 THEN d END) AS r_h, max(m_total) AS m_total
FROM mx GROUP BY run_id, t
