WITH b AS (
  SELECT * FROM states_g
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
    AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL
), c AS (
  SELECT run_id, t, sum(m * x) / sum(m) AS cx, sum(m * y) / sum(m) AS cy, sum(m * z) / sum(m) AS cz,
         sum(m * vx) / sum(m) AS cvx, sum(m * vy) / sum(m) AS cvy, sum(m * vz) / sum(m) AS cvz
  FROM b GROUP BY run_id, t HAVING sum(m) <> 0
), p AS (
  SELECT a.run_id, a.t, a.id, max(a.g) AS g,
         sum(CASE WHEN d > 0 THEN mo / d ELSE 0.0 END) AS s
  FROM (SELECT a.run_id, a.t, a.id, a.g, o.m AS mo,
               sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) AS d
        FROM b a JOIN b o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id) a
  GROUP BY a.run_id, a.t, a.id
), e AS (
  SELECT b.run_id, b.t, b.id,
         ((b.vx - c.cvx) * (b.vx - c.cvx) + (b.vy - c.cvy) * (b.vy - c.cvy) + (b.vz - c.cvz) * (b.vz - c.cvz)) / 2
           + coalesce(-p.g * p.s, 0.0) AS e_spec,
         sqrt((b.x - c.cx) * (b.x - c.cx) + (b.y - c.cy) * (b.y - c.cy) + (b.z - c.cz) * (b.z - c.cz)) AS d
  FROM b JOIN c ON b.run_id = c.run_id AND b.t = c.t
  LEFT JOIN p ON p.run_id = b.run_id AND p.t = b.t AND p.id = b.id
)
SELECT * FROM e WHERE e_spec > 0
