WITH b AS (
  SELECT * FROM states WHERE vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL
), c AS (
  SELECT run_id, t, sum(m) AS sm,
         CASE WHEN sum(m) <> 0 THEN sum(m * vx) / sum(m) END AS cvx,
         CASE WHEN sum(m) <> 0 THEN sum(m * vy) / sum(m) END AS cvy,
         CASE WHEN sum(m) <> 0 THEN sum(m * vz) / sum(m) END AS cvz
  FROM b GROUP BY run_id, t
)
SELECT b.run_id, b.t,
       CASE WHEN max(c.sm) <> 0 THEN sqrt(sum(b.m * ((b.vx - c.cvx) * (b.vx - c.cvx) + (b.vy - c.cvy) * (b.vy - c.cvy)
                                        + (b.vz - c.cvz) * (b.vz - c.cvz))) / max(c.sm)) END AS sigma,
       count(*) AS n_bodies
FROM b JOIN c ON b.run_id = c.run_id AND b.t = c.t
GROUP BY b.run_id, b.t
