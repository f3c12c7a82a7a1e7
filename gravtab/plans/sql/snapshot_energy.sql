WITH b AS (
  SELECT * FROM states_g
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
    AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL
), p AS (
  SELECT a.run_id, a.t,
         sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) AS dist,
         a.m * o.m AS mm
  FROM b a JOIN b o ON a.run_id = o.run_id AND a.t = o.t AND a.id < o.id
), s AS (
  SELECT run_id, t, sum(CASE WHEN dist > 0 THEN mm / dist END) AS pair_sum
  FROM p GROUP BY run_id, t
), k AS (
  SELECT run_id, t, max(g) AS g, sum(m * (vx * vx + vy * vy + vz * vz) / 2) AS kinetic, count(*) AS n_bodies
  FROM b GROUP BY run_id, t
)
SELECT k.run_id, k.t, k.kinetic, -k.g * coalesce(s.pair_sum, 0.0) AS potential,
       k.kinetic + (-k.g * coalesce(s.pair_sum, 0.0)) AS e, k.n_bodies
FROM k LEFT JOIN s ON s.run_id = k.run_id AND s.t = k.t
