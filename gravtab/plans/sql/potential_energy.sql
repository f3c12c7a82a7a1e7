WITH b AS (
  SELECT * FROM states_g
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND m IS NOT NULL
), p AS (
  SELECT a.run_id, a.t,
         sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) AS dist,
         a.m * o.m AS mm
  FROM b a JOIN b o ON a.run_id = o.run_id AND a.t = o.t AND a.id < o.id
), s AS (
  SELECT run_id, t, sum(CASE WHEN dist > 0 THEN mm / dist END) AS pair_sum,
         count(*) FILTER (WHERE dist > 0) AS n_pairs
  FROM p GROUP BY run_id, t
), g AS (SELECT run_id, t, max(g) AS g FROM b GROUP BY run_id, t)
SELECT g.run_id, g.t, -g.g * coalesce(s.pair_sum, 0.0) AS potential, coalesce(s.n_pairs, 0) AS n_pairs
FROM g LEFT JOIN s ON s.run_id = g.run_id AND s.t = g.t
