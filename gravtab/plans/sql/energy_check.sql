WITH b AS (
  SELECT * FROM merged_bodies
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
    AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL
), k AS (
  SELECT cluster_id, sum(m * (vx * vx + vy * vy + vz * vz) / 2) AS kin FROM b GROUP BY cluster_id
), p AS (
  SELECT a.cluster_id,
         sum(CASE WHEN d > 0 THEN mm / d END) AS pair_sum
  FROM (SELECT a.cluster_id, a.m * o.m AS mm,
               sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) AS d
        FROM b a JOIN b o ON a.cluster_id = o.cluster_id AND a.id < o.id) a
  GROUP BY a.cluster_id
), e AS (
  SELECT k.cluster_id, k.kin + (-1.0) * coalesce(p.pair_sum, 0.0) AS e
  FROM k LEFT JOIN p ON p.cluster_id = k.cluster_id
)
SELECT c.cluster_id, regexp_extract(c.file_path, '([^/]*)$', 1) AS name,
       coalesce(e.e, 0.0) AS e, ct.target_e,
       abs(coalesce(e.e, 0.0) - ct.target_e) AS difference,
       abs(coalesce(e.e, 0.0) - ct.target_e) <= ct.tolerance AS passed
FROM clusters c
LEFT JOIN e ON e.cluster_id = c.cluster_id
LEFT JOIN check_targets ct ON ct.model = c.model
