WITH p AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, a.method AS method_a, b.method AS method_b
  FROM runs a JOIN runs b ON a.cluster_id = b.cluster_id AND a.dt = b.dt
  WHERE a.run_id < b.run_id AND a.method <> b.method
), s AS (
  SELECT * FROM states
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL
)
SELECT p.run_a, p.run_b, max(p.method_a) AS method_a, max(p.method_b) AS method_b,
       count(DISTINCT sa.t) AS n_times, count(*) AS n_matched,
       sqrt(avg((sa.x - sb.x) * (sa.x - sb.x) + (sa.y - sb.y) * (sa.y - sb.y) + (sa.z - sb.z) * (sa.z - sb.z))) AS rmse_pos,
       sqrt(avg((sa.vx - sb.vx) * (sa.vx - sb.vx) + (sa.vy - sb.vy) * (sa.vy - sb.vy) + (sa.vz - sb.vz) * (sa.vz - sb.vz))) AS rmse_vel
FROM p JOIN s sa ON sa.run_id = p.run_a JOIN s sb ON sb.run_id = p.run_b AND sb.t = sa.t AND sb.id = sa.id
GROUP BY p.run_a, p.run_b
