WITH f AS (
  SELECT s.* FROM states s JOIN (SELECT run_id, min(t) AS t FROM states GROUP BY run_id) m
    ON s.run_id = m.run_id AND s.t = m.t
), r AS (
  SELECT runs.run_id, b.* EXCLUDE (cluster_id) FROM runs JOIN merged_bodies b ON b.cluster_id = runs.cluster_id
)
SELECT f.run_id, count(*) AS n_matched,
       sum((f.x - r.x) * (f.x - r.x)) / count(*) AS mse_x, sum((f.y - r.y) * (f.y - r.y)) / count(*) AS mse_y,
       sum((f.z - r.z) * (f.z - r.z)) / count(*) AS mse_z, sum((f.vx - r.vx) * (f.vx - r.vx)) / count(*) AS mse_vx,
       sum((f.vy - r.vy) * (f.vy - r.vy)) / count(*) AS mse_vy, sum((f.vz - r.vz) * (f.vz - r.vz)) / count(*) AS mse_vz,
       sum((f.m - r.m) * (f.m - r.m)) / count(*) AS mse_m
FROM f JOIN r ON f.run_id = r.run_id AND f.id = r.id
GROUP BY f.run_id
