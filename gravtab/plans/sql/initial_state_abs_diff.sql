WITH f AS (
  SELECT s.* FROM states s JOIN (SELECT run_id, min(t) AS t FROM states GROUP BY run_id) m
    ON s.run_id = m.run_id AND s.t = m.t
), r AS (
  SELECT runs.run_id, b.* EXCLUDE (cluster_id) FROM runs JOIN merged_bodies b ON b.cluster_id = runs.cluster_id
)
SELECT f.run_id, f.id, abs(f.x - r.x) AS d_x, abs(f.y - r.y) AS d_y, abs(f.z - r.z) AS d_z,
       abs(f.vx - r.vx) AS d_vx, abs(f.vy - r.vy) AS d_vy, abs(f.vz - r.vz) AS d_vz, abs(f.m - r.m) AS d_m
FROM f JOIN r ON f.run_id = r.run_id AND f.id = r.id
