WITH f AS (
  SELECT s.* FROM states s JOIN (SELECT run_id, min(t) AS t FROM states GROUP BY run_id) m
    ON s.run_id = m.run_id AND s.t = m.t
), r AS (
  SELECT runs.run_id, b.* EXCLUDE (cluster_id) FROM runs JOIN merged_bodies b ON b.cluster_id = runs.cluster_id
)
SELECT f.run_id, count(*) AS n_matched,
       sum(coalesce(abs(f.x - r.x), 0) + coalesce(abs(f.y - r.y), 0) + coalesce(abs(f.z - r.z), 0)
           + coalesce(abs(f.vx - r.vx), 0) + coalesce(abs(f.vy - r.vy), 0) + coalesce(abs(f.vz - r.vz), 0)
           + coalesce(abs(f.m - r.m), 0)) AS total_abs_error
FROM f JOIN r ON f.run_id = r.run_id AND f.id = r.id
GROUP BY f.run_id
