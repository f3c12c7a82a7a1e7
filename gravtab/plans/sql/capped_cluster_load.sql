SELECT cluster_id, id, x, y, z, vx, vy, vz, m FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY id) AS rn FROM merged_bodies
) WHERE rn <= 1000
