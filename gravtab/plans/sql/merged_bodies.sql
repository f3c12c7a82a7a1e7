SELECT cluster_id, id, max(x) AS x, max(y) AS y, max(z) AS z,
       max(vx) AS vx, max(vy) AS vy, max(vz) AS vz, max(m) AS m
FROM cluster_bodies
GROUP BY cluster_id, id
