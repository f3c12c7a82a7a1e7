WITH sys AS (
  SELECT s.run_id, s.t, s.id, s.x, s.y, s.z, s.vx, s.vy, s.vz, s.m, r.g, r.dt, r.method
  FROM states s JOIN runs r ON r.run_id = s.run_id
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND s.z IS NOT NULL
    AND s.vx IS NOT NULL AND s.vy IS NOT NULL AND s.vz IS NOT NULL AND s.m IS NOT NULL
),
p_f AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM sys
), f AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS fx,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS fy,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS fz
  FROM p_f a JOIN p_f o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
)
SELECT s.run_id, s.t, s.id, s.t + s.dt AS t_next,
       (f.fx) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vx * s.dt * 1.0 + s.x AS x,
       (f.fy) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vy * s.dt * 1.0 + s.y AS y,
       (f.fz) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vz * s.dt * 1.0 + s.z AS z,
       (f.fx) * s.dt + s.vx AS vx,
       (f.fy) * s.dt + s.vy AS vy,
       (f.fz) * s.dt + s.vz AS vz,
       s.m
FROM sys s JOIN f ON f.run_id = s.run_id AND f.t = s.t AND f.id = s.id
