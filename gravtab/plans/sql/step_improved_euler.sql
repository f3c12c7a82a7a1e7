WITH sys AS (
  SELECT s.run_id, s.t, s.id, s.x, s.y, s.z, s.vx, s.vy, s.vz, s.m, r.g, r.dt, r.method
  FROM states s JOIN runs r ON r.run_id = s.run_id
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND s.z IS NOT NULL
    AND s.vx IS NOT NULL AND s.vy IS NOT NULL AND s.vz IS NOT NULL AND s.m IS NOT NULL
),
p_f1 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM sys
), f1 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1z
  FROM p_f1 a JOIN p_f1 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
),
r1 AS (
  SELECT s.run_id, s.t, s.id, s.m, s.g, f1.f1x * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vx * s.dt * 1.0 + s.x AS x, f1.f1y * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vy * s.dt * 1.0 + s.y AS y,
         f1.f1z * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vz * s.dt * 1.0 + s.z AS z
  FROM sys s JOIN f1 ON f1.run_id = s.run_id AND f1.t = s.t AND f1.id = s.id
),
p_f2 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM r1
), f2 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f2x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f2y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f2z
  FROM p_f2 a JOIN p_f2 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
)
SELECT s.run_id, s.t, s.id, s.t + s.dt AS t_next,
       ((f1.f1x + f2.f2x) / 2) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vx * s.dt * 1.0 + s.x AS x,
       ((f1.f1y + f2.f2y) / 2) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vy * s.dt * 1.0 + s.y AS y,
       ((f1.f1z + f2.f2z) / 2) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vz * s.dt * 1.0 + s.z AS z,
       ((f1.f1x + f2.f2x) / 2) * s.dt + s.vx AS vx,
       ((f1.f1y + f2.f2y) / 2) * s.dt + s.vy AS vy,
       ((f1.f1z + f2.f2z) / 2) * s.dt + s.vz AS vz,
       s.m
FROM sys s JOIN f1 ON f1.run_id = s.run_id AND f1.t = s.t AND f1.id = s.id JOIN f2 ON f2.run_id = s.run_id AND f2.t = s.t AND f2.id = s.id
